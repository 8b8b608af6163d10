"""Golden values on the hand-made panel."""

from __future__ import annotations

import pytest
from fixture import panels
from pyspark.sql import functions as F

from demopanel.operators.ranking import extremes
from demopanel.plans import changes, enrich, rates, summaries


def by_key(df, *cols):
    return {tuple(r[c] for c in ("area_id", "year") if c in r.asDict()): tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module")
def fx(spark):
    return panels(spark)


def test_previewed_death_rate(fx):
    pop, deaths, _ = fx
    got = by_key(rates.death_rate(pop, deaths), "death_rate")
    assert got == {
        (1, 2000): (4.0,), (1, 2001): (4.0,), (1, 2002): (2.0,), (1, 2003): (2.0,),
        (2, 2000): (0.0,), (2, 2001): (5.0,), (2, 2003): (5.0,),
        (3, 2000): (2.0,),
        (6, 2000): (None,), (6, 2001): (10.0,), (6, 2002): (0.0,),
    }


def test_stored_death_rate_and_growth(fx):
    pop, deaths, vitals = fx
    stored = rates.with_death_rate(deaths, pop)
    assert by_key(stored, "death_rate")[(4, 2000)] == (None,)
    assert by_key(stored, "death_rate")[(4, 2001)] == (0.0,)
    assert by_key(stored, "death_rate")[(6, 2002)] == (None,)
    growth = by_key(rates.growth_rate(vitals, stored), "growth_rate")
    assert growth == {
        (1, 2000): (17.0,), (1, 2001): (12.0,), (1, 2002): (0.0,), (1, 2003): (-8.0,),
        (2, 2000): (10.0,), (2, 2001): (0.0,), (2, 2003): (-2.0,),
        (3, 2000): (10.5,), (6, 2000): (0.0,), (6, 2001): (-1.0,),
    }


def test_enriched_deaths_rows_and_columns(fx):
    pop, deaths, vitals = fx
    out = enrich.enrich_deaths(deaths, pop, vitals)
    assert out.count() == len(deaths.collect())
    rows = by_key(out, "growth_rate", "growth_label", "pearson_r", "deaths_pct_change", "elasticity")
    assert rows[(4, 2000)] == (None, "GROWTH", None, None, None)
    assert rows[(4, 2001)] == (None, "GROWTH", None, 100.0, None)
    assert rows[(1, 2003)] == (-8.0, "DECLINE", 0.0, 100.0, 0.25)
    assert rows[(3, 2000)] == (10.5, "GROWTH", None, None, 0.0)
    assert rows[(6, 2002)] == (None, "GROWTH", 0.0, 50.0, 0.0)


def test_changes_and_elasticity(fx):
    pop, deaths, _ = fx
    p = by_key(changes.population_pct_change(pop), "population_pct_change")
    assert p[(1, 2001)] == (25.0,) and p[(1, 2002)] == (60.0,) and p[(2, 2003)] == (-50.0,)
    assert p[(6, 2001)] == (None,) and p[(6, 2002)] == (None,) and p[(1, 2000)] == (None,)
    e = by_key(changes.elasticity(pop, deaths, "population"), "elasticity")
    assert e[(1, 2001)] == (0.5,) and e[(1, 2002)] == (0.0,) and e[(2, 2001)] == (-2.0,) and e[(2, 2003)] == (1.0,)
    r = by_key(changes.elasticity(pop, deaths, "deaths"), "elasticity")
    assert r[(1, 2001)] == (2.0,) and r[(1, 2003)] == (4.0,) and r[(2, 2001)] == (-0.5,) and r[(1, 2002)] == (0.0,)


def test_area_summaries(fx):
    pop, deaths, vitals = fx
    assert by_key(summaries.total_deaths(deaths), "total_deaths") == {
        (1,): (70.0,), (2,): (115.0,), (3,): (5.0,), (4,): (21.0,), (6,): (5.0,)
    }
    assert by_key(summaries.cumulative_birth_rate(vitals), "cumulative_birth_rate") == {
        (1,): (68.0,), (2,): (18.0,), (3,): (12.0,), (6,): (18.0,)
    }
    stored = rates.with_death_rate(deaths, pop)
    assert by_key(summaries.cumulative_death_rate(stored), "cumulative_death_rate") == {
        (1,): (12.0,), (2,): (10.0,), (3,): (2.0,), (4,): (0.0,), (6,): (10.0,)
    }
    recent = summaries.total_deaths(summaries.last_periods(deaths, 2))
    assert by_key(recent, "total_deaths") == {(1,): (45.0,), (2,): (25.0,), (6,): (3.0,)}


def test_correlations(fx):
    pop, deaths, _ = fx
    assert by_key(summaries.correlation_all_pairs(pop, deaths), "pearson_r") == {
        (1,): (0.0,), (2,): (0.0,), (3,): (None,), (6,): (0.0,)
    }
    moments = by_key(summaries.population_deaths_moments(pop, deaths), "n")
    assert moments == {(1,): (16,), (2,): (9,), (3,): (1,), (6,): (9,)}
    assert by_key(summaries.correlation_by_year(pop, deaths), "pearson_r") == {
        (1,): (0.87,), (2,): (0.43,), (3,): (None,), (6,): (1.0,)
    }


def test_life_expectancy_interval_and_label(fx):
    _, _, vitals = fx
    ci = by_key(
        summaries.life_expectancy_ci(vitals),
        "mean_life_expectancy", "stddev_life_expectancy", "sample_size", "ci_lower", "ci_upper",
    )
    assert ci[(1,)] == (71.5, 1.29, 4, 70.24, 72.76)
    assert ci[(2,)] == (61.0, 1.41, 2, 59.05, 62.95)
    assert ci[(3,)] == (80.0, None, 1, None, None)
    assert ci[(6,)] == (65.0, 0.0, 2, 65.0, 65.0)
    labels = by_key(summaries.life_expectancy_ci_label(vitals), "life_expectancy_ci")
    assert labels == {(1,): ("70.24 to 72.76",), (2,): ("59.05 to 62.95",), (3,): (None,), (6,): ("65 to 65",)}


def test_extremes_order_and_ties(fx):
    _, deaths, _ = fx
    out = extremes(summaries.total_deaths(deaths), "total_deaths", ["area_id"], k=1).collect()
    got = {(r["side"], r["rank"]): (r["area_id"], r["total_deaths"]) for r in out}
    assert got == {("highest", 1): (2, 115.0), ("lowest", 1): (3, 5.0)}
    both = extremes(summaries.total_deaths(deaths), "total_deaths", ["area_id"], k=10).collect()
    assert len(both) == 10
    lowest = [r["area_id"] for r in sorted(both, key=lambda r: r["rank"]) if r["side"] == "lowest"]
    assert lowest == [3, 6, 4, 1, 2]


def test_correlation_lists_areas_without_a_common_year(spark):
    from demopanel.plans.summaries import correlation_by_year

    population = spark.createDataFrame([(1, 2000, 5.0), (2, 2000, 5.0), (3, 2000, 1.0)], "area_id bigint, year int, total_population double")
    deaths = spark.createDataFrame([(1, 2001, 5.0), (2, 2000, 5.0)], "area_id bigint, year int, total_deaths double")
    found = {r.area_id: (r.n_pairs, r.pearson_r) for r in correlation_by_year(population, deaths).collect()}
    assert found == {1: (0, None), 2: (1, None)}


def test_means_on_an_exact_half_are_rounded_away_from_zero(spark):
    from demopanel.operators.stats import exact_mean

    values = spark.createDataFrame([(75.44,), (75.45,)], "x double")
    assert values.agg(exact_mean("x", 2)).first()[0] == 75.45


def test_typed_panel_has_one_country_spelling_per_area(fx):
    from demopanel.plans.panel import demography_panel
    from demopanel.sources.tables import Panels

    pop, deaths, vitals = fx
    # Made-up spellings: ALPHA is in four of twelve rows; DELTA and Delta are equally frequent.
    pop = pop.withColumn("country_name", F.when(F.col("area_id") == 1, "ALPHA").otherwise(F.col("country_name")))
    deaths = deaths.withColumn("country_name", F.when(F.expr("area_id = 4 and year = 2000"), "DELTA").otherwise(F.col("country_name")))
    rows = by_key(
        demography_panel(Panels(pop, deaths, vitals)),
        "country_name", "area_name", "total_population", "total_deaths", "infant_deaths", "birth_rate", "life_expectancy",
    )
    assert len(rows) == 13
    assert rows[(1, 2000)] == ("Alpha", "Alpha area", 1000.0, 10.0, 4.0, 20.0, 70.0)
    assert rows[(2, 2000)] == ("Beta", "Beta area", 800.0, 40.0, None, 10.0, 60.0)
    assert rows[(4, 2001)] == ("DELTA", None, None, 14.0, None, None, None)


def test_country_report_and_growth_drivers(fx):
    from demopanel.plans.panel import country_report, demography_panel, growth_drivers
    from demopanel.sources.tables import Panels

    panel = demography_panel(Panels(*fx))
    report = {r["country_name"]: tuple(r)[1:] for r in country_report(panel, F.lit(2003), 4).collect()}
    # 18 under-one deaths among 6,750 people; population 1,000 to 2,500 and deaths 10 to 30
    assert report["Alpha"] == (70.0, pytest.approx(18 / 6750 * 1000), 71.5, 70.24, 72.76, 150.0, 200.0, pytest.approx(4 / 3))
    assert report["Delta"] == (21.0, None, None, None, None, None, None, 0.0)
    drivers = {r["country_name"]: tuple(r)[1:] for r in growth_drivers(panel).collect()}
    assert drivers["Gamma"] == (1, None, None, None)
    assert drivers["Alpha"][0] == 4 and sum(drivers["Alpha"][1:]) == pytest.approx(1, abs=2e-4)


def test_report_gives_interval_bounds_and_deaths_over_population(spark, fx, tmp_path):
    from demopanel.jobs.report import demography_report
    from demopanel.sources.tables import SCHEMAS

    for name, df in zip(SCHEMAS, fx):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = demography_report(spark, str(tmp_path), k=2).collect()
    found = {(r["question"], r["side"], r["rank"]): r for r in rows if r["rank"]}
    mean = found[7, "highest", 2]
    assert (mean["area_id"], mean["value"], mean["ci_lower"], mean["ci_upper"]) == (1, 71.5, 70.24, 72.76)
    ratio = found[10, "highest", 1]
    assert (ratio["area_id"], ratio["year"], ratio["value"]) == (1, 2003, 4.0)


def test_equal_totals_of_birth_rates_are_equal_whatever_their_order(spark):
    rates_given = [(1, "0.1"), (1, "0.2"), (1, "0.3"), (2, "0.3"), (2, "0.2"), (2, "0.1"), (3, "0.6")]
    vitals = spark.createDataFrame(rates_given, "area_id bigint, birth_rate string").coalesce(1)
    assert {r["cumulative_birth_rate"] for r in summaries.cumulative_birth_rate(vitals).collect()} == {0.6}
