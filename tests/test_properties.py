"""Properties that hold on any input: order and partitioning do not matter, bounds hold."""

from __future__ import annotations

import math

from compare import assert_same_rows
from pyspark.sql import functions as F

from demopanel.jobs import analyses
from demopanel.operators.current import current_rows
from demopanel.plans import changes, rates, summaries
from demopanel.sources.tables import DEATHS, POPULATION, VITALS, load_named


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


def test_results_ignore_row_order_and_partitioning(spark, odd_dir):
    raw = {n: load_named(spark, odd_dir, n) for n in (POPULATION, DEATHS, VITALS)}
    base_ci = summaries.life_expectancy_ci(current_rows(raw[VITALS]))
    base_rate = rates.death_rate(current_rows(raw[POPULATION]), current_rows(raw[DEATHS]))
    base_pct = changes.deaths_pct_change(current_rows(raw[DEATHS]))
    for n in (1, 7):
        v = current_rows(_shuffled(raw[VITALS], n))
        assert_same_rows(summaries.life_expectancy_ci(v), base_ci.toPandas(), ["area_id"], rel=0, abs_=0)
        p, d = current_rows(_shuffled(raw[POPULATION], n)), current_rows(_shuffled(raw[DEATHS], n))
        assert_same_rows(rates.death_rate(p, d), base_rate.toPandas(), ["area_id", "year"], rel=0, abs_=0)
        assert_same_rows(changes.deaths_pct_change(d), base_pct.toPandas(), ["area_id", "year"], rel=0, abs_=0)


def test_current_rows_are_unique_and_latest(spark, odd_dir):
    raw = load_named(spark, odd_dir, DEATHS)
    cur = current_rows(raw)
    assert cur.count() == raw.select("area_id", "year").distinct().count()
    latest = raw.groupBy("area_id", "year").agg(F.max("reported_at").alias("m"))
    assert cur.join(latest, ["area_id", "year"]).where(F.col("reported_at") != F.col("m")).count() == 0


def test_correlation_bounds(spark, sf_small):
    allp = analyses.correlation_all_pairs(spark, sf_small)
    assert allp.where(F.col("pearson_r").isNotNull() & (F.col("pearson_r") != 0)).count() == 0
    same_year = analyses.correlation_by_year(spark, sf_small)
    assert same_year.where((F.col("pearson_r") < -1) | (F.col("pearson_r") > 1)).count() == 0


def test_interval_contains_mean(spark, odd_dir):
    ci = analyses.life_expectancy_ci(spark, odd_dir).where(F.col("ci_lower").isNotNull())
    bad = ci.where((F.col("ci_lower") > F.col("mean_life_expectancy")) | (F.col("mean_life_expectancy") > F.col("ci_upper")))
    assert ci.count() > 0 and bad.count() == 0


def test_elasticities_are_reciprocal(spark, sf_small):
    a = analyses.elasticity(spark, sf_small).withColumnRenamed("elasticity", "a")
    b = analyses.deaths_elasticity(spark, sf_small).select("area_id", "year", F.col("elasticity").alias("b"))
    rows = a.join(b, ["area_id", "year"]).where((F.col("a") != 0) & (F.col("b") != 0)).collect()
    assert rows and all(math.isclose(r["a"] * r["b"], 1.0, rel_tol=1e-9) for r in rows)


def test_stored_updates_keep_the_row_count(spark, odd_dir):
    from demopanel.jobs import tables

    n = current_rows(load_named(spark, odd_dir, DEATHS)).count()
    assert tables.enriched_deaths(spark, odd_dir).count() == n


def _rank_ok(values, picked, q):
    n = len(values)
    tol = math.ceil(0.01 * n)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_quantiles_and_median_rank_error(spark, sf_small):
    rates_df = analyses.death_rate(spark, sf_small).where(F.col("death_rate").isNotNull())
    per_year = {}
    for r in rates_df.select("year", "death_rate").collect():
        per_year.setdefault(r["year"], []).append(r["death_rate"])
    got = analyses.approx_death_rate_quantiles(spark, sf_small).collect()
    assert len(got) == len(per_year)
    for r in got:
        vals = sorted(per_year[r["year"]])
        assert r["rate_count"] == len(vals)
        assert r["p10"] <= r["p50"] <= r["p90"]
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vals, r[col], q), (r["year"], col)
    med = analyses.approx_life_expectancy_median(spark, sf_small).collect()
    vit = current_rows(load_named(spark, sf_small, VITALS)).where(F.col("life_expectancy").isNotNull())
    groups = {}
    for r in vit.select("country_name", "life_expectancy").collect():
        groups.setdefault(r["country_name"], []).append(r["life_expectancy"])
    for r in med:
        vals = sorted(groups[r["country_name"]])
        assert r["value_count"] == len(vals) and _rank_ok(vals, r["median_life_expectancy"], 0.5)


def test_approx_distinct_areas_within_five_percent(spark, sf_small):
    raw = load_named(spark, sf_small, DEATHS)
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy("country_name").agg(F.count("*"), F.countDistinct("area_id")).collect()}
    for r in analyses.approx_distinct_areas_by_country(spark, sf_small).collect():
        rows, areas = exact[r["country_name"]]
        assert r["row_count"] == rows
        assert r["approx_areas"] >= 1 and abs(r["approx_areas"] - areas) <= 0.05 * areas
