"""Physical plans: no Python in the hot path, one shuffle per panel, no pair explosion."""

from __future__ import annotations

import re

from demopanel.jobs import analyses, tables
from demopanel.plans import enrich, quality
from demopanel.sources.tables import DEATHS, POPULATION, SCHEMAS, VITALS, table_path


def _physical(df) -> str:
    df.collect()  # runs this very plan; a write would plan anew
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _shuffled_rows(df, capsys) -> list[int]:
    """How many rows each shuffle of the executed plan passed on."""
    df.collect()
    df.explain("formatted")
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    return [int(float(n)) for n in re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", final)]


def test_no_python_udfs_in_any_analysis(spark, sf_tiny):
    for job in (analyses.death_rate, analyses.growth_rate, analyses.life_expectancy_ci_label,
                analyses.correlation_by_country, tables.enriched_deaths):
        plan = _physical(job(spark, sf_tiny))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_percentage_change_reuses_the_area_partitioning(spark, sf_small):
    plan = _physical(analyses.deaths_pct_change(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_parquet_scans_read_only_needed_columns(spark, sf_small):
    from demopanel.jobs import quality

    plan = _physical(quality.parse_numeric_text(spark, sf_small))
    assert "ReadSchema: struct<area_id:bigint,year:int,infant_deaths:string,reported_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<area_id:bigint,year:int,birth_rate:string,reported_at:timestamp_ntz>" in plan


def test_all_pairs_coefficient_aggregates_before_joining(spark, sf_small):
    plan = _optimized(analyses.correlation_all_pairs(spark, sf_small))
    join_lines = [i for i, line in enumerate(plan.splitlines()) if "Join Inner" in line]
    assert len(join_lines) == 1
    below = plan.splitlines()[join_lines[0] + 1:]
    assert any("Aggregate" in line for line in below[:3]), plan


def test_country_totals_combine_before_the_shuffle(spark, sf_small):
    plan = _physical(analyses.country_population_totals(spark, sf_small))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_top_areas_limit_before_the_shuffle(spark, sf_small):
    plan = _physical(analyses.top_area_death_rates(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_enriched_deaths_read_and_shuffle_each_table_once(spark, sf_small):
    plan = _physical(tables.enriched_deaths(spark, sf_small))
    assert plan.count("FileScan") == 3, plan


def test_rankings_compute_their_metric_once(spark, sf_small):
    plan = _physical(analyses.extremes_death_rate(spark, sf_small))
    assert plan.count("FileScan") == 2 and plan.count("Join") == 1, plan


def test_year_gaps_shuffle_a_few_rows_for_each_area_not_one_for_each_year(spark, capsys):
    areas, years = 50, 300
    rows = spark.range(0, areas * years, 1, 2).selectExpr(f"id % {areas} as area_id", f"cast(div(id, {areas}) - 100 as int) as year")
    gaps = quality.year_gaps({"all": rows, "some": rows.unionByName(rows).where("year % 7 = 0")})
    found = {tuple(row)[0:1] + tuple(row)[2:] for row in gaps.collect()}
    assert found == {("all", -100, 199, 300, 0), ("some", -98, 196, 43, 252)}
    shuffled = _shuffled_rows(gaps, capsys)
    assert shuffled and sum(shuffled) < areas * years / 4, shuffled


def _figures(spark, areas: int, years: int) -> dict:
    """Made-up rows of the three tables, one for each area and year."""
    text = {"area_id": f"id % {areas}", "year": f"cast(1950 + div(id, {areas}) as int)", "reported_at": "timestamp_ntz'2020-01-01 00:00:00'"}
    return {
        name: spark.range(areas * years).selectExpr(*[
            f"{text.get(f.name, f'cast(id % 97 as {f.dataType.simpleString()})')} as {f.name}" for f in SCHEMAS[name].fields
        ])
        for name in (DEATHS, POPULATION, VITALS)
    }


def test_enriching_deaths_takes_one_shuffle_and_one_sort(spark):
    plan = _physical(enrich.enrich_deaths(*_figures(spark, 20, 30).values()))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1, plan


def test_enriching_some_areas_sorts_their_rows_once(spark):
    figures, threshold = [*_figures(spark, 20, 30).values()], "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        # No table has an area 99.
        areas = spark.createDataFrame([(3,), (3,), (7,), (99,)], "area_id long").distinct()
        some = enrich.enrich_deaths(*figures, areas)
        plan, found = _physical(some), some.collect()
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("Sort [") == 1, plan
    expected = enrich.enrich_deaths(*figures).where("area_id in (3, 7)").collect()
    assert len(found) == 60 and sorted(found) == sorted(expected)


def test_a_refresh_shuffles_the_figures_of_areas_with_news_once(spark, tmp_path, monkeypatch, capsys):
    from demopanel.jobs import incremental

    areas, years, stored = 20, 60, []
    write = incremental.store
    monkeypatch.setattr(incremental, "store", lambda df, *args, **named: stored.append(df) or write(df, *args, **named))
    landing, threshold = str(tmp_path / "landing"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for condition in ("year < 1970", "year >= 1970"):
            for name, table in _figures(spark, areas, years).items():
                table.where(condition).write.mode("append").parquet(table_path(landing, name))
            found = incremental.refresh_enriched_deaths(spark, landing, str(tmp_path / "state"))
        assert found.count() == areas * years
        shuffled = _shuffled_rows(stored[-1], capsys)
    finally:
        spark.conf.set(threshold, before)
    assert shuffled and sum(shuffled) < 1.5 * 3 * areas * years, shuffled
