"""Streaming jobs on a small landing folder built here; the figures are made up."""

from __future__ import annotations

from datetime import datetime

from demopanel.sources.sinks import new_location
from demopanel.sources.tables import DEATHS_SCHEMA
from demopanel.streaming import jobs


def _write(spark, folder, rows):
    spark.createDataFrame(rows, DEATHS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_revisions_replace_and_repeats_do_not_add(spark):
    landing = new_location(spark, "test_landing")
    state = new_location(spark, "test_state")
    t = datetime
    _write(spark, landing, [
        (1, "A", 2000, 10.0, "1", t(2001, 1, 1)),
        (1, "A", 2001, 20.0, "2", t(2002, 1, 1)),
        (2, "B", 2000, None, "x", t(2001, 1, 1)),
    ])
    first = {r["area_id"]: r["total_deaths"] for r in jobs.total_deaths(spark, landing, state).collect()}
    assert first == {1: 30.0, 2: None}
    _write(spark, landing, [
        (1, "A", 2000, 15.0, "1", t(2010, 1, 1)),  # a revision published years later
        (1, "A", 2001, 20.0, "2", t(2002, 1, 1)),  # a repeated row
        (2, "B", 1999, 4.0, "1", t(2011, 1, 1)),   # a late year
    ])
    second = {r["area_id"]: r["total_deaths"] for r in jobs.total_deaths(spark, landing, state).collect()}
    assert second == {1: 35.0, 2: 4.0}
    again = {r["area_id"]: r["total_deaths"] for r in jobs.total_deaths(spark, landing, state).collect()}
    assert again == second


def test_latest_figures_keep_one_row_per_key(spark):
    landing = new_location(spark, "test_landing")
    state = new_location(spark, "test_state")
    t = datetime
    _write(spark, landing, [(1, "A", 2000, 10.0, "1", t(2001, 1, 1)), (1, "A", 2000, 11.0, "1", t(2001, 1, 1))])
    _write(spark, landing, [(1, "A", 2000, 9.0, "3", t(2000, 6, 1))])
    rows = jobs.latest_figures(spark, landing, state, batch_bytes=1).collect()
    assert [(r["total_deaths"], r["infant_deaths"]) for r in rows] == [(10.0, "1")]


def test_streamed_totals_match_batch_on_ties_and_missing_figures(spark):
    """Ties at one publication time, NULL figures and revisions split over batches; made-up figures."""
    from demopanel.operators.current import current_rows
    from demopanel.plans.summaries import total_deaths

    landing = new_location(spark, "test_landing")
    state = new_location(spark, "test_state")
    t = datetime
    parts = [
        [
            (1, "A", 2000, 11.0, "1", t(2001, 1, 1)),
            (1, "A", 2000, None, "1", t(2001, 1, 1)),  # ties with the row above; NULL sorts last
            (3, "C", 2000, None, None, t(2001, 1, 1)),  # an area with no figure at all
            (4, "D", 2000, 5.0, "2", t(2001, 1, 1)),
        ],
        [
            (1, "A", 2000, 10.0, "1", t(2001, 1, 1)),  # same time, smaller row: it becomes current
            (4, "D", 2000, None, "2", t(2005, 1, 1)),  # a newer revision that withdraws the figure
            (3, "C", 2001, 2.5, "x", t(2002, 1, 1)),
        ],
    ]
    for rows in parts:
        _write(spark, landing, rows)
    got = {r["area_id"]: r["total_deaths"] for r in jobs.total_deaths(spark, landing, state, batch_bytes=1).collect()}
    every = spark.createDataFrame([r for rows in parts for r in rows], DEATHS_SCHEMA)
    expected = {r["area_id"]: r["total_deaths"] for r in total_deaths(current_rows(every)).collect()}
    assert got == expected == {1: 10.0, 3: 2.5, 4: None}


def test_many_small_batches_store_no_more_than_one_large_batch(spark):
    """Twelve years of one area and its revisions, one file a year; the figures are made up."""
    from demopanel.sources.stored import read_stored
    from demopanel.streaming.upsert import TABLE

    landing = new_location(spark, "test_landing")
    years = range(2000, 2012)
    for y in years:
        _write(spark, landing, [(1, "A", y, float(y), "1", datetime(y + 1, 1, 1)), (1, "A", 2000, float(-y), "1", datetime(y + 1, 6, 1))])
    stored = {}
    for name, size in (("small", 1), ("large", 10**9)):
        state = new_location(spark, "test_state")
        jobs.latest_figures(spark, landing, state, batch_bytes=size)
        table = read_stored(spark, TABLE, folder=state)
        assert sorted((r["year"], r["total_deaths"]) for r in table.collect()) == [
            (2000, -2011.0), *[(y, float(y)) for y in years if y > 2000]
        ]
        batches = spark.read.parquet(f"{state}/batches")
        stored[name] = (batches.select("batch_id").distinct().count(), batches.count())
    assert stored == {"small": (12, 23), "large": (1, 12)}  # never more than the 24 rows published
