"""The growth rate of area-years: its values on odd rows and how its tables meet."""

from __future__ import annotations

from datetime import datetime

import pytest

from demopanel.jobs import analyses
from demopanel.sources.tables import DEATHS, POPULATION, SCHEMAS, VITALS, table_path

OLD, NEW = datetime(2010, 1, 1), datetime(2011, 1, 1)

# All figures are made up. They hold repeated, revised, tied and unmatched rows, missing keys and texts that aren't numbers.
TABLES = {
    DEATHS: [
        (1, "A", 2000, 10.0, "4", NEW), (1, "A", 2000, 10.0, "4", NEW), (1, "A", 2000, 9.0, "8", OLD),
        (1, "A", 2001, 10.0, "n/a", OLD), (2, "B", 2000, 5.0, "3", OLD), (2, "B", 2000, 4.0, "1", OLD),
        (3, "C", 2000, 5.0, "3", OLD), (None, "C", 2000, 1.0, "1", OLD), (3, "C", None, 1.0, "1", OLD),
    ],
    POPULATION: [
        (1, "A", "a", 2000, 1000.0, OLD), (2, "B", "c", 2000, 100.0, OLD), (2, "B", "b", 2000, 500.0, OLD),
        (None, "C", "c", 2000, 1.0, OLD), (3, "C", "c", None, 1.0, OLD),
    ],
    VITALS: [
        (1, "A", 2000, "20", 1.0, 70.0, 2.0, NEW), (1, "A", 2000, "20", 1.0, 60.0, 3.0, NEW), (1, "A", 2000, "9", 1.0, 1.0, 1.0, OLD),
        (1, "A", 2001, "18", -2.0, None, None, OLD), (2, "B", 2000, None, 3.0, 70.0, 2.0, OLD), (4, "D", 2000, "9", 0.0, 70.0, 2.0, OLD),
        (None, "C", 2000, "1", 1.0, 1.0, 1.0, OLD), (3, "C", None, "1", 1.0, 1.0, 1.0, OLD),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    top = str(tmp_path_factory.mktemp("odd_rows"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(top, name))
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(f"{top}/empty", name))
    return top


@pytest.fixture
def default_joins(spark):
    """Spark's own rule for joins, and none by broadcast, as for large tables."""
    names = "spark.sql.requireAllClusterKeysForCoPartition", "spark.sql.autoBroadcastJoinThreshold"
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("true", "-1")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_odd_rows(spark, folder, default_joins):
    found = {tuple(row) for row in analyses.growth_rate(spark, folder).collect()}
    assert found == {(1, 2000, "20", 4.0, 1.0, 17.0), (1, 2001, "18", 0.0, -2.0, 16.0), (2, 2000, None, 2.0, 3.0, 0.0)}
    ranked = {tuple(row) for row in analyses.extremes_growth_rate(spark, folder).collect()}
    order = [(1, 2000, 17.0), (1, 2001, 16.0), (2, 2000, 0.0)]
    assert ranked == {("highest", i, *row) for i, row in enumerate(order, 1)} | {("lowest", i, *row) for i, row in enumerate(order[::-1], 1)}
    assert analyses.growth_rate(spark, f"{folder}/empty").count() == 0


def test_columns_that_cannot_change_the_figures_are_not_read(spark, folder):
    plan = analyses.extremes_growth_rate(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "net_migration" in plan and "life_expectancy" not in plan and "fertility_rate" not in plan, plan


def test_deaths_and_vitals_are_shuffled_once(spark, folder, default_joins):
    rates = analyses.growth_rate(spark, folder)
    rates.collect()
    plan = rates._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Besides the three tables, the current population figures and the death rates are shuffled.
    assert plan.count("Exchange hashpartitioning(area_id") == 5, plan
