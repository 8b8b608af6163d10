"""Growth, balance, series and rank analyses against values worked out by hand from the small fixture panel."""

from __future__ import annotations

import pytest
from fixture import panels
from pyspark.sql import functions as F

from demopanel.plans import balance


def test_growth_of_a_country_comes_from_counts(spark):
    found = {(r.country_name, r.year): tuple(r)[2:] for r in balance.country_growth_rate(*panels(spark)).collect()}
    assert found["Alpha", 2000] == pytest.approx((1, 1000.0, 20.0, 4.0, 1.0, 17.0))
    assert found["Alpha", 2003] == pytest.approx((1, 2500.0, 35.0, 5.0, -50.0, -8.0))
    assert ("Beta", 2000) not in found and ("Delta", 2000) not in found  # no readable infant deaths; no population


def test_populous_areas_weigh_more(spark):
    population, deaths, vitals = panels(spark)
    one_country = deaths.withColumn("country_name", F.lit("All"))
    found = balance.country_growth_rate(population, one_country, vitals).where("year = 2000").collect()
    # Alpha: 20 births, 4 deaths, 1 migrant of 1000 people; Gamma: 6, 1 and 0.25 of 500; Zeta has no people.
    assert [(r.area_count, r.total_population) for r in found] == [(3, 1500.0)]
    assert found[0].growth_rate == pytest.approx((26 - 5 + 1.25) / 1500 * 1000)


def test_population_against_the_year_before(spark):
    found = {(r.area_id, r.year): tuple(r)[2:] for r in balance.population_balance(*panels(spark)).collect()}
    assert found[1, 2001] == pytest.approx((1000.0, 1250.0, 1001.0, 249.0, 24.9))
    # Beta lacks a birth rate in 2001 and the year before 2003; Zeta had nobody in 2000.
    assert found.keys() == {(1, 2001), (1, 2002), (1, 2003)}


def test_missing_years_lie_on_a_line(spark):
    series = balance.complete_population_series(panels(spark)[0]).where("area_id in (2, 6)").orderBy("area_id", "year")
    assert [tuple(r) for r in series.collect()] == [
        (2, 2000, 800.0, False), (2, 2001, 400.0, False), (2, 2002, 300.0, True), (2, 2003, 200.0, False),
        (6, 2000, 0.0, False), (6, 2001, 100.0, False)]


def test_ranks_in_the_first_and_last_year(spark):
    population, deaths, _ = panels(spark)
    found = balance.death_rate_rank_shift(population, deaths.withColumn("country_name", F.lit("All"))).orderBy("area_id")
    assert [tuple(r) for r in found.collect()] == [
        (1, "All", 2000, 2003, 1, 2, 1), (2, "All", 2001, 2003, 2, 1, -1), (3, "All", 2000, 2000, 2, 2, 0), (6, "All", 2001, 2001, 1, 1, 0)]
