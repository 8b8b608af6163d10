"""Trends, forecasts, resampling and spellings against hand-made values and plain enumeration. All figures are made up."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from demopanel.operators.columns import update_from
from demopanel.plans import countries, declines, forecast, history, regression, resampling, similarity, turning_points
from demopanel.sources.tables import DEATHS_SCHEMA, POPULATION_SCHEMA

AREA_YEARS = "area_id bigint, year int, total_population double"


def all_divisions(n, least):
    if n == 0:
        yield []
    for first in range(least, n + 1):
        for rest in all_divisions(n - first, least):
            yield [first, *rest]


@pytest.mark.parametrize("seed", range(12))
def test_divisions_match_all_possible_ones(seed):
    made = np.random.default_rng(seed)
    n = int(made.integers(4, 24))
    years = np.sort(made.choice(np.arange(1950, 1985), n, replace=False))
    values = [np.where(years < 1965, 40 - 0.5 * years, 10 + 0.1 * years), np.full(n, 7.0), made.normal(20, 3, n)][seed % 3]
    values = values + made.normal(0, 0.2, n) * (seed % 2)
    found = turning_points.divide(years, values)
    if n < 5:
        assert found == []
        return
    scored = []
    for lengths in all_divisions(n, 5):
        edges, total, slopes = np.cumsum([0, *lengths]), 0.0, []
        for a, b in zip(edges, edges[1:]):
            slope, level = np.polyfit(years[a:b] - years[a], values[a:b], 1)
            total += ((values[a:b] - level - slope * (years[a:b] - years[a])) ** 2).sum()
            slopes.append(slope)
        k = len(lengths)
        scored.append((n * math.log(max(total, 1e-6) / n) + 3 * k * math.log(n), k, edges.tolist(), slopes))
    best = min(s[0] for s in scored)
    _, _, edges, slopes = min((s for s in scored if s[0] <= best + 1e-6), key=lambda s: (s[1], s[2]))
    assert [t.start for t in found] + [n] == edges
    assert np.allclose([t.slope for t in found], slopes, atol=1e-9)


def test_periods_of_a_series_with_a_turn_and_of_a_short_one(spark):
    rows = [(1, y, 30.0 - y % 100 if y < 1960 else 2.0 * (y % 100)) for y in range(1950, 1970)] + [(1, 1970, None)]
    table = spark.createDataFrame(rows + [(2, y, 1.0) for y in range(4)], "area_id bigint, year int, rate double")
    found = turning_points.turning_points(table, "rate").orderBy("period").collect()
    assert [tuple(r)[:5] for r in found] == [(1, 1, 1950, 1959, 10), (1, 2, 1960, 1969, 10)]
    assert np.allclose([r.slope for r in found], [-1, 2])
    assert turning_points.turning_points(table.limit(0), "rate").count() == 0


def test_forecasts_follow_the_trend_and_use_no_later_figure(spark):
    steady = [(1, y, 1000.0 * 1.02 ** (y - 1990)) for y in range(1990, 2021)]
    made = np.random.default_rng(1)
    rough = [(2, y, float(round(5000 * 1.01 ** (y - 1990) * math.exp(made.normal(0, 0.05))))) for y in range(1990, 2021)]
    rows = steady + rough + [(3, y, 10.0) for y in range(2000, 2009)]
    found = {(r.area_id, r.origin_year, r.year): r for r in forecast.forecast_population(spark.createDataFrame(rows, AREA_YEARS)).collect()}
    assert {key[:2] for key in found} == {(1, 2020), (1, 2010), (2, 2020), (2, 2010)} and len(found) == 40
    assert all(r.population == round(1000 * 1.02 ** (y - 1990)) for (area, _, y), r in found.items() if area == 1)
    assert all(0 <= r.lower <= r.population <= r.upper for r in found.values())
    assert all(r.lower < r.population < r.upper for r in found.values() if r.area_id == 2)
    earlier = forecast.forecast_population(spark.createDataFrame([r for r in rows if r[1] <= 2010], AREA_YEARS)).where("origin_year = 2010")
    assert sorted(map(tuple, earlier.collect())) == sorted(tuple(r) for key, r in found.items() if key[1] == 2010)
    table = spark.createDataFrame(rows, AREA_YEARS)
    errors = forecast.forecast_errors(forecast.forecast_population(table), table).collect()
    assert [r.figures for r in errors] == [2] * 10 and all(r.median_error < r.median_error_unchanged for r in errors)


@pytest.mark.parametrize("block_areas", [8192, 2])
def test_intervals_hold_the_quantiles_of_all_draws(spark, monkeypatch, block_areas):
    monkeypatch.setattr(resampling, "BLOCK_AREAS", block_areas)
    values = {("one", 1): [70.0], ("two", 1): [60.0], ("two", 2): [80.0, 82.0]}
    values |= {("five", n): [50.0 + 7 * n, 51.5 + 7 * n][: 1 + n % 2] for n in range(5)}
    rows = [(country, area, v) for (country, area), vs in values.items() for v in [*vs, None]]
    table = spark.createDataFrame(rows, "country_name string, area_id bigint, age double")
    found = {r.country_name: r for r in resampling.resampled_mean(table, "age").collect()}
    assert tuple(found["one"])[1:] == (1, 70.0, None, None)
    for country in ("two", "five"):
        areas = [vs for (name, _), vs in values.items() if name == country]
        draws = np.array([np.mean([v for vs in draw for v in vs]) for draw in product(areas, repeat=len(areas))])
        row = found[country]
        assert row.area_count == len(areas) and math.isclose(row.mean_age, np.mean([v for vs in areas for v in vs]))
        for bound, side in ((row.ci_lower, 1), (row.ci_upper, -1)):
            assert (side * draws < side * bound - 1e-9).mean() <= 0.035 and (side * draws <= side * bound + 1e-9).mean() >= 0.015
    assert sorted(resampling.resampled_mean(table.orderBy("age"), "age").collect()) == sorted(found.values())


def test_spellings_of_a_country_and_their_replacement(spark):
    names = ["Côte Verde"] * 3 + ["CÔTE VERDE", " Côte  Verde", "Cote Verde", "Ost\tLand", "Ost Land"]
    table = spark.createDataFrame([(n, name) for n, name in enumerate(names)], "area_id bigint, country_name string")
    spellings = countries.country_spellings([table, table])
    expected = {name: ("Côte Verde", 6 if name == "Côte Verde" else 2) for name in names[:5]}
    expected |= {"Cote Verde": ("Cote Verde", 2), "Ost\tLand": ("Ost\tLand", 2), "Ost Land": ("Ost\tLand", 2)}
    assert {r.spelling: (r.country_name, r.row_count) for r in spellings.collect()} == expected
    unified = countries.unify_names(table, spellings)
    assert [r.country_name for r in unified.orderBy("area_id").collect()] == [expected[name][0] for name in names]
    again = countries.country_spellings([unified])
    assert again.where("spelling <> country_name").count() == 0


def test_an_update_changes_matched_rows_only(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (2, "b", 2.0), (3, None, 3.0)], "id int, name string, size double")
    source = spark.createDataFrame([(2, 9.0), (2, 8.0), (1, None), (7, 7.0)], "id int, new double")
    found = update_from(target, source, ["id"], {"size": "new"}).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "a", None), (2, "b", 8.0), (2, "b", 8.0), (3, None, 3.0)], key=str)


def test_longest_declines(spark):
    series = {1: [100.0, 90, 80, 85, 84, 83, 90], 2: [5.0, 5, 6], 3: [4.0, 4 - 1e-12, 3], 4: [3.0, 2, 1, 2, 0, -1]}
    rows = [(area, 2000 + n, float(v)) for area, values in series.items() for n, v in enumerate(values)]
    found = declines.longest_declines(spark.createDataFrame(rows, AREA_YEARS)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 2003, 2005, 2, 85.0, 83.0, pytest.approx(-200 / 85)), (3, 2001, 2002, 1, 4 - 1e-12, 3.0, pytest.approx(-25)),
        (4, 2003, 2005, 2, 2.0, -1.0, -150.0)]


def test_figures_as_they_were_known(spark):
    start = datetime(2001, 1, 1)
    day = [start + timedelta(n) for n in range(9)]
    population = [(1, "A", "a", 2000, p, day[n]) for n, p in ((0, 1000.0), (3, 2000.0), (3, 3000.0), (4, 2000.0), (6, None))]
    deaths = [(1, "A", 2000, 10.0, infants, day[n]) for n, infants in ((1, "4"), (1, "4"), (5, "n/a"), (6, "8"))]
    deaths.append((2, "A", 2000, 1.0, "1", day[0]))
    found = history.figures_as_known(spark.createDataFrame(population, POPULATION_SCHEMA), spark.createDataFrame(deaths, DEATHS_SCHEMA))
    assert [tuple(r) for r in found.orderBy("known_from").collect()] == [
        (1, 2000, day[1], day[3], 1000.0, 10.0, 4.0, 4.0), (1, 2000, day[3], day[5], 2000.0, 10.0, 4.0, 2.0),
        (1, 2000, day[5], day[6], 2000.0, 10.0, None, None), (1, 2000, day[6], None, None, 10.0, 8.0, None)]


def test_deaths_still_to_be_reported(spark):
    def row(area, year, deaths, published):
        return area, "x", year, deaths, None, datetime(published, 6, 1)

    # Of 2000 and 2001, half the deaths came a year late; 2002 has only its first figures.
    rows = [row(1, 2000, 10.0, 2000), row(2, 2000, 10.0, 2001), row(1, 2001, 30.0, 2001), row(2, 2001, 30.0, 2002), row(1, 2002, 50.0, 2002)]
    names = spark.createDataFrame([(1, "A"), (2, "A")], "area_id bigint, country_name string")
    found = history.nowcast_deaths(spark.createDataFrame(rows + rows[:2], DEATHS_SCHEMA), names)
    assert sorted(map(tuple, found.collect())) == [("A", 2000, 20.0, 20.0), ("A", 2001, 60.0, 60.0), ("A", 2002, 50.0, 100.0)]


def test_regression_matches_one_with_a_column_for_every_area_and_year(spark):
    made = np.random.default_rng(3)
    keys = [(area, year) for area in range(30) for year in range(2000, 2012) if made.random() < 0.8]
    factors = made.normal(size=(len(keys), 2)) * [1, 50] + np.array([[a, y - 2000] for a, y in keys])
    noise = made.normal(size=len(keys)) + np.array([0.5 * (a % 3) for a, _ in keys])
    outcome = 60 + factors @ [0.7, -0.02] + np.array([3.0 * a + (y % 5) for a, y in keys]) + noise
    rows = [(a, y, *map(float, x), float(v)) for (a, y), x, v in zip(keys, factors, outcome)]
    columns = "area_id bigint, year int, f double, g double, v double"
    table = spark.createDataFrame([*rows, (1, 2050, None, 1.0, 2.0)], columns)
    found = regression.panel_regression(table, "v", ["f", "g"]).collect()

    whole = np.array([[*x, *(a == n for n in range(30)), *(y == n for n in range(2001, 2012))] for (a, y), x in zip(keys, factors)], float)
    solved = np.linalg.lstsq(whole, outcome, rcond=None)[0]
    inverse, error = np.linalg.pinv(whole.T @ whole), outcome - whole @ solved
    of_area = np.array([sum((whole[i] * error[i] for i, key in enumerate(keys) if key[0] == a), np.zeros(whole.shape[1])) for a in range(30)])
    errors = np.sqrt(np.diag(inverse @ of_area.T @ of_area @ inverse))
    assert [r.factor for r in found] == ["f", "g"] and {r.row_count for r in found} == {len(keys)}
    assert np.allclose([r.coefficient for r in found], solved[:2]) and np.allclose([r.std_error for r in found], errors[:2], rtol=1e-6)

    # A factor that only differs between areas, or is another one in disguise, can't be told apart.
    for same in (lambda r: (*r[:3], float(r[0]), r[4]), lambda r: (*r[:3], 2 * r[2] + r[0] + r[1], r[4])):
        undetermined = regression.panel_regression(spark.createDataFrame([same(r) for r in rows], columns), "v", ["f", "g"]).collect()
        assert [(r.coefficient, r.std_error, r.row_count) for r in undetermined] == [(None, None, len(keys))] * 2
    assert [r.row_count for r in regression.panel_regression(table.limit(0), "v", ["f", "g"]).collect()] == [0, 0]


@pytest.mark.parametrize("cell", [1000, 12])
def test_similar_areas_match_a_comparison_of_all(spark, cell):
    made = np.random.default_rng(4)
    curves = {i: np.append(0, made.normal(0.01, 0.02, 49)).cumsum() * made.choice([0.2, 1, 3]) for i in range(150)}
    curves |= {200 + i: np.zeros(50) for i in range(12)}  # more alike than are named
    rows = [(i, 1970 + y, float((i + 1) * 1000 * math.exp(v))) for i, curve in curves.items() for y, v in enumerate(curve)]
    left_out = [(900, 2019, 5.0), *((901, 1970 + y, float(y)) for y in range(50)), *((902, 1969 + y, 7.0) for y in range(50))]
    found = similarity.similar_areas(spark.createDataFrame(rows + left_out, AREA_YEARS), cell=cell).collect()
    assert len({(r.area_id, r.similar_area_id) for r in found}) == len(found) == 5 * len(curves)
    by_area = {i: sorted((r.rank, r.distance, r.similar_area_id) for r in found if r.area_id == i) for i in curves}
    for i, curve in curves.items():
        distances = {j: math.sqrt(((curve - other) ** 2).mean()) for j, other in curves.items() if j != i}
        assert [rank for rank, *_ in by_area[i]] == [1, 2, 3, 4, 5]
        assert np.allclose([d for _, d, _ in by_area[i]], sorted(distances.values())[:5], atol=1e-9)
        assert np.allclose([d for _, d, _ in by_area[i]], [distances[j] for *_, j in by_area[i]], atol=1e-9)


def test_similar_areas_of_few_or_no_areas(spark):
    rows = [(i, 1970 + y, 10.0 + i * y) for i in range(3) for y in range(50)]
    table = spark.createDataFrame(rows, AREA_YEARS)
    found = similarity.similar_areas(table).collect()
    assert sorted((r.area_id, r.rank) for r in found) == [(i, rank) for i in range(3) for rank in (1, 2)]
    assert similarity.similar_areas(table.where("area_id = 1")).count() == similarity.similar_areas(table.limit(0)).count() == 0
