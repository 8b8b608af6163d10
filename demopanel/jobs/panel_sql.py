"""Shared DuckDB SQL fragments for the reference statements of the jobs.

The reference statements restate each job's result in plain SQL over the
raw tables (registered as views under their table names). Tests run them in
DuckDB and compare with the Spark jobs, so they are written independently
of the DataFrame code: current rows by row_number, numbers by pattern and
cast, rounding by scale-and-round.
"""

from __future__ import annotations

NUMBER_PATTERN_SQL = "'^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$'"


def num(text: str) -> str:
    """SQL for the finite number a text holds, else NULL."""
    parsed = f"(CASE WHEN regexp_full_match({text}, {NUMBER_PATTERN_SQL}) THEN TRY_CAST(trim({text}) AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({parsed}) THEN {parsed} END)"


def round2(x: str) -> str:
    """SQL rounding to two decimals, halves away from zero, no negative zero."""
    return f"(round(({x}) * 100.0) / 100.0 + 0.0)"


def decimal2(x: str) -> str:
    """SQL rounding to two decimals as a decimal: 75.445 gives 75.45, though its double lies below."""
    return f"CAST(round(CAST({x} AS DECIMAL(28, 10)), 2) AS DOUBLE)"


def mean2(x: str) -> str:
    """SQL average to two decimals, computed in whole numbers of 10^-10: halves, such as 75.445, go away from zero."""
    total, count = f"sum(CAST(round({x} * 1e10) AS HUGEINT))", f"count({x}) * 100000000"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // nullif(2 * {count}, 0)) / 100.0)"


def pct(x: str, p: str) -> str:
    """SQL percentage change of x against p; NULL when p is 0 or either is NULL."""
    return f"(({x} - {p}) / NULLIF({p}, 0) * 100.0 + 0.0)"


def _current(table: str, name: str, columns: list[str]) -> str:
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c not in ("area_id", "year", "reported_at"))
    cols = ", ".join(columns)
    return (
        f"{name} AS (SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY area_id, year "
        f"ORDER BY reported_at DESC, {ties}) AS _rn FROM {table}) WHERE _rn = 1)"
    )


POPULATION_COLUMNS = ["area_id", "country_name", "area_name", "year", "total_population", "reported_at"]
DEATHS_COLUMNS = ["area_id", "country_name", "year", "total_deaths", "infant_deaths", "reported_at"]
VITALS_COLUMNS = [
    "area_id", "country_name", "year", "birth_rate", "net_migration",
    "life_expectancy", "fertility_rate", "reported_at",
]

CURRENT_POPULATION = _current("population_demography", "cur_pop", POPULATION_COLUMNS)
CURRENT_DEATHS = _current("deaths_demography", "cur_deaths", DEATHS_COLUMNS)
CURRENT_VITALS = _current("life_fertility_migration", "cur_vitals", VITALS_COLUMNS)

# Current deaths rows with the stored under-one death rate.
STORED_RATE = (
    "deaths_rate AS (SELECT d.*, CASE WHEN " + num("d.infant_deaths") + " IS NULL THEN 0.0 "
    "ELSE " + num("d.infant_deaths") + " / NULLIF(p.total_population, 0) * 1000.0 + 0.0 END AS death_rate "
    "FROM cur_deaths d LEFT JOIN cur_pop p USING (area_id, year))"
)

# Previewed death rate over keys present in both tables.
PREVIEW_RATE = (
    "preview AS (SELECT d.area_id, d.year, d.infant_deaths, p.total_population, "
    "CASE WHEN " + num("d.infant_deaths") + " IS NOT NULL AND p.total_population IS NOT NULL "
    "THEN " + num("d.infant_deaths") + " / NULLIF(p.total_population, 0) * 1000.0 + 0.0 ELSE 0.0 END AS death_rate "
    "FROM cur_deaths d JOIN cur_pop p USING (area_id, year))"
)

POP_CHANGE = (
    "pop_change AS (SELECT area_id, year, total_population, "
    "lag(total_population) OVER (PARTITION BY area_id ORDER BY year) AS previous_value FROM cur_pop)"
)
DEATHS_CHANGE = (
    "deaths_change AS (SELECT area_id, year, total_deaths, "
    "lag(total_deaths) OVER (PARTITION BY area_id ORDER BY year) AS previous_value FROM cur_deaths)"
)


def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given CTEs."""
    return "WITH " + ",\n".join(ctes) + "\n"
