"""DuckDB reference statements for the data-quality jobs, one constant per job."""

from __future__ import annotations

from demopanel.jobs.panel_sql import DEATHS_COLUMNS, POPULATION_COLUMNS, VITALS_COLUMNS, num

_TEXT = (
    "SELECT 'deaths_demography' AS table_name, area_id, year, reported_at, 'infant_deaths' AS column_name, "
    f"infant_deaths AS raw_value, {num('infant_deaths')} AS value FROM deaths_demography "
    "UNION ALL SELECT 'life_fertility_migration', area_id, year, reported_at, 'birth_rate', birth_rate, "
    f"{num('birth_rate')} FROM life_fertility_migration"
)

PARSE_NUMERIC_TEXT_SQL = _TEXT

NON_NUMERIC_VALUES_SQL = (
    f"SELECT table_name, area_id, year, reported_at, column_name, raw_value FROM ({_TEXT}) "
    "WHERE raw_value IS NOT NULL AND value IS NULL"
)

_TABLES = {
    "population_demography": POPULATION_COLUMNS,
    "deaths_demography": DEATHS_COLUMNS,
    "life_fertility_migration": VITALS_COLUMNS,
}


def _duplicates(table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (
        f"SELECT '{table}' AS table_name, area_id, year, sum(c) AS row_count, count(*) AS distinct_rows "
        f"FROM (SELECT {cols}, count(*) AS c FROM {table} GROUP BY {cols}) GROUP BY area_id, year HAVING sum(c) > 1"
    )


DUPLICATE_KEYS_SQL = " UNION ALL ".join(_duplicates(t, c) for t, c in _TABLES.items())

UNMATCHED_PANEL_KEYS_SQL = (
    "SELECT area_id, year, bool_or(t = 'p') AS in_population, bool_or(t = 'd') AS in_deaths, "
    "bool_or(t = 'v') AS in_vitals FROM (SELECT area_id, year, 'p' AS t FROM population_demography "
    "UNION ALL SELECT area_id, year, 'd' FROM deaths_demography "
    "UNION ALL SELECT area_id, year, 'v' FROM life_fertility_migration) GROUP BY area_id, year "
    "HAVING NOT (bool_or(t = 'p') AND bool_or(t = 'd') AND bool_or(t = 'v'))"
)

YEAR_GAPS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, area_id, min(year) AS first_year, max(year) AS last_year, "
    "CAST(count(DISTINCT year) AS INTEGER) AS years_present, "
    f"CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS INTEGER) AS missing_years FROM {t} GROUP BY area_id"
    for t in _TABLES
)
