"""DuckDB reference statements for the table jobs, one constant per job."""

from __future__ import annotations

from demopanel.jobs.analyses_sql import POPULATION_PCT_CHANGE_SQL, number_text
from demopanel.jobs.panel_sql import (
    CURRENT_DEATHS,
    CURRENT_POPULATION,
    CURRENT_VITALS,
    DEATHS_CHANGE,
    POP_CHANGE,
    STORED_RATE,
    decimal2,
    mean2,
    num,
    pct,
    with_ctes,
)

_DEATHS_COLS = "area_id, country_name, year, total_deaths, infant_deaths, reported_at"

TABLE_SCAN_SQL = f"SELECT {_DEATHS_COLS} FROM deaths_demography"

ADD_COLUMN_SQL = f"SELECT {_DEATHS_COLS}, CAST(NULL AS DOUBLE) AS death_rate FROM deaths_demography"

DROP_COLUMN_SQL = "SELECT area_id, country_name, year, total_deaths, reported_at FROM deaths_demography"

CURRENT_ROWS_SQL = with_ctes(CURRENT_DEATHS) + f"SELECT {_DEATHS_COLS} FROM cur_deaths"

STAGED_TABLE_SQL = POPULATION_PCT_CHANGE_SQL

STORE_DEATH_RATE_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, STORED_RATE) + (
    f"SELECT {_DEATHS_COLS}, death_rate FROM deaths_rate"
)

# Every current deaths row with all six derived columns.
_ENRICHED = with_ctes(
    CURRENT_POPULATION,
    CURRENT_DEATHS,
    CURRENT_VITALS,
    STORED_RATE,
    POP_CHANGE,
    DEATHS_CHANGE,
    "growth AS (SELECT area_id, year, CASE WHEN " + num("v.birth_rate") + " IS NOT NULL AND d.death_rate IS NOT NULL "
    "AND v.net_migration IS NOT NULL THEN " + num("v.birth_rate") + " - d.death_rate + v.net_migration + 0.0 "
    "ELSE 0.0 END AS growth_rate FROM deaths_rate d JOIN cur_vitals v USING (area_id, year))",
    "pairs AS (SELECT p.area_id, coalesce(p.total_population, 0.0) AS x, coalesce(d.total_deaths, 0.0) AS y "
    "FROM cur_pop p JOIN cur_deaths d ON p.area_id = d.area_id)",
    "corr AS (SELECT area_id, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN 0.0 END AS pearson_r "
    "FROM pairs GROUP BY area_id)",
    "dchange AS (SELECT area_id, year, " + pct("total_deaths", "previous_value") + " AS deaths_pct_change "
    "FROM deaths_change)",
    "pchange AS (SELECT area_id, year, " + pct("total_population", "previous_value") + " AS population_pct_change "
    "FROM pop_change)",
    "enriched AS (SELECT r.area_id, r.country_name, r.year, r.total_deaths, r.infant_deaths, r.reported_at, "
    "r.death_rate, g.growth_rate, CASE WHEN g.growth_rate < 0 THEN 'DECLINE' ELSE 'GROWTH' END AS growth_label, "
    "c.pearson_r, dc.deaths_pct_change, CASE WHEN pc.area_id IS NOT NULL THEN "
    "coalesce(pc.population_pct_change / NULLIF(dc.deaths_pct_change, 0), 0.0) + 0.0 END AS elasticity "
    "FROM deaths_rate r LEFT JOIN growth g USING (area_id, year) LEFT JOIN corr c ON r.area_id = c.area_id "
    "LEFT JOIN dchange dc ON r.area_id = dc.area_id AND r.year = dc.year "
    "LEFT JOIN pchange pc ON r.area_id = pc.area_id AND r.year = pc.year)",
)

ENRICH_DEATHS_TABLE_SQL = _ENRICHED + "SELECT * FROM enriched"
PERSIST_TABLE_SQL = ENRICH_DEATHS_TABLE_SQL
STORE_GROWTH_RATE_SQL = _ENRICHED + f"SELECT {_DEATHS_COLS}, death_rate, growth_rate FROM enriched"
STORE_GROWTH_LABEL_SQL = _ENRICHED + f"SELECT {_DEATHS_COLS}, growth_rate, growth_label FROM enriched"
STORE_PEARSON_CORRELATION_SQL = _ENRICHED + f"SELECT {_DEATHS_COLS}, pearson_r FROM enriched"
STORE_DEATHS_CHANGE_SQL = _ENRICHED + f"SELECT {_DEATHS_COLS}, deaths_pct_change FROM enriched"
STORE_ELASTICITY_SQL = _ENRICHED + f"SELECT {_DEATHS_COLS}, elasticity FROM enriched"

ENRICH_POPULATION_TABLE_SQL = with_ctes(CURRENT_POPULATION, POP_CHANGE) + (
    "SELECT p.area_id, p.country_name, p.area_name, p.year, p.total_population, p.reported_at, "
    + pct("c.total_population", "c.previous_value")
    + " AS population_pct_change FROM cur_pop p JOIN pop_change c USING (area_id, year)"
)

ENRICH_VITALS_TABLE_SQL = with_ctes(
    CURRENT_VITALS,
    f"agg AS (SELECT area_id, {mean2('life_expectancy')} AS m, {decimal2('stddev_samp(life_expectancy)')} AS s, "
    "count(life_expectancy) AS n FROM cur_vitals GROUP BY area_id)",
    f"lab AS (SELECT area_id, CASE WHEN n > 1 THEN {number_text(decimal2('m - 1.96 * s / sqrt(n)'))} || ' to ' || "
    f"{number_text(decimal2('m + 1.96 * s / sqrt(n)'))} END AS life_expectancy_ci FROM agg)",
) + (
    "SELECT v.area_id, v.country_name, v.year, v.birth_rate, v.net_migration, v.life_expectancy, "
    "v.fertility_rate, v.reported_at, l.life_expectancy_ci FROM cur_vitals v LEFT JOIN lab l USING (area_id)"
)

STREAM_DEATH_RATE_SQL = "WITH s AS (" + STORE_DEATH_RATE_SQL + ") SELECT area_id, year, death_rate FROM s"

# The enriched deaths of all rows against those of the rows published before 2015.
_EARLIER_TABLES = ", ".join(
    f"{t} AS (SELECT * FROM main.{t} WHERE reported_at < TIMESTAMP '2015-01-01')"
    for t in ("population_demography", "deaths_demography", "life_fertility_migration")
)
STORED_VERSION_CHANGES_SQL = (
    f"WITH new AS ({ENRICH_DEATHS_TABLE_SQL}), "
    f"old AS (WITH {_EARLIER_TABLES} SELECT * FROM ({ENRICH_DEATHS_TABLE_SQL})) "
    "SELECT area_id, year, CASE WHEN old.area_id IS NULL THEN 'new' ELSE 'revised' END AS change, "
    "old.total_deaths AS old_total_deaths, new.total_deaths AS new_total_deaths, "
    "old.death_rate AS old_death_rate, new.death_rate AS new_death_rate "
    "FROM new LEFT JOIN old USING (area_id, year) WHERE old.area_id IS NULL "
    "OR old.total_deaths IS DISTINCT FROM new.total_deaths OR old.death_rate IS DISTINCT FROM new.death_rate"
)
