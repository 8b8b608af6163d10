"""DuckDB reference statements for the jobs that compare countries or clean their names."""

from __future__ import annotations

from demopanel.jobs.demography_sql import PANEL
from demopanel.jobs.panel_sql import with_ctes

_NAMES = (
    "names AS (SELECT country_name AS spelling, count(*) AS row_count FROM (SELECT country_name FROM population_demography "
    "UNION ALL SELECT country_name FROM deaths_demography UNION ALL SELECT country_name FROM life_fertility_migration) GROUP BY ALL)",
    r"plain AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(spelling)), '[\s\x{a0}]+', ' ', 'g')) AS k FROM names)",
    "spellings AS (SELECT spelling, first_value(spelling) OVER (PARTITION BY k ORDER BY row_count DESC, spelling) AS country_name, "
    "row_count FROM plain)",
)

COUNTRY_SPELLINGS_SQL = with_ctes(*_NAMES) + "SELECT * FROM spellings"

UNIFY_COUNTRY_NAMES_SQL = with_ctes(*_NAMES) + """
SELECT area_id, s.country_name, year, total_deaths, infant_deaths, reported_at
FROM deaths_demography d JOIN spellings s ON s.spelling = d.country_name"""

DEATH_RATE_BY_LEVEL_SQL = with_ctes(
    *PANEL,
    "rows AS (SELECT area_id, country_name, year // 10 * 10 AS decade, infant_deaths AS i, total_population AS p FROM panel "
    "WHERE infant_deaths IS NOT NULL AND total_population IS NOT NULL)",
    "doubled AS (SELECT * FROM rows UNION ALL SELECT area_id, country_name, NULL, i, p FROM rows)",
    "every AS (SELECT 'area' AS level, * FROM doubled UNION ALL SELECT 'country', NULL, country_name, decade, i, p FROM doubled "
    "UNION ALL SELECT 'world', NULL, NULL, decade, i, p FROM doubled)",
) + """
SELECT level, country_name, area_id, decade, count(*) AS area_years, sum(i) AS infant_deaths, sum(p) AS total_population,
       sum(i) / nullif(sum(p), 0) * 1000 AS death_rate
FROM every GROUP BY level, country_name, area_id, decade"""

EXCESS_DEATHS_SQL = with_ctes(
    *PANEL,
    "c AS (SELECT country_name, year, sum(total_population) AS p, sum(total_deaths) AS d FROM panel "
    "WHERE total_deaths IS NOT NULL AND total_population > 0 GROUP BY ALL)",
    "e AS (SELECT a.country_name, a.year, a.p, a.d, a.p * avg(b.d / b.p) AS e FROM c a JOIN c b "
    "ON b.country_name = a.country_name AND b.year BETWEEN a.year - 5 AND a.year - 1 GROUP BY a.country_name, a.year, a.p, a.d HAVING count(*) = 5)",
) + """
SELECT country_name, year, p AS total_population, d AS total_deaths, e AS expected_deaths, d - e AS excess_deaths,
       (d - e) / nullif(e, 0) * 100 AS excess_pct FROM e"""

DEATHS_CHANGE_DRIVERS_SQL = with_ctes(
    *PANEL,
    "rows AS (SELECT *, total_deaths / total_population AS r FROM panel WHERE total_deaths IS NOT NULL AND total_population > 0)",
    "ends AS (SELECT b.country_name, a.total_population AS p0, b.total_population AS p1, a.total_deaths AS d0, b.total_deaths AS d1, "
    "a.r AS r0, b.r AS r1 FROM rows a JOIN rows b USING (area_id) "
    "WHERE b.year = (SELECT max(year) FROM panel) AND a.year = b.year - 49)",
) + """
SELECT country_name, count(*) AS area_count, sum(d0) AS deaths_before, sum(d1) AS deaths_after,
       sum((p1 - p0) * (r0 + r1) / 2) AS population_effect, sum((r1 - r0) * (p0 + p1) / 2) AS mortality_effect
FROM ends GROUP BY country_name"""

NOWCAST_DEATHS_SQL = with_ctes(
    *PANEL,
    "last AS (SELECT max(year(reported_at)) AS e FROM deaths_demography)",
    "ends AS (SELECT unnest(range(1900, e + 1)) AS t, e FROM last)",
    "published AS (SELECT area_id, year AS y, year(reported_at) AS u, coalesce(total_deaths, 0) AS d FROM deaths_demography "
    "QUALIFY row_number() OVER (PARTITION BY area_id, year, year(reported_at) "
    "ORDER BY reported_at DESC, country_name, total_deaths NULLS LAST, infant_deaths NULLS LAST) = 1)",
    "years AS (SELECT DISTINCT area_id, y FROM published)",
    "known AS (SELECT country_name, a.y, t, e, sum(coalesce(d, 0)) AS k FROM (SELECT * FROM years, ends WHERE t >= y) a "
    "ASOF LEFT JOIN published p ON p.area_id = a.area_id AND p.y = a.y AND a.t >= p.u JOIN country c ON c.area_id = a.area_id GROUP BY ALL)",
    "factors AS (SELECT a.country_name, a.t - a.y AS d, coalesce(sum(b.k) / nullif(sum(a.k), 0), 1) AS f "
    "FROM known a JOIN known b ON b.country_name = a.country_name AND b.y = a.y AND b.t = a.t + 1 GROUP BY ALL)",
) + """
SELECT k.country_name, k.y AS year, k.k AS reported_deaths,
       k.k * coalesce((SELECT product(f) FROM factors f WHERE f.country_name = k.country_name AND f.d >= k.e - k.y), 1) AS expected_deaths
FROM known k WHERE k.t = k.e"""
