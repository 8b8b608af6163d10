"""DuckDB reference statements for the population balance, growth, series and rank jobs."""

from __future__ import annotations

from demopanel.jobs.panel_sql import CURRENT_DEATHS, CURRENT_POPULATION, CURRENT_VITALS, num, with_ctes

COUNTRY_GROWTH_RATE_SQL = with_ctes(
    CURRENT_POPULATION, CURRENT_DEATHS, CURRENT_VITALS,
    "figures AS (SELECT d.country_name, year, total_population AS p, " + num("infant_deaths") + " AS i, "
    + num("birth_rate") + " AS b, net_migration AS m "
    "FROM cur_deaths d JOIN cur_pop USING (area_id, year) JOIN cur_vitals USING (area_id, year))",
) + """
SELECT country_name, year, count(*) AS area_count, sum(p) AS total_population, sum(b * p / 1000) AS births,
       sum(i) AS infant_deaths, sum(m * p / 1000) AS net_migrants,
       (sum(b * p / 1000) - sum(i) + sum(m * p / 1000)) / nullif(sum(p), 0) * 1000 AS growth_rate
FROM figures WHERE p IS NOT NULL AND i IS NOT NULL AND b IS NOT NULL AND m IS NOT NULL GROUP BY country_name, year"""

POPULATION_BALANCE_SQL = with_ctes(
    CURRENT_POPULATION, CURRENT_DEATHS, CURRENT_VITALS,
    "figures AS (SELECT p.area_id, p.year, q.total_population AS q, p.total_population AS p, "
    "q.total_population * (1 + (" + num("birth_rate") + " + net_migration) / 1000) - total_deaths AS e "
    "FROM cur_pop p JOIN cur_pop q ON q.area_id = p.area_id AND q.year = p.year - 1 "
    "JOIN cur_deaths d ON d.area_id = p.area_id AND d.year = p.year "
    "JOIN cur_vitals v ON v.area_id = p.area_id AND v.year = p.year)",
) + """
SELECT area_id, year, q AS previous_population, p AS total_population, e AS expected_population, p - e AS difference,
       (p - e) / q * 100 AS difference_pct
FROM figures WHERE q > 0 AND p IS NOT NULL AND e IS NOT NULL"""

COMPLETE_POPULATION_SERIES_SQL = with_ctes(
    CURRENT_POPULATION,
    "reported AS (SELECT area_id, year, total_population AS p FROM cur_pop WHERE total_population IS NOT NULL)",
    "years AS (SELECT area_id, unnest(range(min(year), max(year) + 1)) AS year FROM reported GROUP BY area_id)",
    "near AS (SELECT y.area_id, y.year, max(a.year) AS y0, arg_max(a.p, a.year) AS p0 "
    "FROM years y JOIN reported a ON a.area_id = y.area_id AND a.year <= y.year GROUP BY ALL)",
    "next AS (SELECT y.area_id, y.year, min(a.year) AS y1, arg_min(a.p, a.year) AS p1 "
    "FROM years y JOIN reported a ON a.area_id = y.area_id AND a.year >= y.year GROUP BY ALL)",
) + """
SELECT area_id, CAST(year AS INTEGER) AS year,
       CASE WHEN y0 = year THEN p0 ELSE p0 + (p1 - p0) * (year - y0) / (y1 - y0) END AS total_population, y0 < year AS is_filled
FROM near JOIN next USING (area_id, year)"""

DEATH_RATE_RANK_SHIFT_SQL = with_ctes(
    CURRENT_POPULATION, CURRENT_DEATHS,
    "country AS (SELECT area_id, country_name FROM (SELECT area_id, country_name, row_number() OVER "
    "(PARTITION BY area_id ORDER BY count(*) DESC, country_name) AS n FROM cur_deaths GROUP BY area_id, country_name) WHERE n = 1)",
    "rated AS (SELECT area_id, year, " + num("infant_deaths") + " / nullif(total_population, 0) * 1000 AS rate "
    "FROM cur_deaths JOIN cur_pop USING (area_id, year))",
    "ranked AS (SELECT area_id, country_name, year, rank() OVER (PARTITION BY country_name, year ORDER BY rate DESC) AS place "
    "FROM rated JOIN country USING (area_id) WHERE rate IS NOT NULL)",
) + """
SELECT area_id, country_name, min(year) AS first_year, max(year) AS last_year, arg_min(place, year) AS first_rank,
       arg_max(place, year) AS last_rank, arg_max(place, year) - arg_min(place, year) AS rank_change
FROM ranked GROUP BY area_id, country_name"""
