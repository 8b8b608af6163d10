"""DuckDB reference statements for the typed panel and the reports by country that read it."""

from __future__ import annotations

from demopanel.jobs.panel_sql import (
    CURRENT_DEATHS,
    CURRENT_POPULATION,
    CURRENT_VITALS,
    decimal2,
    mean2,
    num,
    with_ctes,
)

PANEL = (
    CURRENT_POPULATION, CURRENT_DEATHS, CURRENT_VITALS,
    "spellings AS (SELECT area_id, country_name FROM cur_pop UNION ALL SELECT area_id, country_name FROM cur_deaths "
    "UNION ALL SELECT area_id, country_name FROM cur_vitals)",
    "country AS (SELECT area_id, country_name FROM (SELECT area_id, country_name, row_number() OVER "
    "(PARTITION BY area_id ORDER BY count(*) DESC, country_name) AS n FROM spellings GROUP BY area_id, country_name) WHERE n = 1)",
    "panel AS (SELECT area_id, year, c.country_name, p.area_name, total_population, total_deaths, "
    + num("infant_deaths") + " AS infant_deaths, " + num("birth_rate") + " AS birth_rate, "
    "net_migration, life_expectancy, fertility_rate FROM cur_pop p FULL JOIN cur_deaths d USING (area_id, year) "
    "FULL JOIN cur_vitals v USING (area_id, year) JOIN country c USING (area_id))",
)

DEMOGRAPHY_PANEL_SQL = with_ctes(*PANEL) + "SELECT * FROM panel"

COUNTRY_REPORT_SQL = with_ctes(
    *PANEL,
    "recent AS (SELECT *, (SELECT max(year) FROM panel) AS l FROM panel WHERE year > (SELECT max(year) FROM panel) - 50)",
    "ends AS (SELECT a.country_name, sum(a.total_population) AS p0, sum(b.total_population) AS p1, "
    "sum(a.total_deaths) AS d0, sum(b.total_deaths) AS d1 FROM recent a JOIN recent b USING (area_id) "
    "WHERE a.year = a.l - 49 AND b.year = b.l AND a.total_population + a.total_deaths IS NOT NULL "
    "AND b.total_population + b.total_deaths IS NOT NULL GROUP BY a.country_name)",
    "figures AS (SELECT country_name, sum(total_deaths) AS total_deaths, "
    "sum(infant_deaths) FILTER (total_population IS NOT NULL) "
    "/ nullif(sum(total_population) FILTER (infant_deaths IS NOT NULL), 0) * 1000 AS death_rate, "
    f"{mean2('life_expectancy')} AS m, {decimal2('stddev_samp(life_expectancy)')} AS s, count(life_expectancy) AS n "
    "FROM recent GROUP BY country_name)",
    "changes AS (SELECT country_name, (p1 - p0) / nullif(p0, 0) * 100 AS p, (d1 - d0) / nullif(d0, 0) * 100 AS d FROM ends)",
) + f"""
SELECT country_name, total_deaths, death_rate, m AS mean_life_expectancy,
       {decimal2('m - 1.96 * s / sqrt(n)')} AS ci_lower, {decimal2('m + 1.96 * s / sqrt(n)')} AS ci_upper,
       p AS population_pct_change, d AS deaths_pct_change, coalesce(d / nullif(p, 0), 0) AS elasticity
FROM figures LEFT JOIN changes USING (country_name)"""

GROWTH_DRIVERS_SQL = with_ctes(
    *PANEL,
    "parts AS (SELECT country_name, birth_rate AS b, -infant_deaths / nullif(total_population, 0) * 1000 AS d, "
    "net_migration AS m FROM panel)",
    "rates AS (SELECT *, b + d + m AS g FROM parts WHERE b + d + m IS NOT NULL)",
) + """
SELECT country_name, count(*) AS area_years,
       CASE WHEN min(g) < max(g) THEN round(covar_pop(b, g) / var_pop(g), 4) END AS birth_share,
       CASE WHEN min(g) < max(g) THEN round(covar_pop(d, g) / var_pop(g), 4) END AS death_share,
       CASE WHEN min(g) < max(g) THEN round(covar_pop(m, g) / var_pop(g), 4) END AS migration_share
FROM rates GROUP BY country_name"""
