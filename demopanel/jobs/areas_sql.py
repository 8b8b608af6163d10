"""DuckDB reference statements for the jobs that follow single areas through the years."""

from __future__ import annotations

from demopanel.jobs.balance_sql import COMPLETE_POPULATION_SERIES_SQL
from demopanel.jobs.panel_sql import num, with_ctes

FIGURES_AS_KNOWN_SQL = with_ctes(
    "p AS (SELECT area_id, year, reported_at AS t, total_population FROM population_demography QUALIFY row_number() OVER "
    "(PARTITION BY area_id, year, reported_at ORDER BY country_name, area_name NULLS LAST, total_population NULLS LAST) = 1)",
    "d AS (SELECT area_id, year, reported_at AS t, total_deaths, " + num("infant_deaths") + " AS infant_deaths FROM deaths_demography "
    "QUALIFY row_number() OVER (PARTITION BY area_id, year, reported_at "
    "ORDER BY country_name, total_deaths NULLS LAST, deaths_demography.infant_deaths NULLS LAST) = 1)",
    "moments AS (SELECT area_id, year, t FROM p UNION SELECT area_id, year, t FROM d)",
    "known AS (SELECT m.area_id, m.year, m.t, total_population, total_deaths, infant_deaths FROM moments m "
    "ASOF JOIN p ON p.area_id = m.area_id AND p.year = m.year AND m.t >= p.t "
    "ASOF JOIN d ON d.area_id = m.area_id AND d.year = m.year AND m.t >= d.t)",
    "numbered AS (SELECT *, lag([total_population, total_deaths, infant_deaths]) OVER (PARTITION BY area_id, year ORDER BY t) AS b FROM known)",
) + """
SELECT area_id, year, t AS known_from, lead(t) OVER (PARTITION BY area_id, year ORDER BY t) AS known_until,
       total_population, total_deaths, infant_deaths, infant_deaths / nullif(total_population, 0) * 1000 AS death_rate
FROM (SELECT * FROM numbered WHERE b IS DISTINCT FROM [total_population, total_deaths, infant_deaths])"""

DECLINE_PERIODS_SQL = f"WITH series AS ({COMPLETE_POPULATION_SERIES_SQL}),\n" + """
steps AS (SELECT b.area_id, b.year, a.total_population AS x, b.total_population AS y,
                 a.total_population - b.total_population >= 1e-9 * a.total_population AND a.total_population > b.total_population AS falls
          FROM series a JOIN series b ON b.area_id = a.area_id AND b.year = a.year + 1),
numbered AS (SELECT *, sum(CASE WHEN falls THEN 0 ELSE 1 END) OVER (PARTITION BY area_id ORDER BY year) AS run FROM steps),
runs AS (SELECT area_id, min(year) - 1 AS first_year, max(year) AS last_year, count(*) AS year_count,
                arg_min(x, year) AS population_before, arg_max(y, year) AS population_after
         FROM numbered WHERE falls GROUP BY area_id, run)
SELECT *, CASE WHEN population_before > 0 THEN (population_after - population_before) / population_before * 100 END AS change_pct
FROM runs QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY year_count DESC, last_year DESC) = 1"""

SIMILAR_AREAS_SQL = f"WITH series AS ({COMPLETE_POPULATION_SERIES_SQL}),\n" + """
recent AS (SELECT area_id, list(total_population ORDER BY year) AS p FROM series
           WHERE year > (SELECT max(year) FROM series) - 50 GROUP BY area_id HAVING count(*) = 50 AND min(total_population) > 0),
curves AS (SELECT area_id, list_transform(p, lambda x: ln(x / p[1])) AS curve FROM recent),
pairs AS (SELECT a.area_id, b.area_id AS similar_area_id, list_distance(a.curve, b.curve) / sqrt(50) AS distance
          FROM curves a JOIN curves b ON a.area_id <> b.area_id)
SELECT area_id, CAST(row_number() OVER (PARTITION BY area_id ORDER BY distance, similar_area_id) AS INTEGER) AS rank, similar_area_id, distance
FROM pairs QUALIFY rank <= 5"""
