"""DuckDB reference statements for the analysis jobs, one constant per job.

Each constant restates what the job of the same name returns; see
demopanel.jobs.panel_sql for the shared pieces.
"""

from __future__ import annotations

from demopanel.jobs.panel_sql import (
    CURRENT_DEATHS,
    CURRENT_POPULATION,
    CURRENT_VITALS,
    DEATHS_CHANGE,
    POP_CHANGE,
    PREVIEW_RATE,
    STORED_RATE,
    decimal2,
    mean2,
    num,
    pct,
    round2,
    with_ctes,
)

DEATH_RATE_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, PREVIEW_RATE) + (
    "SELECT area_id, year, infant_deaths, total_population, death_rate FROM preview"
)

JOIN_POPULATION_DEATHS_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS) + (
    "SELECT area_id, year, p.area_name, p.total_population, d.total_deaths, d.infant_deaths "
    "FROM cur_pop p JOIN cur_deaths d USING (area_id, year)"
)

JOIN_VITALS_DEATHS_SQL = with_ctes(CURRENT_VITALS, CURRENT_DEATHS) + (
    "SELECT area_id, year, v.birth_rate, v.net_migration, v.life_expectancy, v.fertility_rate, "
    "d.total_deaths, d.infant_deaths FROM cur_vitals v JOIN cur_deaths d USING (area_id, year)"
)

_GROWTH = (
    f"CASE WHEN {num('v.birth_rate')} IS NOT NULL AND d.death_rate IS NOT NULL AND v.net_migration IS NOT NULL "
    f"THEN {num('v.birth_rate')} - d.death_rate + v.net_migration + 0.0 ELSE 0.0 END"
)

GROWTH_RATE_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, CURRENT_VITALS, STORED_RATE) + (
    f"SELECT area_id, year, v.birth_rate, d.death_rate, v.net_migration, {_GROWTH} AS growth_rate "
    "FROM cur_vitals v JOIN deaths_rate d USING (area_id, year)"
)

TOTAL_DEATHS_SQL = with_ctes(CURRENT_DEATHS) + (
    "SELECT area_id, sum(total_deaths) AS total_deaths FROM cur_deaths GROUP BY area_id"
)

CUMULATIVE_BIRTH_RATE_SQL = with_ctes(CURRENT_VITALS) + (
    f"SELECT area_id, round(sum({num('birth_rate')}), 9) AS cumulative_birth_rate FROM cur_vitals GROUP BY area_id"
)

CUMULATIVE_DEATH_RATE_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, STORED_RATE) + (
    "SELECT area_id, sum(death_rate) AS cumulative_death_rate FROM deaths_rate GROUP BY area_id"
)

_RECENT_DEATHS = "year > (SELECT max(year) FROM cur_deaths) - 50"

RECENT_TOTAL_DEATHS_SQL = with_ctes(CURRENT_DEATHS) + (
    f"SELECT area_id, sum(total_deaths) AS total_deaths FROM cur_deaths WHERE {_RECENT_DEATHS} GROUP BY area_id"
)

RECENT_CUMULATIVE_BIRTH_RATE_SQL = with_ctes(CURRENT_VITALS) + (
    f"SELECT area_id, round(sum({num('birth_rate')}), 9) AS cumulative_birth_rate FROM cur_vitals "
    "WHERE year > (SELECT max(year) FROM cur_vitals) - 50 GROUP BY area_id"
)

RECENT_CUMULATIVE_DEATH_RATE_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, STORED_RATE) + (
    f"SELECT area_id, sum(death_rate) AS cumulative_death_rate FROM deaths_rate WHERE {_RECENT_DEATHS} "
    "GROUP BY area_id"
)

# Every pairing of an area's population rows with its deaths rows, NULL as 0.
_CROSS_PAIRS = (
    "pairs AS (SELECT p.area_id, coalesce(p.total_population, 0.0) AS x, coalesce(d.total_deaths, 0.0) AS y "
    "FROM cur_pop p JOIN cur_deaths d ON p.area_id = d.area_id)"
)

CORRELATION_ALL_PAIRS_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, _CROSS_PAIRS) + (
    "SELECT area_id, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN 0.0 END AS pearson_r "
    "FROM pairs GROUP BY area_id"
)

POPULATION_DEATHS_MOMENTS_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, _CROSS_PAIRS) + (
    "SELECT area_id, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y, sum(x * y) AS sum_xy, "
    "sum(x * x) AS sum_xx, sum(y * y) AS sum_yy FROM pairs GROUP BY area_id"
)


def _pearson_sql(group: str, having: str = "") -> str:
    pairs = (
        f"pairs AS (SELECT {group} AS g, p.total_population AS x, d.total_deaths AS y "
        "FROM cur_pop p JOIN cur_deaths d USING (area_id, year))"
    )
    means = (
        "means AS (SELECT g, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, "
        "avg(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS mx, "
        "avg(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS my FROM pairs GROUP BY g)"
    )
    sums = (
        "sums AS (SELECT g, any_value(n) AS n, sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx, "
        "sum((y - my) * (y - my)) AS syy FROM means LEFT JOIN pairs USING (g) "
        "WHERE x IS NOT NULL AND y IS NOT NULL OR n = 0 GROUP BY g)"
    )
    r = round2("sxy / sqrt(sxx * syy)")
    return with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, pairs, means, sums) + (
        f"SELECT g AS {group.split('.')[-1]}, n AS n_pairs, "
        f"CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN {r} END AS pearson_r FROM sums {having}"
    )


CORRELATION_BY_YEAR_SQL = _pearson_sql("area_id")
CORRELATION_BY_COUNTRY_SQL = _pearson_sql("d.country_name", "WHERE n > 0")


def _interval_sql(group: str) -> str:
    agg = (
        f"agg AS (SELECT {group}, {mean2('life_expectancy')} AS m, {decimal2('stddev_samp(life_expectancy)')} AS s, "
        f"count(life_expectancy) AS n FROM cur_vitals GROUP BY {group})"
    )
    return with_ctes(CURRENT_VITALS, agg) + (
        f"SELECT {group}, m AS mean_life_expectancy, s AS stddev_life_expectancy, n AS sample_size, "
        f"{decimal2('m - 1.96 * s / sqrt(n)')} AS ci_lower, {decimal2('m + 1.96 * s / sqrt(n)')} AS ci_upper FROM agg"
    )


LIFE_EXPECTANCY_CI_SQL = _interval_sql("area_id")
LIFE_EXPECTANCY_CI_BY_COUNTRY_SQL = _interval_sql("country_name")


def number_text(x: str) -> str:
    """SQL for plain decimal text without trailing zeros or point."""
    return f"regexp_replace(CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR), '\\.?0+$', '')"


LIFE_EXPECTANCY_CI_LABEL_SQL = (
    "WITH ci AS (" + LIFE_EXPECTANCY_CI_SQL + ") "
    f"SELECT area_id, CASE WHEN sample_size > 1 THEN {number_text('ci_lower')} || ' to ' || "
    f"{number_text('ci_upper')} END AS life_expectancy_ci FROM ci"
)

POPULATION_PCT_CHANGE_SQL = with_ctes(CURRENT_POPULATION, POP_CHANGE) + (
    "SELECT area_id, year, total_population, previous_value, "
    f"{pct('total_population', 'previous_value')} AS population_pct_change FROM pop_change"
)

DEATHS_PCT_CHANGE_SQL = with_ctes(CURRENT_DEATHS, DEATHS_CHANGE) + (
    "SELECT area_id, year, total_deaths, previous_value, "
    f"{pct('total_deaths', 'previous_value')} AS deaths_pct_change FROM deaths_change"
)


def _elasticity_sql(numerator: str, denominator: str) -> str:
    both = (
        "both_changes AS (SELECT area_id, year, "
        f"{pct('p.total_population', 'p.previous_value')} AS population_pct_change, "
        f"{pct('d.total_deaths', 'd.previous_value')} AS deaths_pct_change "
        "FROM pop_change p JOIN deaths_change d USING (area_id, year))"
    )
    return with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, POP_CHANGE, DEATHS_CHANGE, both) + (
        "SELECT area_id, year, population_pct_change, deaths_pct_change, "
        f"coalesce({numerator} / NULLIF({denominator}, 0), 0.0) + 0.0 AS elasticity FROM both_changes"
    )


ELASTICITY_SQL = _elasticity_sql("population_pct_change", "deaths_pct_change")
DEATHS_ELASTICITY_SQL = _elasticity_sql("deaths_pct_change", "population_pct_change")

COUNTRY_POPULATION_TOTALS_SQL = with_ctes(CURRENT_POPULATION) + (
    "SELECT country_name, year, sum(total_population) AS total_population, count(*) AS area_count "
    "FROM cur_pop GROUP BY country_name, year"
)

COUNTRY_TOTAL_DEATHS_SQL = with_ctes(CURRENT_DEATHS) + (
    "SELECT country_name, sum(total_deaths) AS total_deaths, count(DISTINCT area_id) AS area_count "
    "FROM cur_deaths GROUP BY country_name"
)

COUNTRY_DEATH_RATE_SQL = with_ctes(
    CURRENT_POPULATION,
    CURRENT_DEATHS,
    f"q AS (SELECT d.country_name, year, {num('d.infant_deaths')} AS infant, p.total_population AS pop "
    "FROM cur_deaths d JOIN cur_pop p USING (area_id, year))",
) + (
    "SELECT country_name, year, sum(infant) AS infant_deaths, sum(pop) AS total_population, "
    "count(*) AS area_count, sum(infant) / NULLIF(sum(pop), 0) * 1000.0 + 0.0 AS death_rate "
    "FROM q WHERE infant IS NOT NULL AND pop IS NOT NULL GROUP BY country_name, year"
)

DEATH_RATE_SPREAD_BY_YEAR_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, PREVIEW_RATE) + (
    "SELECT year, count(*) AS area_count, avg(death_rate) AS mean_death_rate, "
    "min(death_rate) + 0.0 AS min_death_rate, max(death_rate) + 0.0 AS max_death_rate "
    "FROM preview WHERE death_rate IS NOT NULL GROUP BY year"
)

TOP_AREA_DEATH_RATES_SQL = with_ctes(CURRENT_POPULATION, CURRENT_DEATHS, PREVIEW_RATE) + (
    "SELECT country_name, year, rank, area_id, death_rate FROM ("
    "SELECT d.country_name, r.year, r.area_id, r.death_rate + 0.0 AS death_rate, CAST(row_number() OVER "
    "(PARTITION BY d.country_name, r.year ORDER BY r.death_rate DESC, r.area_id ASC) AS INTEGER) AS rank "
    "FROM preview r JOIN cur_deaths d USING (area_id, year) WHERE r.death_rate IS NOT NULL) WHERE rank <= 3"
)


def _extremes_sql(body: str, metric: str, keys: str) -> str:
    order_keys = ", ".join(f"{k} ASC" for k in keys.split(", "))
    sides = []
    for side, direction in (("highest", "DESC"), ("lowest", "ASC")):
        sides.append(
            f"SELECT '{side}' AS side, rank, {keys}, {metric} FROM (SELECT {keys}, {metric}, "
            f"CAST(row_number() OVER (ORDER BY {metric} {direction}, {order_keys}) AS INTEGER) AS rank "
            f"FROM cand) WHERE rank <= 10"
        )
    return (
        f"WITH src AS ({body}), cand AS (SELECT {keys}, {metric} + 0.0 AS {metric} FROM src "
        f"WHERE {metric} IS NOT NULL) " + " UNION ALL ".join(sides)
    )


EXTREMES_DEATH_RATE_SQL = _extremes_sql(DEATH_RATE_SQL, "death_rate", "area_id, year")
EXTREMES_GROWTH_RATE_SQL = _extremes_sql(GROWTH_RATE_SQL, "growth_rate", "area_id, year")
EXTREMES_TOTAL_DEATHS_SQL = _extremes_sql(TOTAL_DEATHS_SQL, "total_deaths", "area_id")
EXTREMES_CUMULATIVE_BIRTH_RATE_SQL = _extremes_sql(CUMULATIVE_BIRTH_RATE_SQL, "cumulative_birth_rate", "area_id")
EXTREMES_CUMULATIVE_DEATH_RATE_SQL = _extremes_sql(CUMULATIVE_DEATH_RATE_SQL, "cumulative_death_rate", "area_id")
EXTREMES_LIFE_EXPECTANCY_SQL = _extremes_sql(LIFE_EXPECTANCY_CI_SQL, "mean_life_expectancy", "area_id")
EXTREMES_POPULATION_CHANGE_SQL = _extremes_sql(POPULATION_PCT_CHANGE_SQL, "population_pct_change", "area_id, year")
EXTREMES_DEATHS_CHANGE_SQL = _extremes_sql(DEATHS_PCT_CHANGE_SQL, "deaths_pct_change", "area_id, year")

GROWTH_LABEL_COUNTS_SQL = (
    "SELECT year, count(*) AS area_count, "
    "count(*) FILTER (WHERE growth_rate < 0) AS decline_areas, "
    "count(*) FILTER (WHERE NOT coalesce(growth_rate < 0, false)) AS growth_areas, "
    "count(*) FILTER (WHERE growth_rate < 0) / count(*) + 0.0 AS decline_share "
    f"FROM ({GROWTH_RATE_SQL}) g GROUP BY year"
)

LIFE_EXPECTANCY_TREND_SQL = with_ctes(CURRENT_VITALS) + (
    "SELECT area_id, count(*) AS year_count, min(year) AS first_year, max(year) AS last_year, "
    "CASE WHEN count(*) >= 2 THEN "
    "sum((year - my) * (life_expectancy - mle)) / NULLIF(sum((year - my) * (year - my)), 0) + 0.0 END "
    "AS life_expectancy_slope FROM (SELECT area_id, year, life_expectancy, "
    "avg(year) OVER (PARTITION BY area_id) AS my, avg(life_expectancy) OVER (PARTITION BY area_id) AS mle "
    "FROM cur_vitals WHERE life_expectancy IS NOT NULL) GROUP BY area_id"
)

POPULATION_SHARE_BY_COUNTRY_SQL = with_ctes(CURRENT_POPULATION) + (
    "SELECT area_id, year, country_name, total_population, country_population, "
    "total_population / NULLIF(country_population, 0) + 0.0 AS population_share FROM ("
    "SELECT area_id, year, country_name, total_population, "
    "sum(total_population) OVER (PARTITION BY country_name, year) AS country_population "
    "FROM cur_pop WHERE total_population IS NOT NULL)"
)
