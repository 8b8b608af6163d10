"""Every job with a reference statement matches it in DuckDB, on a clean and a dirty sample."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_connection

from demopanel.jobs import (
    analyses,
    analyses_sql,
    areas,
    areas_sql,
    balance_sql,
    countries,
    countries_sql,
    demography,
    demography_sql,
    licenses,
    licenses_sql,
    quality,
    quality_sql,
    tables,
    tables_sql,
)

A, Q, T = analyses, quality, tables
AS, BS, QS, TS = analyses_sql, balance_sql, quality_sql, tables_sql
K2 = ["area_id", "year"]

CASES = [
    (A.death_rate, AS.DEATH_RATE_SQL, K2),
    (A.join_population_deaths, AS.JOIN_POPULATION_DEATHS_SQL, K2),
    (A.join_vitals_deaths, AS.JOIN_VITALS_DEATHS_SQL, K2),
    (A.growth_rate, AS.GROWTH_RATE_SQL, K2),
    (A.total_deaths, AS.TOTAL_DEATHS_SQL, ["area_id"]),
    (A.cumulative_birth_rate, AS.CUMULATIVE_BIRTH_RATE_SQL, ["area_id"]),
    (A.cumulative_death_rate, AS.CUMULATIVE_DEATH_RATE_SQL, ["area_id"]),
    (A.recent_total_deaths, AS.RECENT_TOTAL_DEATHS_SQL, ["area_id"]),
    (A.recent_cumulative_birth_rate, AS.RECENT_CUMULATIVE_BIRTH_RATE_SQL, ["area_id"]),
    (A.recent_cumulative_death_rate, AS.RECENT_CUMULATIVE_DEATH_RATE_SQL, ["area_id"]),
    (A.correlation_all_pairs, AS.CORRELATION_ALL_PAIRS_SQL, ["area_id"]),
    (A.population_deaths_moments, AS.POPULATION_DEATHS_MOMENTS_SQL, ["area_id"]),
    (A.correlation_by_year, AS.CORRELATION_BY_YEAR_SQL, ["area_id"]),
    (A.correlation_by_country, AS.CORRELATION_BY_COUNTRY_SQL, ["country_name"]),
    (A.life_expectancy_ci, AS.LIFE_EXPECTANCY_CI_SQL, ["area_id"]),
    (A.life_expectancy_ci_by_country, AS.LIFE_EXPECTANCY_CI_BY_COUNTRY_SQL, ["country_name"]),
    (A.life_expectancy_ci_label, AS.LIFE_EXPECTANCY_CI_LABEL_SQL, ["area_id"]),
    (A.population_pct_change, AS.POPULATION_PCT_CHANGE_SQL, K2),
    (A.deaths_pct_change, AS.DEATHS_PCT_CHANGE_SQL, K2),
    (A.elasticity, AS.ELASTICITY_SQL, K2),
    (A.deaths_elasticity, AS.DEATHS_ELASTICITY_SQL, K2),
    (A.country_population_totals, AS.COUNTRY_POPULATION_TOTALS_SQL, ["country_name", "year"]),
    (A.country_total_deaths, AS.COUNTRY_TOTAL_DEATHS_SQL, ["country_name"]),
    (A.country_death_rate, AS.COUNTRY_DEATH_RATE_SQL, ["country_name", "year"]),
    (A.death_rate_spread_by_year, AS.DEATH_RATE_SPREAD_BY_YEAR_SQL, ["year"]),
    (A.top_area_death_rates, AS.TOP_AREA_DEATH_RATES_SQL, ["country_name", "year", "rank"]),
    (A.growth_label_counts, AS.GROWTH_LABEL_COUNTS_SQL, ["year"]),
    (A.life_expectancy_trend, AS.LIFE_EXPECTANCY_TREND_SQL, ["area_id"]),
    (A.population_share_by_country, AS.POPULATION_SHARE_BY_COUNTRY_SQL, K2),
    (A.extremes_death_rate, AS.EXTREMES_DEATH_RATE_SQL, ["side", "rank"]),
    (A.extremes_growth_rate, AS.EXTREMES_GROWTH_RATE_SQL, ["side", "rank"]),
    (A.extremes_total_deaths, AS.EXTREMES_TOTAL_DEATHS_SQL, ["side", "rank"]),
    (A.extremes_cumulative_birth_rate, AS.EXTREMES_CUMULATIVE_BIRTH_RATE_SQL, ["side", "rank"]),
    (A.extremes_cumulative_death_rate, AS.EXTREMES_CUMULATIVE_DEATH_RATE_SQL, ["side", "rank"]),
    (A.extremes_life_expectancy, AS.EXTREMES_LIFE_EXPECTANCY_SQL, ["side", "rank"]),
    (A.extremes_population_change, AS.EXTREMES_POPULATION_CHANGE_SQL, ["side", "rank"]),
    (A.extremes_deaths_change, AS.EXTREMES_DEATHS_CHANGE_SQL, ["side", "rank"]),
    (A.country_growth_rate, BS.COUNTRY_GROWTH_RATE_SQL, ["country_name", "year"]),
    (A.population_balance, BS.POPULATION_BALANCE_SQL, K2),
    (A.complete_population_series, BS.COMPLETE_POPULATION_SERIES_SQL, K2),
    (A.death_rate_rank_shift, BS.DEATH_RATE_RANK_SHIFT_SQL, ["area_id"]),
    (demography.build_demography_panel, demography_sql.DEMOGRAPHY_PANEL_SQL, K2),
    (demography.country_report, demography_sql.COUNTRY_REPORT_SQL, ["country_name"]),
    (demography.growth_drivers, demography_sql.GROWTH_DRIVERS_SQL, ["country_name"]),
    (areas.figures_as_known, areas_sql.FIGURES_AS_KNOWN_SQL, [*K2, "known_from"]),
    (areas.decline_periods, areas_sql.DECLINE_PERIODS_SQL, ["area_id"]),
    (areas.similar_areas, areas_sql.SIMILAR_AREAS_SQL, ["area_id", "rank"]),
    (countries.country_spellings, countries_sql.COUNTRY_SPELLINGS_SQL, ["spelling"]),
    (countries.unify_country_names, countries_sql.UNIFY_COUNTRY_NAMES_SQL, None),
    (countries.death_rate_by_level, countries_sql.DEATH_RATE_BY_LEVEL_SQL, ["level", "country_name", "area_id", "decade"]),
    (countries.excess_deaths, countries_sql.EXCESS_DEATHS_SQL, ["country_name", "year"]),
    (countries.deaths_change_drivers, countries_sql.DEATHS_CHANGE_DRIVERS_SQL, ["country_name"]),
    (countries.nowcast_deaths, countries_sql.NOWCAST_DEATHS_SQL, ["country_name", "year"]),
    (licenses.license_texts, licenses_sql.LICENSE_TEXTS_SQL, ["doc_id", "license_id"]),
    (T.reopen_stored_versions, TS.STORED_VERSION_CHANGES_SQL, K2),
    (T.table_scan, TS.TABLE_SCAN_SQL, None),
    (T.add_column, TS.ADD_COLUMN_SQL, None),
    (T.drop_column, TS.DROP_COLUMN_SQL, None),
    (T.current_rows, TS.CURRENT_ROWS_SQL, K2),
    (T.staged_table, TS.STAGED_TABLE_SQL, K2),
    (T.persist_table, TS.PERSIST_TABLE_SQL, K2),
    (T.store_death_rate, TS.STORE_DEATH_RATE_SQL, K2),
    (T.store_growth_rate, TS.STORE_GROWTH_RATE_SQL, K2),
    (T.store_growth_label, TS.STORE_GROWTH_LABEL_SQL, K2),
    (T.store_pearson_correlation, TS.STORE_PEARSON_CORRELATION_SQL, K2),
    (T.store_deaths_change, TS.STORE_DEATHS_CHANGE_SQL, K2),
    (T.store_elasticity, TS.STORE_ELASTICITY_SQL, K2),
    (T.enrich_deaths_table, TS.ENRICH_DEATHS_TABLE_SQL, K2),
    (T.enrich_population_table, TS.ENRICH_POPULATION_TABLE_SQL, K2),
    (T.enrich_vitals_table, TS.ENRICH_VITALS_TABLE_SQL, K2),
    (Q.parse_numeric_text, QS.PARSE_NUMERIC_TEXT_SQL, None),
    (Q.non_numeric_values, QS.NON_NUMERIC_VALUES_SQL, None),
    (Q.duplicate_keys, QS.DUPLICATE_KEYS_SQL, ["table_name", "area_id", "year"]),
    (Q.unmatched_panel_keys, QS.UNMATCHED_PANEL_KEYS_SQL, K2),
    (Q.year_gaps, QS.YEAR_GAPS_SQL, ["table_name", "area_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, key, sample):
    source = f"{data_root}/{sample}"
    expected = duck_connection(source).execute(sql).df()
    assert_same_rows(job(spark, source), expected, key)
