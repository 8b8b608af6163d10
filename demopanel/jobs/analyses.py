"""Analysis jobs: each reads the raw panels from a folder of Parquet tables,
reduces them to current rows and returns the analysis as a lazy DataFrame.

Every function takes (spark, source_dir), where source_dir holds
population_demography, deaths_demography and life_fertility_migration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.operators.current import current_rows
from demopanel.operators.joins import join_panels
from demopanel.operators.ranking import extremes, top_per_group
from demopanel.plans import balance, changes, rates, summaries, trends
from demopanel.sources.tables import DEATHS, ENTITY, KEY, PERIOD, POPULATION, VITALS, load_named

# How many years count as "recent" in the report (its last 50 years).
RECENT_YEARS = 50
# Rows per side in the highest/lowest reports, and areas per country-year in the top report.
EXTREMES_K = 10
TOP_AREAS_K = 3


def current(
    spark: SparkSession,
    source_dir: str,
    name: str,
    deal_by: Sequence[str] | None = None,
    figures: Sequence[str] | None = None,
) -> DataFrame:
    """One current row per (area_id, year) of a raw panel."""
    return current_rows(load_named(spark, source_dir, name), deal_by=deal_by, figures=figures)


def _pop(spark, d):
    return current(spark, d, POPULATION)


def _deaths(spark, d, deal_by=None):
    return current(spark, d, DEATHS, deal_by)


def _vitals(spark, d, deal_by=None, figures=None):
    return current(spark, d, VITALS, deal_by, figures)


def join_population_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population and deaths figures of each area-year present in both tables."""
    return join_panels(
        _pop(spark, source_dir).select(*KEY, "area_name", "total_population"),
        _deaths(spark, source_dir).select(*KEY, "total_deaths", "infant_deaths"),
    )


def join_vitals_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vitals and deaths figures of each area-year present in both tables."""
    return join_panels(
        _vitals(spark, source_dir).select(
            *KEY, "birth_rate", "net_migration", "life_expectancy", "fertility_rate"
        ),
        _deaths(spark, source_dir).select(*KEY, "total_deaths", "infant_deaths"),
    )


def death_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Under-one deaths per 1,000 people per area-year (question 1)."""
    return rates.death_rate(_pop(spark, source_dir), _deaths(spark, source_dir))


def _stored_rates(spark, source_dir, deaths=None, deal_by=None):
    d = _deaths(spark, source_dir, deal_by) if deaths is None else deaths
    return rates.with_death_rate(d, _pop(spark, source_dir))


def growth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth rate minus stored death rate plus net migration per area-year (question 2)."""
    stored = _stored_rates(spark, source_dir, deal_by=KEY).select(*KEY, "death_rate")
    # The few columns left go on to other tasks, so that no task holds the whole rows of two tables to sort them.
    # For the same reason the population, whose rows are the widest, is not dealt by year too.
    stored = stored.hint("rebalance", *map(F.col, KEY))
    vitals = _vitals(spark, source_dir, deal_by=KEY, figures=("birth_rate", "net_migration"))
    return rates.growth_rate(vitals, stored)


def total_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per area summed over all years (question 3)."""
    return summaries.total_deaths(_deaths(spark, source_dir))


def cumulative_birth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of each area's yearly birth rates (question 4)."""
    return summaries.cumulative_birth_rate(_vitals(spark, source_dir))


def cumulative_death_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of each area's stored yearly death rates (question 5)."""
    return summaries.cumulative_death_rate(_stored_rates(spark, source_dir))


def _recent(spark, source_dir, name):
    raw = load_named(spark, source_dir, name)
    return summaries.last_periods(current_rows(raw), RECENT_YEARS, reference=raw)


def recent_total_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per area over the last 50 years of the deaths table."""
    return summaries.total_deaths(_recent(spark, source_dir, DEATHS))


def recent_cumulative_birth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of birth rates per area over the last 50 years of the vitals table."""
    return summaries.cumulative_birth_rate(_recent(spark, source_dir, VITALS))


def recent_cumulative_death_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of stored death rates per area over the last 50 years of the deaths table."""
    recent = _recent(spark, source_dir, DEATHS)
    return summaries.cumulative_death_rate(_stored_rates(spark, source_dir, deaths=recent))


def correlation_all_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The all-pairs coefficient per area, 0 or NULL by construction (question 6, all-pairs form)."""
    return summaries.correlation_all_pairs(_pop(spark, source_dir), _deaths(spark, source_dir))


def population_deaths_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and sums behind the all-pairs coefficient, per area."""
    return summaries.population_deaths_moments(_pop(spark, source_dir), _deaths(spark, source_dir))


def correlation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same-year Pearson correlation of population and deaths per area (question 6 as asked)."""
    return summaries.correlation_by_year(_pop(spark, source_dir), _deaths(spark, source_dir))


def correlation_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same-year Pearson correlation of population and deaths per country."""
    return summaries.correlation_by_country(_pop(spark, source_dir), _deaths(spark, source_dir))


def life_expectancy_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """95% interval of life expectancy per area (question 7)."""
    return summaries.life_expectancy_ci(_vitals(spark, source_dir))


def life_expectancy_ci_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 95% interval per area as text 'lower to upper'."""
    return summaries.life_expectancy_ci_label(_vitals(spark, source_dir))


def life_expectancy_ci_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """95% interval of life expectancy per country over its area-years."""
    return summaries.life_expectancy_ci(_vitals(spark, source_dir), group="country_name")


def population_pct_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year population change per area (question 8)."""
    return changes.population_pct_change(_pop(spark, source_dir))


def deaths_pct_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year deaths change per area (question 9)."""
    return changes.deaths_pct_change(_deaths(spark, source_dir))


def elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population change over deaths change per area-year (question 10, population over deaths)."""
    return changes.elasticity(_pop(spark, source_dir), _deaths(spark, source_dir), "population")


def deaths_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths change over population change per area-year (question 10 as described)."""
    return changes.elasticity(_pop(spark, source_dir), _deaths(spark, source_dir), "deaths")


def country_population_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population per country and year, summed over its areas."""
    return summaries.country_population_totals(_pop(spark, source_dir))


def country_total_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per country over all years, summed over its areas."""
    return summaries.country_total_deaths(_deaths(spark, source_dir))


def country_death_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Under-one death rate per country and year from summed area figures."""
    return summaries.country_death_rate(_pop(spark, source_dir), _deaths(spark, source_dir))


def death_rate_spread_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, lowest and highest area death rate per year."""
    return summaries.death_rate_spread_by_year(death_rate(spark, source_dir))


def growth_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas labelled DECLINE and GROWTH per year, and the declining share."""
    return trends.growth_label_counts(growth_rate(spark, source_dir))


def life_expectancy_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares yearly change in life expectancy per area."""
    return trends.life_expectancy_trend(_vitals(spark, source_dir))


def population_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's share of its country's population per year."""
    return trends.population_share_by_country(_pop(spark, source_dir))


def approx_death_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of area death rates per year."""
    return summaries.approx_death_rate_quantiles(death_rate(spark, source_dir))


def approx_distinct_areas_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored deaths rows and approximate distinct areas per country spelling."""
    return summaries.approx_distinct_areas_by_country(load_named(spark, source_dir, DEATHS))


def approx_life_expectancy_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median life expectancy per country over its current area-years."""
    return summaries.approx_life_expectancy_median(_vitals(spark, source_dir))


def top_area_death_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three areas with the highest death rate in each country and year."""
    rated = rates.death_rate(_pop(spark, source_dir), _deaths(spark, source_dir), carry=["country_name"])
    top = top_per_group(rated, ["country_name", PERIOD], "death_rate", [ENTITY], TOP_AREAS_K)
    return top.select("country_name", PERIOD, "rank", ENTITY, "death_rate")


def extremes_death_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten highest and ten lowest area-year death rates (question 1)."""
    return extremes(death_rate(spark, source_dir), "death_rate", list(KEY), EXTREMES_K)


def extremes_growth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten highest and ten lowest area-year growth rates (question 2)."""
    return extremes(growth_rate(spark, source_dir), "growth_rate", list(KEY), EXTREMES_K)


def extremes_total_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten areas with the most and ten with the fewest deaths (question 3)."""
    return extremes(total_deaths(spark, source_dir), "total_deaths", [ENTITY], EXTREMES_K)


def extremes_cumulative_birth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten highest and ten lowest cumulative birth rates (question 4)."""
    return extremes(
        cumulative_birth_rate(spark, source_dir), "cumulative_birth_rate", [ENTITY], EXTREMES_K
    )


def extremes_cumulative_death_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten highest and ten lowest cumulative death rates (question 5)."""
    return extremes(
        cumulative_death_rate(spark, source_dir), "cumulative_death_rate", [ENTITY], EXTREMES_K
    )


def extremes_life_expectancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten highest and ten lowest mean life expectancies (question 7)."""
    return extremes(
        life_expectancy_ci(spark, source_dir), "mean_life_expectancy", [ENTITY], EXTREMES_K
    )


def extremes_population_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten largest and ten smallest population changes (question 8)."""
    return extremes(
        population_pct_change(spark, source_dir), "population_pct_change", list(KEY), EXTREMES_K
    )


def extremes_deaths_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten largest and ten smallest deaths changes (question 9)."""
    return extremes(deaths_pct_change(spark, source_dir), "deaths_pct_change", list(KEY), EXTREMES_K)


def country_growth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth rate per country and year from the summed counts of its areas."""
    return balance.country_growth_rate(_pop(spark, source_dir), _deaths(spark, source_dir), _vitals(spark, source_dir))


def population_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported population of each area-year against what births, deaths and migration lead to expect."""
    return balance.population_balance(_pop(spark, source_dir), _deaths(spark, source_dir), _vitals(spark, source_dir))


def complete_population_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """An unbroken yearly population series for each area."""
    return balance.complete_population_series(_pop(spark, source_dir))


def death_rate_rank_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each area's rank by under-one death rate in its country changed from its first to its last year."""
    return balance.death_rate_rank_shift(_pop(spark, source_dir), _deaths(spark, source_dir))
