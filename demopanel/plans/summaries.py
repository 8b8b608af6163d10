"""Per-area, per-country and per-year summaries of the current panels.

Country groups follow country_name exactly as stored, so spelling variants
form their own groups. One country holds about a tenth of all rows; every
country-level figure is a built-in aggregate that Spark combines partially
on the map side, so the hot group never lands on one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.functions.numeric import plus_zero, safe_ratio, to_double
from demopanel.operators.joins import join_panels, semi
from demopanel.operators.stats import cross_pair_moments, cross_pair_pearson, interval_label, mean_interval, pearson
from demopanel.plans.rates import PER_THOUSAND
from demopanel.sources.tables import ENTITY, KEY, PERIOD

# Quantile sketches keep a relative rank error of 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Target relative standard deviation of the distinct-count sketch.
SKETCH_BITS = 14


def last_periods(df: DataFrame, n: int, reference: DataFrame | None = None, period: str = PERIOD) -> DataFrame:
    """Rows of the last n periods: period > Y - n, Y the greatest period of `reference`.

    Y comes from a scalar subquery that Spark runs once; `reference`
    defaults to `df` itself.
    """
    ref = df if reference is None else reference
    latest = ref.select(F.max(period)).scalar()
    return df.where(F.col(period) > latest - F.lit(n))


def area_total(df: DataFrame, value, out: str, entity: str = ENTITY) -> DataFrame:
    """Per entity: sum of the non-NULL values, NULL when none is present."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(entity).agg(F.sum(v).alias(out))


def total_deaths(deaths: DataFrame) -> DataFrame:
    """area_id, total_deaths summed over all years."""
    return area_total(deaths, "total_deaths", "total_deaths")


def cumulative_birth_rate(vitals: DataFrame) -> DataFrame:
    """area_id, cumulative_birth_rate: plain sum of yearly birth rates that are numbers.

    The rates have few decimals. Rounding to nine removes what adding them as
    doubles leaves behind, so that areas of equal totals rank as equal.
    """
    sums = area_total(vitals, to_double("birth_rate"), "cumulative_birth_rate")
    return sums.withColumn("cumulative_birth_rate", F.round("cumulative_birth_rate", 9))


def cumulative_death_rate(deaths_with_rate: DataFrame) -> DataFrame:
    """area_id, cumulative_death_rate: plain sum of the stored yearly death rates."""
    return area_total(deaths_with_rate, "death_rate", "cumulative_death_rate")


def correlation_all_pairs(population: DataFrame, deaths: DataFrame) -> DataFrame:
    """area_id, pearson_r over every cross-year pairing: 0 or NULL by construction."""
    return cross_pair_pearson(population, deaths, ENTITY, "total_population", "total_deaths")


def population_deaths_moments(population: DataFrame, deaths: DataFrame) -> DataFrame:
    """area_id, n, sum_x, sum_y, sum_xy, sum_xx, sum_yy over every cross-year pairing."""
    mom = cross_pair_moments(population, deaths, ENTITY, "total_population", "total_deaths")
    return mom.select(ENTITY, "n", "sum_x", "sum_y", "sum_xy", "sum_xx", "sum_yy")


def _same_year_pairs(population: DataFrame, deaths: DataFrame, carry=()) -> DataFrame:
    return join_panels(
        population.select(*KEY, "total_population"), deaths.select(*KEY, *carry, "total_deaths")
    )


def correlation_by_year(population: DataFrame, deaths: DataFrame) -> DataFrame:
    """area_id, n_pairs, pearson_r of population and deaths in the same year, for areas that both tables have.

    An area whose tables share no year has no pairs.
    """
    figures = population.select(*KEY, "total_population").join(deaths.select(*KEY, "total_deaths"), list(KEY), "full")
    found = pearson(figures, ENTITY, "total_population", "total_deaths")
    # Which tables have an area can't be told from its figures, which may be NULL.
    return semi(semi(found, population, [ENTITY]), deaths, [ENTITY])


def correlation_by_country(population: DataFrame, deaths: DataFrame) -> DataFrame:
    """country_name, n_pairs, pearson_r over all area-years of the country."""
    pairs = _same_year_pairs(population, deaths, carry=("country_name",))
    out = pearson(pairs, "country_name", "total_population", "total_deaths")
    return out.where(F.col("n_pairs") > 0)


def life_expectancy_ci(vitals: DataFrame, group: str = ENTITY) -> DataFrame:
    """Per group: rounded mean, stddev, sample size and 95% bounds of life expectancy."""
    out = mean_interval(vitals, group, "life_expectancy", z=1.96)
    return out.select(
        group, "mean_life_expectancy", "stddev_life_expectancy", "sample_size", "ci_lower", "ci_upper"
    )


def life_expectancy_ci_label(vitals: DataFrame) -> DataFrame:
    """area_id, life_expectancy_ci as 'lower to upper', NULL below two values."""
    return interval_label(mean_interval(vitals, ENTITY, "life_expectancy", z=1.96), ENTITY)


def country_population_totals(population: DataFrame) -> DataFrame:
    """country_name, year, total_population, area_count."""
    return population.groupBy("country_name", PERIOD).agg(
        F.sum("total_population").alias("total_population"), F.count(F.lit(1)).alias("area_count")
    )


def country_total_deaths(deaths: DataFrame) -> DataFrame:
    """country_name, total_deaths, area_count (distinct areas)."""
    return deaths.groupBy("country_name").agg(
        F.sum("total_deaths").alias("total_deaths"), F.count_distinct(ENTITY).alias("area_count")
    )


def country_death_rate(population: DataFrame, deaths: DataFrame) -> DataFrame:
    """Under-one death rate per country and year from the summed figures of its areas.

    An area-year counts when it has both rows, a numeric under-one figure and
    a population. Output: country_name, year, infant_deaths, total_population,
    area_count, death_rate (NULL when the summed population is 0).
    """
    pairs = join_panels(
        deaths.select(*KEY, "country_name", to_double("infant_deaths").alias("_infant")),
        population.select(*KEY, "total_population"),
    ).where(F.col("_infant").isNotNull() & F.col("total_population").isNotNull())
    agg = pairs.groupBy("country_name", PERIOD).agg(
        F.sum("_infant").alias("infant_deaths"),
        F.sum("total_population").alias("total_population"),
        F.count(F.lit(1)).alias("area_count"),
    )
    rate = plus_zero(safe_ratio("infant_deaths", "total_population") * F.lit(PER_THOUSAND))
    return agg.withColumn("death_rate", rate)


def death_rate_spread_by_year(rates: DataFrame) -> DataFrame:
    """year, area_count, mean_death_rate, min_death_rate, max_death_rate over non-NULL rates."""
    vals = rates.where(F.col("death_rate").isNotNull())
    return vals.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("area_count"),
        F.avg("death_rate").alias("mean_death_rate"),
        plus_zero(F.min("death_rate")).alias("min_death_rate"),
        plus_zero(F.max("death_rate")).alias("max_death_rate"),
    )


def approx_death_rate_quantiles(rates: DataFrame) -> DataFrame:
    """year, rate_count, p10, p50, p90 of the non-NULL death rates, from a mergeable sketch."""
    vals = rates.where(F.col("death_rate").isNotNull())
    q = F.percentile_approx("death_rate", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    agg = vals.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("rate_count"), q.alias("_q"))
    return agg.select(
        PERIOD,
        "rate_count",
        plus_zero(F.col("_q")[0]).alias("p10"),
        plus_zero(F.col("_q")[1]).alias("p50"),
        plus_zero(F.col("_q")[2]).alias("p90"),
    )


def approx_distinct_areas_by_country(deaths_raw: DataFrame) -> DataFrame:
    """country_name, row_count (exact) and approx_areas (a HyperLogLog sketch; the error is about 1% at most)."""
    return deaths_raw.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(ENTITY, SKETCH_BITS)).alias("approx_areas"),
    )


def approx_life_expectancy_median(vitals: DataFrame) -> DataFrame:
    """country_name, value_count, median_life_expectancy from a mergeable quantile sketch."""
    vals = vitals.where(F.col("life_expectancy").isNotNull())
    return vals.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("life_expectancy", 0.5, QUANTILE_ACCURACY).alias("median_life_expectancy"),
    )
