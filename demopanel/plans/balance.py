"""Population figures set against births, deaths and migration, and against each other over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demopanel.functions.numeric import safe_ratio, to_double
from demopanel.operators.joins import join_panels
from demopanel.sources.tables import ENTITY, KEY, PERIOD


def country_growth_rate(population: DataFrame, deaths: DataFrame, vitals: DataFrame) -> DataFrame:
    """Growth per 1,000 people by country and year from the summed counts of its areas, so populous areas weigh more.

    Only area-years with a population, infant deaths, a birth rate and a
    migration figure count. country_name is that of the deaths row.
    """
    figures = join_panels(
        join_panels(
            population.select(*KEY, "total_population"),
            deaths.select(*KEY, "country_name", to_double("infant_deaths").alias("infant_deaths")),
        ),
        vitals.select(*KEY, to_double("birth_rate").alias("birth_rate"), "net_migration"),
    ).dropna(subset=["total_population", "infant_deaths", "birth_rate", "net_migration"])
    sums = figures.groupBy("country_name", PERIOD).agg(
        F.count("*").alias("area_count"),
        F.sum("total_population").alias("total_population"),
        F.sum(F.col("birth_rate") * F.col("total_population") / 1000).alias("births"),
        F.sum("infant_deaths").alias("infant_deaths"),
        F.sum(F.col("net_migration") * F.col("total_population") / 1000).alias("net_migrants"),
    )
    growth = F.col("births") - F.col("infant_deaths") + F.col("net_migrants")
    return sums.withColumn("growth_rate", safe_ratio(growth, "total_population") * 1000)


def population_balance(population: DataFrame, deaths: DataFrame, vitals: DataFrame) -> DataFrame:
    """Each area-year's population against the year before plus births and migrants minus deaths."""
    series = Window.partitionBy(ENTITY).orderBy(PERIOD)
    before = F.when(F.lag(PERIOD).over(series) == F.col(PERIOD) - 1, F.lag("total_population").over(series))
    figures = join_panels(
        join_panels(
            population.select(*KEY, "total_population", before.alias("previous_population")),
            deaths.select(*KEY, "total_deaths"),
        ),
        vitals.select(*KEY, to_double("birth_rate").alias("birth_rate"), "net_migration"),
    ).dropna().where("previous_population > 0")
    growth = 1 + (F.col("birth_rate") + F.col("net_migration")) / 1000
    figures = figures.withColumn("expected_population", F.col("previous_population") * growth - F.col("total_deaths"))
    figures = figures.withColumn("difference", F.col("total_population") - F.col("expected_population"))
    return figures.select(
        *KEY, "previous_population", "total_population", "expected_population", "difference",
        (F.col("difference") / F.col("previous_population") * 100).alias("difference_pct"),
    )


def complete_population_series(population: DataFrame) -> DataFrame:
    """Every year from an area's first to its last figure; missing years lie on the line between their neighbours."""
    series = Window.partitionBy(ENTITY).orderBy(PERIOD)
    reported = population.where("total_population is not null").select(
        *KEY, "total_population", F.lead(PERIOD).over(series).alias("next_year"),
        F.lead("total_population").over(series).alias("next_population"),
    )
    last = F.greatest(F.col(PERIOD), F.coalesce(F.col("next_year") - 1, F.col(PERIOD)))
    years = reported.withColumn("each_year", F.explode(F.sequence(PERIOD, last)))
    passed = (F.col("each_year") - F.col(PERIOD)) / (F.col("next_year") - F.col(PERIOD))
    is_filled = F.col("each_year") > F.col(PERIOD)
    line = F.col("total_population") + (F.col("next_population") - F.col("total_population")) * passed
    return years.select(
        ENTITY, F.col("each_year").alias(PERIOD),
        F.when(is_filled, line).otherwise(F.col("total_population")).alias("total_population"), is_filled.alias("is_filled"),
    )


def death_rate_rank_shift(population: DataFrame, deaths: DataFrame) -> DataFrame:
    """Each area's rank by under-one death rate in its country, in its first and last year with a rate.

    An area belongs to the country spelling that most of its deaths rows have,
    the smallest one of equally frequent ones.
    """
    spellings = deaths.groupBy(ENTITY, "country_name").agg(F.count("*").alias("rows"))
    country = spellings.groupBy(ENTITY).agg(
        F.min_by("country_name", F.struct(-F.col("rows"), F.col("country_name"))).alias("country_name")
    )
    figures = join_panels(population.select(*KEY, "total_population"), deaths.select(*KEY, "infant_deaths"))
    rate = safe_ratio(to_double("infant_deaths"), "total_population") * 1000
    rated = figures.select(*KEY, rate.alias("rate")).where("rate is not null").join(country, ENTITY)
    place = F.rank().over(Window.partitionBy("country_name", PERIOD).orderBy(F.col("rate").desc()))
    return rated.withColumn("place", place).groupBy(ENTITY, "country_name").agg(
        F.min(PERIOD).alias("first_year"), F.max(PERIOD).alias("last_year"),
        F.min_by("place", PERIOD).alias("first_rank"), F.max_by("place", PERIOD).alias("last_rank"),
    ).withColumn("rank_change", F.col("last_rank") - F.col("first_rank"))
