"""How the panels move: spread of decline per year, life-expectancy trends, and
each area's weight within its country.

Each figure is one built-in aggregate that Spark combines partially on the
map side. The country totals behind the population shares are joined back
to the area rows as a small summary (countries by years), not computed with
a window over country, which would put the largest country's rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.functions.numeric import plus_zero, safe_ratio
from demopanel.plans.rates import growth_label_expr
from demopanel.sources.tables import ENTITY, PERIOD


def growth_label_counts(growth: DataFrame) -> DataFrame:
    """year, area_count, decline_areas, growth_areas, decline_share.

    `growth` holds one growth rate per area-year (the growth_rate job). Every
    such row is labelled as the stored label is (DECLINE below 0, GROWTH
    otherwise), then counted per year.
    """
    label = growth_label_expr("growth_rate")
    agg = growth.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("area_count"),
        F.count(F.when(label == "DECLINE", 1)).alias("decline_areas"),
        F.count(F.when(label == "GROWTH", 1)).alias("growth_areas"),
    )
    return agg.withColumn("decline_share", plus_zero(safe_ratio("decline_areas", "area_count")))


def life_expectancy_trend(vitals: DataFrame) -> DataFrame:
    """area_id, year_count, first_year, last_year, life_expectancy_slope.

    The slope is the least-squares change in life expectancy per year over
    the area's years with a value; NULL with fewer than two such years.
    """
    vals = vitals.where(F.col("life_expectancy").isNotNull())
    return vals.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("year_count"),
        F.min(PERIOD).alias("first_year"),
        F.max(PERIOD).alias("last_year"),
        plus_zero(F.regr_slope("life_expectancy", PERIOD)).alias("life_expectancy_slope"),
    )


def population_share_by_country(population: DataFrame) -> DataFrame:
    """area_id, year, country_name, total_population, country_population, population_share.

    Over area-years with a population figure; the share is NULL when the
    country's total for that year is 0.
    """
    rows = population.where(F.col("total_population").isNotNull()).select(
        ENTITY, PERIOD, "country_name", "total_population"
    )
    totals = rows.groupBy("country_name", PERIOD).agg(F.sum("total_population").alias("country_population"))
    joined = rows.join(totals, ["country_name", PERIOD], "inner")
    return joined.select(
        ENTITY,
        PERIOD,
        "country_name",
        "total_population",
        "country_population",
        plus_zero(safe_ratio("total_population", "country_population")).alias("population_share"),
    )
