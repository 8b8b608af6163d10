"""Unbroken declines in an area's population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demopanel.operators.series import pct_change_expr
from demopanel.sources.tables import ENTITY, PERIOD

# A smaller difference, as a share of the earlier value, comes from rounding and is no fall.
LEAST_FALL = 1e-9


def longest_declines(series: DataFrame) -> DataFrame:
    """The longest run of years in which each area's population fell; of equally long ones, the latest.

    `series` has a total_population for every year of an area, as
    complete_population_series returns it. Falls of consecutive years keep the
    same distance between year and position, which tells the runs apart.
    """
    in_order = Window.partitionBy(ENTITY).orderBy(PERIOD)
    falls = series.select(ENTITY, PERIOD, "total_population", F.lag("total_population").over(in_order).alias("before"))
    falls = falls.where((F.col("before") > F.col("total_population")) & (F.col("before") - F.col("total_population") >= F.abs("before") * LEAST_FALL))
    runs = falls.withColumn("run", F.col(PERIOD) - F.row_number().over(in_order)).groupBy(ENTITY, "run").agg(
        (F.min(PERIOD) - 1).alias("first_year"), F.max(PERIOD).alias("last_year"), F.count("*").cast("int").alias("year_count"),
        F.min_by("before", PERIOD).alias("population_before"), F.max_by("total_population", PERIOD).alias("population_after"),
    )
    columns = ["first_year", "last_year", "year_count", "population_before", "population_after"]
    longest = runs.groupBy(ENTITY).agg(F.max_by(F.struct(*columns), F.struct("year_count", "last_year")).alias("longest"))
    change = F.when(F.col("population_before") > 0, pct_change_expr("population_after", "population_before"))
    return longest.select(ENTITY, "longest.*").withColumn("change_pct", change)
