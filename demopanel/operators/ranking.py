"""Highest and lowest rows of a metric, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demopanel.functions.numeric import plus_zero


def extremes(df: DataFrame, metric: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The k rows with the greatest and the k with the smallest non-NULL metric.

    Output: side ('highest' or 'lowest'), rank 1..k, the keys and the metric.
    Equal values are ordered by the keys, ascending. The metric is computed
    once: each row stands for election on both sides, and Spark drops all but
    the first k rows per side of every partition before it shuffles.
    """
    value = F.col(metric)
    sides = F.array(
        F.struct(F.lit("highest").alias("side"), (-value).alias("order")),
        F.struct(F.lit("lowest").alias("side"), value.alias("order")),
    )
    rows = df.where(value.isNotNull()).select(*keys, plus_zero(metric).alias(metric))
    place = F.row_number().over(Window.partitionBy("side").orderBy("order", *keys))
    return (
        rows.select(F.inline(sides), *keys, metric)
        .withColumn("rank", place.cast("int"))
        .where(F.col("rank") <= k)
        .select("side", "rank", *keys, metric)
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    metric: str,
    tiebreak: Sequence[str],
    k: int,
) -> DataFrame:
    """Up to k rows with the greatest metric per group, ties by ascending `tiebreak`.

    row_number with a `<= k` filter lets Spark insert a partial group limit
    before the shuffle, so even a group holding a third of the rows sends at
    most k rows per map partition across the network.
    """
    w = Window.partitionBy(*group).orderBy(F.col(metric).desc(), *[F.col(c).asc() for c in tiebreak])
    return (
        df.where(F.col(metric).isNotNull())
        .withColumn(metric, plus_zero(metric))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )
