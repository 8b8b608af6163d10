"""Joins between panels keyed by entity and period.

No join here names an algorithm: Catalyst and adaptive execution pick
broadcast (only under spark.sql.autoBroadcastJoinThreshold, a size check)
or a shuffled join, and the entity count is unbounded, so no side is ever
broadcast by hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demopanel.sources.tables import KEY


def join_panels(left: DataFrame, right: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Inner join on the key columns; each key column appears once, unmatched keys drop out."""
    return left.join(right, list(keys), "inner")


def semi(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `df` whose key appears in `keys_df`, columns in `df`'s order."""
    return df.join(keys_df.select(*keys), list(keys), "left_semi").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """One row per key: the first under `order_by` (an explicit order, never file order)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")
