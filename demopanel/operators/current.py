"""Reduce a published panel to one current row per key.

A key's current row is its latest publication; rows published at the same
instant are ordered by their remaining columns in table order, smallest
first with NULLs last, so the choice never depends on file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demopanel.sources.tables import ENTITY, PERIOD, PUBLISHED


def latest_first_order(
    columns: Sequence[str], keys: Sequence[str], published: str = PUBLISHED
) -> list[Column]:
    """Sort order within a key: newest publication, then smallest row, NULLs last."""
    ties = [F.col(c).asc_nulls_last() for c in columns if c not in keys and c != published]
    return [F.col(published).desc_nulls_last(), *ties]


def current_rows(
    df: DataFrame,
    entity: str = ENTITY,
    period: str = PERIOD,
    published: str = PUBLISHED,
    deal_by: Sequence[str] | None = None,
    figures: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (entity, period): the latest published, ties broken by smallest row.

    Keys are never NULL in a panel; stating it here gives every consumer of
    the result the same plan below the shuffle, whatever filters Spark infers
    downstream, so identical branches can share one exchange. The rows are
    hash-partitioned on the entity alone. That is the one shuffle a panel
    needs: the per-key pick, the per-entity windows (year-over-year changes)
    and per-entity aggregates downstream all reuse it. An entity holds
    at most a few rows per period, so this partitioning cannot be skewed even
    when one country holds a large share of the entities.

    `deal_by` names other key columns to partition by. Where rows are only
    joined on both keys, partitioning by both saves the joins a shuffle that
    Spark otherwise adds unless spark.sql.requireAllClusterKeysForCoPartition
    is false.

    `figures` names the columns that are needed besides the keys. Columns
    after the last of them only break ties between rows whose figures are
    equal, so they are left out before the shuffle.
    """
    keys = (entity, period)
    if figures:
        last = max(df.columns.index(c) for c in figures)
        df = df.select(*[c for i, c in enumerate(df.columns) if i <= last or c in (*keys, published)])
    w = Window.partitionBy(*keys).orderBy(*latest_first_order(df.columns, keys, published))
    return (
        df.where(F.col(entity).isNotNull() & F.col(period).isNotNull())
        .repartition(*(deal_by or [entity]))
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )
