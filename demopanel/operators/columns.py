"""Schema changes and keyed updates, expressed as new DataFrames.

A stored table is never changed in place: each function returns a new
DataFrame with exactly the target's rows, which a caller then writes to a
new location (see demopanel.sources.sinks).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demopanel.operators.joins import first_per_key


def add_column(df: DataFrame, name: str, dtype: T.DataType | str) -> DataFrame:
    """Append a typed column that is NULL in every row."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; a name the table lacks is ignored."""
    return df.drop(*names)


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column | str],
) -> DataFrame:
    """Set columns in target rows whose key matches a source row.

    Matched rows take the source value, NULL included; unmatched rows keep
    their old value (or NULL when the column is new). A source key that
    repeats resolves to its smallest value, NULLs last, so the target keeps
    its row count. `assignments` maps a target column to a source column name
    or expression over the source.
    """
    exprs = {name: (F.col(v) if isinstance(v, str) else v) for name, v in assignments.items()}
    staged = source.select(*on, *[e.alias(f"_new_{n}") for n, e in exprs.items()])
    order = [F.col(f"_new_{n}").asc_nulls_last() for n in exprs]
    staged = first_per_key(staged, on, order).withColumn("_matched", F.lit(True))
    joined = target.join(staged, list(on), "left")
    out = []
    for c in target.columns:
        if c in exprs:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(f"_new_{n}").alias(n) for n in exprs if n not in target.columns]
    return joined.select(*out)
