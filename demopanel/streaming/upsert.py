"""A table of current figures that follows a stream of publications.

Every micro-batch writes its own rows, reduced to the current one per area
and year, under its batch id; a batch replayed after a failure rewrites the
same folder. When everything available is in, the new batches are merged
into the table in one pass, and the result becomes the table's current
version together with the id of the last batch it holds. A run that stops
before that loses nothing: the next run merges its batches.

Merging keeps, of the stored and the new rows of a key, the one published
last, so taking in a row twice changes nothing. Work and storage follow the
rows published, not the number of batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demopanel.operators.current import current_rows
from demopanel.sources.stored import current_version, read_stored, store

BATCH = "batch_id"
TABLE = "current_figures"


def rows_after(spark: SparkSession, state_dir: str, schema: T.StructType, batch: int) -> DataFrame | None:
    """The rows taken in after the given batch, with their batch_id; None if nothing was ever taken in."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(with_batch).parquet(f"{state_dir}/batches").where(F.col(BATCH) > batch)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_batch(spark: SparkSession, state_dir: str) -> int:
    """The last batch that the table of current figures holds; -1 if there is none."""
    stored = current_version(spark, TABLE, state_dir)
    return -1 if stored is None else int(stored.note)


def merge_publications(stream: DataFrame, schema: T.StructType, state_dir: str) -> DataFrame:
    """Take in everything available in `stream`; return the current row of each area and year.

    The rows are those of table `current_figures` in `state_dir`, where other
    readers find them too.
    """
    spark, batches = stream.sparkSession, f"{state_dir}/batches"

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        current_rows(rows).write.mode("overwrite").parquet(f"{batches}/{BATCH}={batch_id}")

    (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    stored = current_version(spark, TABLE, state_dir)
    new = rows_after(spark, state_dir, schema, -1 if stored is None else int(stored.note))
    last = None if new is None else new.agg(F.max(BATCH)).first()[0]
    if last is None:
        return spark.createDataFrame([], schema) if stored is None else read_stored(spark, TABLE, stored.version, state_dir)
    rows = new.drop(BATCH)
    if stored is not None:
        rows = rows.unionByName(read_stored(spark, TABLE, stored.version, state_dir))
    version = store(current_rows(rows), TABLE, state_dir, note=str(last))
    return read_stored(spark, TABLE, version, state_dir)
