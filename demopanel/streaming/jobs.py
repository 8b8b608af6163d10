"""Structured Streaming jobs that keep results current as figures are published.

Each job reads a folder of Parquet files as a file stream (new files are
new publications) and takes in what has arrived since its last run.
Progress lives in a streaming checkpoint, so a restarted job resumes after
the last finished batch. The keyed jobs merge the new rows into a table of
current figures (demopanel.streaming.upsert) and return the batch plans'
results over it. No watermark drops late rows: a figure published years
after its year replaces the stored one when it is the latest publication.

The append-only quarantine uses the Parquet file sink directly; its own
metadata log gives exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demopanel.operators.current import current_rows
from demopanel.plans import quality, rates, summaries
from demopanel.sources.tables import DEATHS, DEATHS_SCHEMA, KEY, POPULATION, VITALS, VITALS_SCHEMA, load_named
from demopanel.streaming.upsert import merge_publications

# New files are taken in batches of about this size, however many files there are.
BATCH_BYTES = 64 * 1024**3


def publication_stream(
    spark: SparkSession, folder: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """A folder of Parquet files read as a stream of publications with a declared schema."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def _current(spark: SparkSession, landing: str, state_dir: str, schema: T.StructType, batch_bytes: int) -> DataFrame:
    return merge_publications(publication_stream(spark, landing, schema, batch_bytes), schema, state_dir)


def latest_figures(spark: SparkSession, landing: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The latest published deaths row per area-year, kept up to date as rows stream in."""
    return _current(spark, landing, state_dir, DEATHS_SCHEMA, batch_bytes)


def total_deaths(spark: SparkSession, landing: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Total deaths per area over current rows, kept up to date as deaths rows stream in."""
    return summaries.total_deaths(_current(spark, landing, state_dir, DEATHS_SCHEMA, batch_bytes))


def life_expectancy_ci(spark: SparkSession, landing: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per-area life-expectancy interval, kept up to date as vitals rows stream in."""
    return summaries.life_expectancy_ci(_current(spark, landing, state_dir, VITALS_SCHEMA, batch_bytes))


def death_rate(
    spark: SparkSession, landing: str, state_dir: str, source_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stored death rate per area-year against a finished population table, kept up to date as deaths rows stream in."""
    deaths = _current(spark, landing, state_dir, DEATHS_SCHEMA, batch_bytes)
    population = current_rows(load_named(spark, source_dir, POPULATION))
    return rates.with_death_rate(deaths, population).select(*KEY, "death_rate")


def non_numeric_quarantine(
    spark: SparkSession,
    deaths_landing: str,
    vitals_landing: str,
    quarantine: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append text measures that are not finite numbers, from both streams, to a quarantine table."""
    streams = {
        DEATHS: publication_stream(spark, deaths_landing, DEATHS_SCHEMA, batch_bytes),
        VITALS: publication_stream(spark, vitals_landing, VITALS_SCHEMA, batch_bytes),
    }
    out = quality.non_numeric_values(streams)
    query = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(quarantine)
    )
    query.awaitTermination()
    return spark.read.parquet(quarantine).select(*[F.col(c) for c in out.columns])
