"""Tables stored under a name, in versions that all stay readable.

Each version is a folder of its own under <folder>/<name>. Only after it is
written whole is it recorded in <folder>/<name>/_versions, and the version
recorded last is the current one. A write that stops midway is therefore
never seen, and storing a table again disturbs nobody who reads an earlier
version. The default folder lies in the session's warehouse, so any later
session with that warehouse finds a table by its name alone.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.sources.sinks import save_table


class Version(NamedTuple):
    """One stored version of a table, with what its writer noted about it."""

    version: str
    note: str | None


def _home(spark: SparkSession, name: str, folder: str | None) -> str:
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/demopanel"
    return f"{folder}/{name}"


def store(df: DataFrame, name: str, folder: str | None = None, note: str | None = None) -> str:
    """Write `df` as the new current version of table `name`; return the version's id."""
    spark = df.sparkSession
    home, version = _home(spark, name, folder), uuid.uuid4().hex
    save_table(df, f"{home}/{version}")
    record = spark.range(1, numPartitions=1).select(
        F.unix_micros(F.current_timestamp()).alias("stored_at"),
        F.lit(version).alias("version"),
        F.lit(note).cast("string").alias("note"),
    )
    record.write.mode("append").json(f"{home}/_versions")
    return version


def current_version(spark: SparkSession, name: str, folder: str | None = None) -> Version | None:
    """The version of table `name` that was stored last; None if there is none."""
    try:
        records = spark.read.schema("stored_at long, version string, note string").json(
            f"{_home(spark, name, folder)}/_versions"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = records.orderBy(F.desc("stored_at")).first()
    return None if last is None else Version(last["version"], last["note"])


def read_stored(
    spark: SparkSession, name: str, version: str | None = None, folder: str | None = None
) -> DataFrame:
    """Table `name` as stored last, or in the given version."""
    if version is None:
        current = current_version(spark, name, folder)
        if current is None:
            raise LookupError(f"no stored table {name}")
        version = current.version
    return spark.read.parquet(f"{_home(spark, name, folder)}/{version}")


def store_and_read(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Store `df` as the new current version of table `name` and return it as read back."""
    return read_stored(df.sparkSession, name, store(df, name, folder), folder)
