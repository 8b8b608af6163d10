"""Writing derived tables: new locations, guarded writes and staged intermediates.

Parquet cannot be updated in place, and overwriting a path that the same
plan reads destroys it, so every derived table goes to a location of its
own. Locations live under the session's shared checkpoint folder
(spark.checkpoint.dir), which on a cluster is a shared file system that
every executor and a restarted driver can reach.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


class UnsafeWrite(ValueError):
    """A write would replace or empty a location that the plan reads."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Where that is unset, a folder in the session's warehouse, which every
    executor can reach too, becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        found = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A location no earlier run has used: <shared>/<name>/<utc time>-<random>."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/demopanel/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def _norm(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
    return path.rstrip("/")


def check_not_reading(df: DataFrame, target: str) -> None:
    """Raise UnsafeWrite when `df` reads any file at or under `target`, or `target` holds one of them."""
    t = _norm(target)
    for f in df.inputFiles():
        src = _norm(f)
        if src == t or src.startswith(t + "/") or t.startswith(src + "/"):
            raise UnsafeWrite(f"{target} is read by the plan being written ({f})")


def save_table(df: DataFrame, target: str, mode: str = "errorifexists") -> str:
    """Write `df` as Parquet to `target` after checking the plan does not read it.

    mode 'errorifexists' (the default) refuses an existing location;
    'overwrite' replaces a previous copy, which is allowed only because the
    plan does not read it.
    """
    check_not_reading(df, target)
    df.write.mode(mode).parquet(target)
    return target


def save_and_reload(df: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write `df` to `target` and return the table as read back from there."""
    save_table(df, target, mode)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute `df` once into a new table in the shared folder and read it from there.

    For an intermediate that many parts of a job read: each part then scans
    only the columns it needs. A lost executor costs a re-read, not a
    recomputation.
    """
    return save_and_reload(df, new_location(df.sparkSession, name))


@contextlib.contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialise `df` once under a temporary view `name`; drop the view on exit.

    The rows are written to the shared checkpoint folder (a reliable
    checkpoint, which also cuts the lineage), so a lost executor does not
    force the intermediate to be recomputed. The view is dropped even when
    the body fails.
    """
    shared_dir(df.sparkSession)
    materialised = df.checkpoint(eager=True)
    materialised.createOrReplaceTempView(name)
    try:
        yield df.sparkSession.table(name)
    finally:
        df.sparkSession.catalog.dropTempView(name)
