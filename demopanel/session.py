"""Session settings the jobs are tuned for.

The jobs are correct under any session; these settings make their plans
lean:

* Adaptive execution re-plans at runtime: it coalesces small shuffle
  partitions, splits skewed join partitions, and turns a join into a
  broadcast only when the measured side is under
  spark.sql.autoBroadcastJoinThreshold.
* Every panel is hash-partitioned on area_id once, when it is reduced to
  current rows. Joins on (area_id, year) can reuse that partitioning only
  when Spark does not insist on partitioning by every join key, hence
  requireAllClusterKeysForCoPartition=false. area_id is a safe key for this:
  an area holds at most a few rows per year, whatever the country skew.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime SQL settings on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "demopanel", warehouse: str | None = None
) -> SparkSession:
    """A local-mode session with the recommended settings, for development and tests.

    `warehouse` is the folder for stored tables (default: Spark's own, in the
    working directory).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
