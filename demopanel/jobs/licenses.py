"""Jobs over the documents that came with publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demopanel.plans import licenses
from demopanel.sources.tables import table_path


def license_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that consist of a known data licence, and which one."""
    documents, known = (spark.read.parquet(table_path(source_dir, name)) for name in ("license_documents", "known_licenses"))
    return licenses.license_texts(documents, known)
