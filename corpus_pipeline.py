"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written before the next one reads it: low-quality documents go, exact and near
duplicates go, private data is replaced, and what remains is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.llm import exact, jobs, private_data, quality, simhash
from demopanel.sources.sinks import new_location, save_and_reload


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the table `labels`."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels)
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of linked fingerprints."""
    return simhash.one_of_each_group(docs, jobs.SHINGLE_WORDS, jobs.MAX_DISTANCE)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces private data in the texts by its kind, and counts the characters anew."""
    clean = docs.withColumn("text", private_data.without_private_data(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return jobs.pack_documents(spark, docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("private data", replace_private_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, sf_dir), new_location(spark, name.replace(" ", "_")))
    return docs
