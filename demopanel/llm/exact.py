"""Exact duplicates by progressive refinement: length, then prefix, then full text.

Most texts are told apart by the length of their normalised form and a hash of
its beginning. Only texts that share both with another one are hashed in full.
Which those are is passed on as a table of slots, whose size is bounded whatever
the number of documents; where two keys share a slot, a text is hashed in full
without need, which changes nothing in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demopanel.llm.rows import numbered
from demopanel.sources.sinks import new_location, save_and_reload

PREFIX_CHARACTERS = 256
SLOTS = 1 << 20


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", "")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Finds texts that are equal but for ASCII white space.

    Reads doc_id and text. Returns one row per input row with the other columns,
    and keep_id, group_size, kept: of equal texts the one with the most
    characters stays, then the one with the smallest doc_id. Null texts count as
    empty and so equal each other. Exactly one row of each group is kept, also
    where rows repeat a doc_id; one without a doc_id stays only in a group that
    has no other. Other columns called like a returned one are replaced.
    """
    new = ["keep_id", "group_size", "kept", "_slot", "_key", "_shared", "_characters", "_number", "_best"]
    docs = docs.drop(*new)
    plain = without_white_space(F.col("text"))
    length_and_prefix = F.struct(F.length(plain).alias("length"), F.xxhash64(F.substring(plain, 1, PREFIX_CHARACTERS)))
    slot = F.pmod(F.xxhash64(length_and_prefix), F.lit(SLOTS))

    shared = (
        docs.select(length_and_prefix.alias("key")).groupBy("key").count().where("count > 1")
        .select(F.pmod(F.xxhash64("key"), F.lit(SLOTS)).alias("_slot"), F.lit(True).alias("_shared")).distinct()
    )
    # At most SLOTS rows of a few bytes, so that the texts needn't be shuffled.
    marked = docs.withColumn("_slot", slot).join(F.broadcast(shared), "_slot", "left")
    alone = F.concat(F.lit("alone "), F.monotonically_increasing_id())
    keyed = marked.select(
        *(c for c in docs.columns if c != "text"),
        F.length(F.coalesce("text", F.lit(""))).alias("_characters"),
        F.when(F.col("_shared"), F.sha2(plain, 256)).otherwise(alone).alias("_key"),
        F.monotonically_increasing_id().alias("_number"),
    )
    keyed = save_and_reload(keyed, new_location(docs.sparkSession, "text_keys"))
    best = F.max_by(F.struct("doc_id", "_number"), F.struct(F.col("doc_id").isNotNull(), F.col("_characters"), -F.col("doc_id"), -F.col("_number")))
    groups = (
        keyed.where("_key not like 'alone %'").groupBy("_key")
        .agg(best.alias("best"), F.count("*").alias("group_size")).where("group_size > 1")
        .select("_key", F.col("best.doc_id").alias("keep_id"), F.col("best._number").alias("_best"), "group_size")
    )
    # Written first, so that Spark can split the join where one group has many of the rows.
    groups = save_and_reload(groups, new_location(docs.sparkSession, "text_groups"))
    found = keyed.join(groups, "_key", "left").withColumns({
        "keep_id": F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("group_size", F.lit(1).cast("bigint")),
        "kept": F.coalesce(F.col("_number") == F.col("_best"), F.lit(True)),
    })
    return found.drop("_key", "_characters", "_number", "_best")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that exact_duplicates keeps, with all their columns."""
    rows, number = numbered(docs)
    dropped = exact_duplicates(rows.select(number, "doc_id", "text")).where("not kept")
    return rows.join(dropped.select(number), number, "left_anti").select(docs.columns)
