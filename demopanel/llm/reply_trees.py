"""Turns trees of replies into conversations: one for each chosen path from a root to a leaf.

Each message is joined with its parent, then with the message two steps up, then
four, and so on, which follows paths of any length in few joins and gathers each
path's score on the way. The best leaves of each tree are chosen by that score.
Going down the same joins from a chosen leaf gives the messages of its path, whose
texts are read only then.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from demopanel.llm.chat_template import write_turns
from demopanel.sources.sinks import materialize

_FORMATTED = StructType().add("text", StringType()).add(
    "learned", ArrayType(StructType().add("start", LongType()).add("end", LongType())))


def _numbered(messages: DataFrame) -> DataFrame:
    """The messages as columns of fixed names, with a number for each row."""
    return materialize(messages.select(
        F.monotonically_increasing_id().alias("number"), "tree_id", "message_id", "parent_id", "role", "text",
        F.col("score").cast("double").alias("score")), "messages")


def _linked(messages: DataFrame) -> DataFrame:
    """Each message with the number of its parent, null for roots."""
    parents = messages.groupBy(F.col("tree_id").alias("tree"), F.col("message_id").alias("message")).agg(F.min("number").alias("up"))
    same = F.col("tree_id").eqNullSafe(F.col("tree")) & (F.col("parent_id") == F.col("message"))
    scored = F.col("score").isNotNull().cast("bigint")
    return messages.join(parents, same, "left").select(
        "number", "up", F.coalesce("score", F.lit(0.0)).alias("total"), scored.alias("scored"), F.lit(1).cast("bigint").alias("depth"))


def _climb(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Follows all paths to their roots.

    Returns the links over 1, 2, 4, ... steps, and each message with the sum of
    the scores on its path, how many there are, and the path's length. Messages
    that reply to each other in a circle have no root and are left out.
    """
    jumps, ended, unfinished = [], [], None
    while True:
        links = materialize(links, "reply_links")
        going = links.where("up is not null")
        ended.append(links.where("up is null").drop("up"))
        count = going.count()
        if count == 0 or count == unfinished:  # paths that end leave fewer each time, circles never end
            return jumps, reduce(DataFrame.unionByName, ended)
        jumps.append(going.select("number", "up"))
        unfinished = count
        # Only messages still below their root are joined; what is above one of them may have ended long ago.
        all_links = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ended, going)
        above = all_links.select(F.col("number").alias("up"), F.col("up").alias("next"), *(F.col(c).alias(f"{c}_above") for c in ("total", "scored", "depth")))
        links = going.join(above, "up").select(
            "number", F.col("next").alias("up"), *((F.col(c) + F.col(f"{c}_above")).alias(c) for c in ("total", "scored", "depth")))


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The messages on the best paths of each reply tree.

    `messages` as for `format_conversations`. Returns tree_id, branch (from 1, the
    best first), depth (from 1, the root), role and text.
    """
    messages = _numbered(messages)
    links = materialize(_linked(messages), "reply_links")
    jumps, paths = _climb(links)
    leaves = messages.select("number", "tree_id", "message_id").join(links.select(F.col("up").alias("number")), "number", "left_anti")
    mean = F.try_divide("total", "scored")
    best_first = Window.partitionBy("tree_id").orderBy(mean.desc_nulls_last(), F.desc("depth"), F.asc_nulls_last("message_id"), "number")
    chosen = leaves.join(paths, "number").withColumn("branch", F.row_number().over(best_first)).where(F.col("branch") <= branches)
    members = materialize(chosen.select("tree_id", "branch", "depth", "number"), "reply_paths")
    for n in reversed(range(len(jumps))):
        higher = members.join(jumps[n], "number").select("tree_id", "branch", (F.col("depth") - (1 << n)).alias("depth"), F.col("up").alias("number"))
        members = members.unionByName(materialize(higher, "reply_paths"))
    return members.join(messages.select("number", "role", "text"), "number").drop("number")


def format_conversations(messages: DataFrame, branches: int = 1, learned: Collection[str] = ("assistant",)) -> DataFrame:
    """Formats the best paths of reply trees as conversations with a loss mask.

    Reads tree_id, message_id, parent_id, role, text and score; other columns are
    ignored. A path is better if the mean of its messages' scores is higher
    (without scores: worst), then if it is longer, then if its leaf's message_id is
    smaller. The best `branches` paths of each tree are returned, or all if there
    are fewer.

    Returns tree_id, branch (from 1), formatted (the text in the template of
    `chat_template`) and learned (start and end, in characters, of each text whose
    role is in `learned`).

    Null roles and texts count as empty. A message whose parent is null or missing
    is a root, so a tree may have several. Rows may repeat a message_id; replies
    go to one of them. Messages that reply to each other in a circle are on no path.
    """
    roles = frozenset(learned)

    @F.arrow_udf(_FORMATTED)
    def write(turns: pa.Array) -> pa.Array:
        found = []
        for row in turns.to_pylist():
            text, spans = write_turns([(turn["role"], turn["text"]) for turn in row], roles)
            found.append({"text": text, "learned": [{"start": start, "end": end} for start, end in spans]})
        return pa.array(found, pa.struct([("text", pa.string()), ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    turn = F.struct("depth", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    paths = best_paths(messages, branches).groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return paths.withColumn("found", write("turns")).select("tree_id", "branch", F.col("found.text").alias("formatted"), "found.learned")
