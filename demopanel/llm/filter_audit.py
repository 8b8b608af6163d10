"""How document filters overlap, in every order in which they could be applied.

For each part of the corpus and each filter, the numbers of the failing documents
are kept as sorted lists, cut into ranges of numbers so that no list outgrows a
task. Merging the lists of each set of filters gives how many documents that set
removes from a range. These sizes add up over the ranges, and every figure of
every order is a difference between two of the sums.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

RANGE_IDS = 1 << 16


def gallop(ids: Sequence[int], least: int, start: int) -> int:
    """The first place from `start` on that holds at least `least`: steps double until they pass it, then it is closed in on."""
    step = 1
    while start + step < len(ids) and ids[start + step] < least:
        start += step
        step *= 2
    return bisect_left(ids, least, start, min(start + step + 1, len(ids)))


def union_size(lists: Sequence[Sequence[int]]) -> int:
    """How many different numbers sorted lists hold; each list is passed over as far as it has the smallest ones."""
    heads = [(ids[0], n, 0) for n, ids in enumerate(lists) if len(ids)]
    heapify(heads)
    size = 0
    while heads:
        head, n, start = heappop(heads)
        ids = lists[n]
        if not heads:
            return size + len(ids) - start
        if heads[0][0] == head:
            end = start + 1  # the other list counts it
        else:
            end = gallop(ids, heads[0][0], start)
            size += end - start
        if end < len(ids):
            heappush(heads, (ids[end], n, end))
    return size


@F.arrow_udf(ArrayType(LongType()))
def _union_sizes(lists: pa.Array) -> pa.Array:
    """For each set of the lists, as bits of its place in the result, the size of their union."""
    sizes = []
    for row in lists.to_pylist():
        sizes.append([union_size([ids for n, ids in enumerate(row) if chosen >> n & 1]) for chosen in range(1 << len(row))])
    return pa.array(sizes, pa.list_(pa.int64()))


def _steps(filters: Sequence[str]) -> Column:
    """Every step of every order: its filter, and the sets of filters applied before it and after it, as bits."""
    bit = {name: 1 << n for n, name in enumerate(filters)}
    steps = []
    for order in permutations(filters):
        for n, name in enumerate(order):
            before = sum(bit[x] for x in order[:n])
            steps.append({"filter_order": "".join(order), "step": n + 1, "own": bit[name], "before": before, "after": before | bit[name]})
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int,after:int>>")


def audit_filters(documents: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """What each filter removes, in every order of the filters and every part of the corpus.

    Reads `number` (a bigint of its own for each row), the column `part`, and one
    boolean column for each filter (whether the document fails it) and each mark
    (a property whose loss is counted). Null counts as false, and as a part of its
    own. Returns one row per part, order and step, also where a filter removes
    nothing: the part, filter_order (the filters' names joined), step (from 1) and
    the numbers of documents kept (after the step), removed (by it), redundant (failing its
    filter but removed earlier), unique_fails (failing no other filter),
    <mark>_lost for each mark, and shapley (removed by the filter, summed over all
    orders). An empty table gives no rows.

    The result has n! * n rows per part for n filters.
    """
    failing = F.array(*(F.sort_array(F.collect_list(F.when(F.col(f), F.col("number")))) for f in filters))
    marked = [F.coalesce(F.col(m), F.lit(False)).alias(m) for m in marks]
    in_range = F.expr(f"number div {RANGE_IDS}").alias("in_range")
    postings = documents.groupBy(part, *marked, in_range).agg(failing.alias("lists"), F.count("*").alias("documents"))

    sizes = postings.select(part, *marks, "documents", F.posexplode(_union_sizes("lists")).alias("chosen", "size"))
    sums = [F.sum("documents").alias("documents"), F.sum("size").alias("any")]
    sums += [F.sum(F.when(F.col(m), F.col("size")).otherwise(0)).alias(m) for m in marks]
    sets = sizes.groupBy(part, "chosen").agg(*sums)
    # One entry per set of filters, so the array is short.
    sets = sets.groupBy(part).agg(
        F.first("documents").alias("documents"), F.array_sort(F.collect_list(F.struct("chosen", "any", *marks))).alias("sets"))

    def removed(after: Column, before: Column, counted: str = "any") -> Column:
        return F.col("sets")[after][counted] - F.col("sets")[before][counted]

    steps = sets.select("*", F.explode(_steps(filters)).alias("at")).select(part, "documents", "sets", "at.*")
    own, before, after, every = F.col("own"), F.col("before"), F.col("after"), F.lit((1 << len(filters)) - 1)
    nothing = F.lit(0)
    found = steps.select(
        part, "filter_order", "step", "own",
        (F.col("documents") - removed(after, nothing)).alias("kept"),
        removed(after, before).alias("removed"),
        (removed(own, nothing) - removed(after, before)).alias("redundant"),
        removed(every, every - own).alias("unique_fails"),
        *(removed(after, before, m).alias(f"{m}_lost") for m in marks),
    )
    shapley = found.groupBy(F.col(part).alias("_part"), F.col("own").alias("_own")).agg(F.sum("removed").alias("shapley"))
    same = F.col(part).eqNullSafe(F.col("_part")) & (F.col("own") == F.col("_own"))
    return found.join(shapley, same).drop("_part", "_own", "own")
