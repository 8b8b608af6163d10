"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has one bit per bit position of its shingles' 64-bit
hashes, set where more than half of the hashes have it set. Two fingerprints
that differ in at most d bits must, if cut into m segments whose radii add up
to d + 1 - m, come within the radius of at least one segment. So each distinct
fingerprint is stored under its segments, looks up every value in a small
Hamming ball around them, and the matches are verified over all 64 bits.

Where very many fingerprints share a segment, as in a large group of near
copies, comparing them all would take the square of their number. Those are
linked through the values between them instead: two fingerprints are at most d
bits apart exactly if some value lies within half of d of both.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demopanel.llm.components import connected_components
from demopanel.llm.rows import numbered
from demopanel.sources.sinks import materialize, new_location, save_and_reload

HASH_SEED = 42
BITS = 64


def fingerprint_of(text: str, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII white space. A text of fewer
    words than a shingle has is one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: 1 - shingle_words or None]
        shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends[shingle_words - 1 :].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts))
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bounds the memory that a very long text takes
        octets = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The 64-bit fingerprint of each text as a bigint; null counts as a text without words."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t.as_py() or "", shingle_words) for t in texts), pa.int64())

    return fingerprints(text)


def segments(max_distance: int, count: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, radius) of each segment; the radii add up to max_distance + 1 - count."""
    count = min(count, max_distance + 1)
    spare = max_distance + 1 - count
    edges = [BITS * i // count for i in range(count + 1)]
    return [
        (low, high - low, spare // count + (i < spare % count)) for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]


def _signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _ball(width: int, radius: int) -> list[int]:
    """Every mask of `width` bits with at most `radius` of them set, as signed 64-bit integers."""
    return [_signed(sum(1 << b for b in bits)) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _ball_size(width: int, radius: int) -> int:
    return sum(comb(width, r) for r in range(radius + 1))


def best_segment_count(fingerprints: int, max_distance: int) -> int:
    """The number of segments with the fewest look-ups and comparisons for so many distinct fingerprints.

    More segments need smaller balls, but each value of a shorter segment is shared by more fingerprints.
    """

    def cost(count: int) -> float:
        cut = segments(max_distance, count)
        return sum(_ball_size(width, radius) * (1 + fingerprints / 2**width) for _, width, radius in cut)

    return min(range(1, max_distance + 2), key=cost)


def _slots(distinct: DataFrame, cut: list[tuple[int, int, int]]) -> DataFrame:
    """Each fingerprint with every value in the balls around its segments, as columns at and value."""
    masks = F.array(*(
        F.struct(F.lit(i).alias("at"), F.lit(low).alias("low"), F.lit(_signed((1 << width) - 1)).cast("bigint").alias("ones"),
                 F.lit(mask).cast("bigint").alias("mask"))
        for i, (low, width, radius) in enumerate(cut) for mask in _ball(width, radius)
    ))
    value = F.expr("((shiftrightunsigned(fingerprint, near.low) & near.ones) ^ near.mask)")
    return distinct.withColumn("near", F.explode(masks)).select("fingerprint", "member", "near.at", value.alias("value"))


def _links_through_centres(crowd: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all members at most max_distance bits apart, in proportion to their number.

    All members that a value is close to are linked to the smallest of them. If
    the distance is odd, that one must be the bit closer.
    """
    inner = max_distance // 2
    reached = crowd.withColumn("mask", F.explode(F.lit(_ball(BITS, max_distance - inner)).cast("array<bigint>"))).select(
        "member", F.expr("fingerprint ^ mask").alias("value"), (F.bit_count("mask") <= inner).alias("inner")
    )
    centres = reached.groupBy("value").agg(F.min(F.when(F.col("inner"), F.col("member"))).alias("a"), F.count("*").alias("members"))
    # Written first, so that Spark can split the join where one value has many members.
    centres = materialize(centres.where("members > 1 and a is not null").select("value", "a"), "centres")
    return reached.join(centres, "value").where("a <> member").select("a", F.col("member").alias("b")).distinct()


def close_fingerprints(distinct: DataFrame, max_distance: int, crowded: int | None = None) -> DataFrame:
    """Links (a, b) between members of distinct fingerprints at most max_distance bits apart.

    `distinct` has one row per fingerprint: fingerprint and member. Every such
    pair is linked, directly or through other links; a link may appear more than
    once. Where more than `crowded` fingerprints share a segment they are linked
    through the values between them; by default from the size on at which that
    takes fewer rows than comparing them.
    """
    crowded = crowded or _ball_size(BITS, max_distance - max_distance // 2)
    cut = segments(max_distance, best_segment_count(distinct.count(), max_distance))
    table, probes = _slots(distinct, [(low, width, 0) for low, width, _ in cut]), _slots(distinct, cut)
    full = materialize(table.groupBy("at", "value").count().where(F.col("count") > crowded).select("at", "value"), "crowded_segments")
    # Distance is symmetric, so each pair need only be looked up from one side.
    match = F.expr(f"""probes.at = table.at and probes.value = table.value and probes.member < table.member
                       and bit_count(probes.fingerprint ^ table.fingerprint) <= {int(max_distance)}""")
    table = table.join(full, ["at", "value"], "left_anti").alias("table")
    pairs = probes.alias("probes").join(table, match).select(F.col("probes.member").alias("a"), F.col("table.member").alias("b"))
    if full.isEmpty():
        return pairs
    crowd = probes.join(full, ["at", "value"], "left_semi").select("fingerprint", "member").distinct()
    return pairs.union(_links_through_centres(materialize(crowd, "crowd"), max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Reads doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, fingerprint bigint, component_id (the smallest doc_id that can
    be reached, itself included). Texts without words, null ones too, share
    fingerprint 0 and are linked like any others. Rows that repeat a doc_id are
    each returned. A row without a doc_id gets the group of its fingerprint, or
    null if no row there has one.
    """
    prints = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint"))
    prints = save_and_reload(prints, new_location(docs.sparkSession, "fingerprints"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("member"))
    distinct = save_and_reload(distinct, new_location(docs.sparkSession, "distinct_fingerprints"))
    links = close_fingerprints(distinct.where("member is not null"), max_distance)
    groups = connected_components(links).withColumnRenamed("node", "member")
    named = distinct.join(groups, "member", "left").select(
        "fingerprint", F.coalesce("component", "member").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """One row of each group of linked documents, the one with the smallest doc_id, with all its columns.

    Rows are told apart even if they repeat a doc_id; one without a doc_id stays
    only in a group that has no other.
    """
    rows, number = numbered(docs)
    groups = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), shingle_words, max_distance)
    groups = groups.withColumnRenamed("doc_id", number).join(rows.select(number, F.col("doc_id").alias("given")), number)
    first = F.min_by(number, F.struct(F.col("given").isNull(), "given", number)).alias(number)
    return rows.join(groups.groupBy("component_id").agg(first), number, "left_semi").select(docs.columns)
