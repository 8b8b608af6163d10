"""Near-duplicate vectors by passes over sorted random projections.

Each pass gives every vector a row of hashes, each the side on which it lies of a
random plane through its label's mean. Vectors of a label are ordered by these
hashes, so that those close to each other share the first ones and tend to stand
near each other. Each is compared with at least the next WINDOW vectors, and the
similar pairs of all passes are united into components.

How likely a pair at the limit is to share enough hashes follows from the label's
size and from how widely its vectors are spread. So many passes are made that
such a pair is missed with a chance of MISSED; closer pairs are missed more
rarely. In a label of up to WINDOW vectors one pass compares all pairs.

How many links a vector has is then counted within its component: where the
angles to the component's mean prove a pair similar it isn't compared, only the
others are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demopanel.llm.components import connected_components
from demopanel.sources.sinks import materialize, new_location, save_and_reload

MISSED = 0.01
WINDOW = 2048
HASHES = 48
PRODUCTS = 1 << 21  # cosines held at once
_ROUNDING = 1e-7  # angles this close to the limit are compared, not inferred


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def passes_needed(count: int, mean_length: float, least: float, window: int) -> int:
    """How many passes find a pair of cosine `least` with a chance of 1 - MISSED.

    `count` is the number of unit vectors in the label, `mean_length` the length of
    their mean. The pair is compared if it shares the first hashes, of which
    each halves the vectors that are left, until a window holds them.
    """
    if count <= window:
        return 1
    # Seen from the mean, the pair's angle is wider the closer the label's vectors lie together. Where it would be
    # wider than 60 degrees most vectors of the label are similar, and connect without every single link.
    cosine = max(1 - (1 - least) / max(1 - mean_length**2, 1e-9), 0.5)
    equal = 1 - math.acos(min(cosine, 1)) / math.pi
    found = min(equal ** math.log2(count / window), 1 - 1e-9)
    return math.ceil(math.log(MISSED) / math.log1p(-found))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each label's vectors in each batch."""
    for batch in batches:
        labels = batch["label"].dictionary_encode()
        kinds, size = np.asarray(labels.indices), np.asarray(batch["size"])
        for length in np.unique(size).tolist():
            rows = np.flatnonzero(size == length)
            vectors, own = _matrix(batch["embedding"].take(pa.array(rows))), kinds[rows]
            for kind in np.unique(own).tolist():
                total = vectors[own == kind].sum(0)
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array([labels.dictionary[kind].as_py()], pa.string()), "size": pa.array([length], pa.int32()),
                    "place": pa.array([list(range(length))], pa.list_(pa.int32())), "total": pa.array([total.tolist()], pa.list_(pa.float64()))})


def _large_labels(units: DataFrame, least: float, window: int) -> DataFrame:
    """The labels whose vectors don't fit into one window, with their mean vector and the passes they need."""
    counted = units.groupBy("label", "size").count().where(F.col("count") > window)
    sums = units.join(counted, ["label", "size"], "left_semi").select("label", "size", "embedding").mapInArrow(
        _sums, "label string, size int, place array<int>, total array<double>")
    sums = sums.select("label", "size", F.explode(F.arrays_zip("place", "total")).alias("x")).groupBy("label", "size", "x.place").agg(F.sum("x.total").alias("total"))
    listed = sums.groupBy("label", "size").agg(F.expr("transform(array_sort(collect_list(struct(place, total))), x -> x.total)").alias("total"))
    large = listed.join(counted, ["label", "size"]).withColumn("mean", F.expr("transform(total, x -> x / count)"))

    @F.udf("int")
    def passes(count: int, length: float) -> int:
        return passes_needed(count, length, least, window)

    length = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x))
    return materialize(large.select("label", "size", "mean", passes("count", length).alias("passes")), "large_labels")


def _hashed(number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hashes of each vector in one pass, as one number whose first bit is the first hash."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            size, key = np.asarray(batch["size"]), np.zeros(len(batch), np.int64)
            centred = np.asarray(batch["mean"].is_valid())
            for length in np.unique(size[centred]).tolist():
                rows = np.flatnonzero(centred & (size == length))
                planes = np.random.default_rng([length, number]).standard_normal((length, HASHES))
                vectors, means = (_matrix(batch[c].take(pa.array(rows))) for c in ("embedding", "mean"))
                key[rows] = ((vectors - means) @ planes > 0) @ weights
            yield pa.RecordBatch.from_arrays([batch["label"], batch["size"], pa.array(key), batch["member"]], ["label", "size", "hashes", "member"])

    return hashes


def _connecting(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links enough to connect all similar pairs of a row of `left` and one of `right`, which are the same or disjoint."""
    above, kept = np.arange(len(vectors)), []

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = above[above[x]]
            x = int(above[x])
        return x

    # Few rows at first: they connect most of a dense group, whose other links then needn't be followed.
    start, step = 0, 1
    while start < len(left):
        rows, others = left[start:start + step], right[start:] if left is right else right
        a, b = np.nonzero(vectors[rows] @ vectors[others].T >= least)
        a, b = rows[a], others[b]
        apart = above[a] != above[b]
        a, b = a[apart], b[apart]
        _, first = np.unique(above[a] * len(above) + above[b], return_index=True)
        for x, y in zip(a[first].tolist(), b[first].tolist()):
            if (up := top(x)) != (other := top(y)):
                above[up] = other
                kept.append((x, y))
        while (above[above] != above).any():
            above = above[above]
        start, step = start + step, max(1, min(2 * step, PRODUCTS // len(right)))
    return kept


def _compare(least: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the vectors of a block with each other and with those of the next block, label by label."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        member, ahead = np.asarray(rows["member"]), np.asarray(rows["ahead"])
        size, label = np.asarray(rows["size"]), np.asarray(rows["label"].chunk(0).dictionary_encode().indices) if len(rows) else None
        order = np.lexsort((size, label))
        edges = np.flatnonzero((np.diff(label[order]) != 0) | (np.diff(size[order]) != 0)) + 1
        links = [np.zeros((0, 2), np.int64)]
        for same in np.split(order, edges):
            own, others = np.flatnonzero(~ahead[same]), np.flatnonzero(ahead[same])
            vectors = _matrix(rows["embedding"].chunk(0).take(pa.array(same)))
            for right in (own, others):
                if len(own) and len(right):
                    links.append(member[same[np.array(_connecting(vectors, own, right, least), np.int64).reshape(-1, 2)]])
        found = np.concatenate(links)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return compare


def _pass(units: DataFrame, large: DataFrame, number: int, least: float, window: int) -> DataFrame:
    """Links between similar vectors that one pass brings close together."""
    key = ["label", "size", "hashes", "member"]
    given = units.join(large, ["label", "size"], "left").where(F.coalesce("passes", F.lit(1)) > number)
    hashed = given.select("label", "size", "member", "embedding", "mean").mapInArrow(_hashed(number), "label string, size int, hashes bigint, member bigint")
    ordered = hashed.repartitionByRange(*key).sortWithinPartitions(*key).select("member", F.monotonically_increasing_id().alias("row"))
    ordered = materialize(ordered, "sorted_vectors").withColumns({"part": F.expr("row >> 33"), "row": F.expr("row & 8589934591")})
    # One row per partition: how many vectors stand before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    block = F.expr(f"(start + row) div {window}")
    blocks = ordered.join(F.broadcast(parts), "part").select("member", F.explode(F.array(
        F.struct(block.alias("block"), F.lit(False).alias("ahead")), F.struct((block - 1).alias("block"), F.lit(True).alias("ahead")))).alias("x"))
    compared = blocks.select("member", "x.*").join(units, "member").groupBy("block").applyInArrow(_compare(least), "a bigint, b bigint")
    return materialize(compared, "vector_links")


def _links(units: DataFrame, least: float, window: int) -> DataFrame:
    """Links a, b enough to connect the similar vectors of each label. One pass follows the other, so none adds to the disk another uses."""
    units = materialize(units.withColumn("size", F.size("embedding")), "unit_vectors")
    large = _large_labels(units, least, window)
    most = large.agg(F.max("passes")).first()[0] or 1
    return reduce(DataFrame.unionByName, [_pass(units, large, number, least, window) for number in range(most)])


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """For each member of a component, how many vectors of it are similar, copies included and itself not."""
    parts = members.select("component", "copies", F.posexplode("embedding").alias("place", "value"))
    mean = parts.groupBy("component", "place").agg(F.sum(F.col("value") * F.col("copies")).alias("value"))
    mean = mean.groupBy("component").agg(F.expr("transform(array_sort(collect_list(struct(place, value))), x -> x.value)").alias("mean"))
    mean = save_and_reload(mean, new_location(members.sparkSession, "component_means"))
    dot = "aggregate(zip_with({0}, {1}, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    length = f"greatest(sqrt({dot.format('mean', 'mean')}), 1e-300D)"
    angle = F.expr(f"acos(least(1D, greatest(-1D, {dot.format('embedding', 'mean')} / {length})))")
    angled = save_and_reload(members.join(mean, "component").withColumn("angle", angle).drop("mean"),
                             new_location(members.sparkSession, "component_angles"))
    whole = angled.groupBy("component").agg(F.max("angle").alias("widest"), F.sum("copies").alias("all"))
    whole = save_and_reload(whole, new_location(members.sparkSession, "component_sizes"))
    limit = math.acos(least) - _ROUNDING
    angled = angled.join(whole, "component")
    near = angled.where(F.col("angle") + F.col("widest") <= limit).select("member", (F.col("all") - 1).alias("n_links"))
    # Only members far from the mean are compared with the others one by one.
    far = angled.where(F.col("angle") + F.col("widest") > limit).alias("far")
    similar = F.expr(f"""far.component = other.component and abs(far.angle - other.angle) <= {limit + 2 * _ROUNDING}
        and (far.member = other.member or {dot.format('far.embedding', 'other.embedding')} >= {least})""")
    counted = far.join(angled.alias("other"), similar).groupBy("far.member").agg((F.sum("other.copies") - 1).alias("n_links"))
    return near.unionByName(counted)


def near_duplicate_vectors(vectors: DataFrame, least: float, window: int = WINDOW) -> DataFrame:
    """Links vectors of equal label whose cosine is at least `least`.

    Reads vec_id, embedding (array of numbers) and label; other columns are
    ignored. Returns one row per input row: vec_id, n_links (other vectors that
    it's linked to), component_id (the smallest vec_id within reach, itself
    included), kept (whether that is its own). Equal vectors count one by one but
    are compared once. Vectors without a label, that are null, empty or zero, or
    hold a null or a number that isn't finite are linked to nothing, and so are
    vectors of different lengths.

    All links are found in labels of up to `window` distinct vectors. In larger ones
    a pair at the limit is missed with a chance of about MISSED.
    """
    spark = vectors.sparkSession
    given = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.expr("""label is not null and vec_id is not null and coalesce(
        forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0), false)""")
    distinct = given.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("member"), F.count("*").alias("copies"))
    # Dividing by the largest number first keeps the squares finite.
    distinct = distinct.withColumn("largest", F.expr("array_max(transform(embedding, x -> abs(x)))"))
    distinct = distinct.withColumn("unit", F.expr("transform(embedding, x -> x / largest)"))
    distinct = distinct.withColumn("length", F.expr("sqrt(aggregate(unit, 0D, (sum, x) -> sum + x * x))"))
    distinct = distinct.withColumn("unit", F.expr("transform(unit, x -> x / length)")).drop("largest", "length")
    distinct = save_and_reload(distinct, new_location(spark, "distinct_vectors"))

    units = distinct.select("label", "member", F.col("unit").alias("embedding"))
    components = connected_components(_links(units, least, window))
    components = save_and_reload(components.withColumnRenamed("node", "member"), new_location(spark, "vector_components"))

    members = units.join(components, "member").join(distinct.select("member", "copies"), "member")
    named = distinct.select("label", "embedding", "member", "copies").join(components, "member", "left").join(_count_links(members, least), "member", "left")
    named = named.select("label", "embedding", F.coalesce("component", "member").alias("component_id"),
                         F.coalesce("n_links", F.col("copies") - 1).alias("n_links"))
    found = given.where(usable).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = given.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
