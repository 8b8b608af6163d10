"""Packs documents into sequences of a fixed number of tokens, cutting only what is longer.

Pieces that fill a sequence stand alone. The others are dealt at random to
groups of bounded size. Each group starts with one piece per bin and is packed by
local search: pieces move from emptier bins to fuller ones, or change places with
smaller ones there, one for one or one for two. Every step increases the sum of
squared fills, so bins run empty and the search ends.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.llm.byte_bpe import ByteBpe, encode_batch
from demopanel.sources.sinks import new_location, save_and_reload

GROUP_PIECES = 25_000


def token_pieces(docs: DataFrame, bpe: ByteBpe, end_id: int, capacity: int) -> DataFrame:
    """Encodes documents and cuts them into pieces of at most `capacity` tokens.

    Reads doc_id and text; null text counts as empty. `end_id` closes each
    document, so even an empty one has a token. Returns doc_id, piece (from 0),
    start, length and ids (binary: little-endian 32-bit integers). Of a cut
    document the first piece may be shorter than `capacity`, no other is.
    """
    model = bpe.model

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        ids = encode_batch(model.value, texts)
        edges, values = np.asarray(ids.offsets).astype(np.int64), np.asarray(ids.values).astype("<i4")
        lengths = np.diff(edges) + 1
        counts = -(-lengths // capacity)
        first = np.cumsum(counts) - counts
        number = np.arange(counts.sum()) - np.repeat(first, counts)
        heads = np.repeat(lengths - (counts - 1) * capacity, counts)
        starts = np.where(number == 0, 0, heads + (number - 1) * capacity)
        tokens = np.insert(values[edges[0] : edges[-1]], edges[1:] - edges[0], end_id)
        piece_edges = np.append(np.repeat(np.cumsum(lengths) - lengths, counts) + starts, len(tokens))
        blobs = pa.Array.from_buffers(
            pa.large_binary(), len(number), [None, pa.py_buffer(piece_edges * 4), pa.py_buffer(tokens.astype("<i4"))]
        )
        rows = pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(np.diff(piece_edges)), blobs.cast(pa.binary())], ["start", "length", "ids"]
        )
        return pa.ListArray.from_arrays(pa.array(np.append(first, len(number)), pa.int32()), rows)

    return docs.select("doc_id", F.posexplode(cut(F.col("text"))).alias("piece", "x")).select("doc_id", "piece", "x.*")


class _Offers:
    """Items of emptier bins, found by size; `sizes_left` has bit s set if one of size s may be left."""

    def __init__(self, capacity: int):
        self.by_size: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sizes_left = 0

    def add(self, item: int, size: int) -> None:
        self.by_size[size].append(item)
        self.sizes_left |= 1 << size

    def largest(self, most: int) -> int:
        """The largest size up to `most` that may be left; -1 if there is none."""
        return (self.sizes_left & ((1 << most + 1) - 1)).bit_length() - 1

    def take(self, size: int, is_open: Callable[[int], bool]) -> int | None:
        """An item of this size whose bin is still open, if one is left."""
        items = self.by_size[size]
        while items:
            if is_open(item := items.pop()):
                return item
        self.sizes_left &= ~(1 << size)
        return None


def improve(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empties bins by moving and exchanging items, until no step is left or no fewer bins could do.

    Goes through the bins from the fullest to the emptiest. A bin takes an item from
    an emptier one; where none fits, it gives one or two smaller items in return,
    choosing what fills it most. Each step moves fill from an emptier bin to a
    fuller one, so the sum of squared fills grows and the search ends.
    """
    sizes, bins = sizes.tolist(), bins.tolist()
    count = max(bins, default=-1) + 1
    fill, held = [0] * count, [[] for _ in range(count)]
    for item, own in enumerate(bins):
        fill[own] += sizes[item]
        held[own].append(item)
    least, improved = -(-sum(sizes) // capacity), True

    def exchange(taker: int, offers: _Offers) -> tuple[int, tuple[int, ...]]:
        """The size to take and the items to return that fill the bin most; the size is -1 if there is no such step."""
        room, best, found = capacity - fill[taker], 0, (-1, ())
        own = list({sizes[i]: i for i in held[taker]}.values())
        pairs = {sizes[i] + sizes[j]: (i, j) for i, j in combinations(held[taker], 2)}
        for given, items in chain(((sizes[i], (i,)) for i in own), pairs.items()):
            size = offers.largest(min(given + room, capacity))
            if size - given > best:
                best, found = size - given, (size, items)
                if best == room:
                    break
        return found

    while improved and sum(f > 0 for f in fill) > least:
        improved, closed, offers = False, [f == capacity for f in fill], _Offers(capacity)
        for item, size in enumerate(sizes):
            if not closed[bins[item]]:
                offers.add(item, size)
        waiting = [(-f, own) for own, f in enumerate(fill) if 0 < f < capacity]
        heapify(waiting)
        while waiting:
            filled, taker = heappop(waiting)
            if closed[taker] or -filled != fill[taker]:
                continue  # it has given something away since
            closed[taker] = True
            while fill[taker] < capacity:
                size, returned = offers.largest(capacity - fill[taker]), ()
                if size < 0:
                    size, returned = exchange(taker, offers)
                if size < 0:
                    break
                item = offers.take(size, lambda i: not closed[bins[i]])
                if item is None:
                    continue
                giver, improved = bins[item], True
                for i, old, new in ((item, giver, taker), *((i, taker, giver) for i in returned)):
                    bins[i] = new
                    held[old].remove(i)
                    held[new].append(i)
                    change = sizes[i]
                    fill[old] -= change
                    fill[new] += change
                for i in returned:
                    offers.add(i, sizes[i])
                if fill[giver]:
                    heappush(waiting, (-fill[giver], giver))
    return np.array(bins, np.int64)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assigns pieces to sequences of at most `capacity` tokens.

    Needs a column `length`, from 1 to `capacity`; keeps the others. Adds
    sequence_id, any number, and offset, the piece's place in the sequence,
    without gaps from 0; columns of these names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = save_and_reload(pieces, new_location(pieces.sparkSession, "token_pieces"))
    partial = pieces.where(F.col("length") < capacity)
    groups = max(1, partial.count() // GROUP_PIECES)
    schema = partial.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy().astype(np.int64)
        bins = improve(sizes, np.arange(len(sizes)), capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offsets = ends - sizes[order] - np.repeat((ends - sizes[order])[first], np.diff(np.append(first, len(order))))
        ids = (key[0].as_py() << 32) + bins[order]
        table = table.drop_columns("_group").take(pa.array(order))
        return table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    dealt = partial.withColumn("_group", F.pmod(F.xxhash64(*partial.columns), F.lit(groups)))
    packed = dealt.groupBy("_group").applyInArrow(pack_group, schema)
    whole = pieces.where(F.col("length") >= capacity).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")}
    )
    return packed.unionByName(whole)
