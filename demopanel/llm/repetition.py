"""Finds stretches of words that repeat with a fixed period, by enhanced suffix arrays.

Two equal neighbours w w (a square) whose second half isn't followed by the first
word of w mark the end of a run with period |w|. Their suffixes share exactly |w|
words, so they lie in the same LCP interval of depth |w|, but in different
children of it. So for each interval the suffixes of the smaller side are taken,
and the inverse suffix array tells whether the suffix |w| words before or behind
is on the other side. Each square is then rotated to the left as far as it goes,
which gives the whole run. Intervals are ranges of the LCP array; no tree is built.

Several documents share one array. Their words are numbered apart, so no match
leaves a document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from demopanel.llm.words import by_size

WORDS_AT_ONCE = 1 << 19
SUFFIXES_AT_ONCE = 1 << 21

_MIXER = np.uint64(0x9E3779B97F4A7C15)  # an odd number with evenly spread bits
_FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _ranks(codes: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, numbers that are equal where so many words from a place on are equal.

    The last ones order all suffixes. The last code must occur only once.
    """
    order = np.argsort(codes, kind="stable")
    place = np.arange(len(codes))
    rank = np.empty(len(codes), np.int32)
    rank[order] = np.maximum.accumulate(np.where(np.diff(codes[order], prepend=-1) != 0, place, 0))
    levels, width = [rank], 1
    while True:
        shared = np.bincount(rank, minlength=len(rank))[rank] > 1
        open_places = np.flatnonzero(shared)
        if not len(open_places):
            return levels
        # Suffixes that share `width` words are told apart by the next `width` ones; these never lie beyond the end.
        keys = rank[open_places].astype(np.int64) * len(rank) + rank[open_places + width]
        order = np.argsort(keys, kind="stable")
        keys, place = keys[order], np.arange(len(order))
        first = np.maximum.accumulate(np.where(np.diff(keys, prepend=-1) != 0, place, 0))
        before = np.maximum.accumulate(np.where(np.diff(keys // len(rank), prepend=-1) != 0, place, 0))
        rank = rank.copy()
        rank[open_places[order]] += (first - before).astype(np.int32)
        levels.append(rank)
        width *= 2


def _shared_forwards(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are equal from the places a and b on."""
    shared = np.zeros(len(a), np.int64)
    for n in reversed(range(len(levels))):
        shared += (levels[n][a + shared] == levels[n][b + shared]) * (1 << n)
    return shared


def _shared_backwards(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are equal before the places a and b, where a < b."""
    shared = np.zeros(len(a), np.int64)
    for n in reversed(range(len(levels))):
        start = a - shared - (1 << n)
        same = levels[n][np.maximum(start, 0)] == levels[n][np.maximum(start, 0) + b - a]
        shared += (same & (start >= 0)) * (1 << n)
    return shared


def _sides(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbouring suffixes, how far the suffixes around it share as much as those at the border."""
    values = depths.tolist()
    start, end, waiting = [0] * len(values), [len(values)] * len(values), []
    for n, depth in enumerate(values):
        while waiting and values[waiting[-1]] > depth:
            end[waiting.pop()] = n
        start[n] = waiting[-1] if waiting else 0
        waiting.append(n)
    return np.array(start), np.array(end)


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that can't be rotated to the right."""
    place_of = levels[-1]
    suffixes = np.empty(len(place_of), np.int64)
    suffixes[place_of] = np.arange(len(place_of))
    # depths[n] belongs to the border before suffix n; before the first one nothing is shared.
    depths = np.append(0, _shared_forwards(levels, suffixes[:-1], suffixes[1:]))
    start, end = _sides(depths)
    border = np.flatnonzero(depths)
    starts, periods = [], []
    left, right = border - start[border], end[border] - border
    smaller = np.minimum(left, right)
    part = (np.cumsum(smaller) - smaller) // SUFFIXES_AT_ONCE
    for chosen in np.split(np.arange(len(border)), np.flatnonzero(np.diff(part)) + 1):
        count, at = smaller[chosen], border[chosen]
        from_left = left[chosen] <= right[chosen]
        first = np.where(from_left, at - count, at)
        taken = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        suffix, period = suffixes[taken], np.repeat(depths[at], count)
        low = np.repeat(np.where(from_left, at, start[at]), count)
        high = np.repeat(np.where(from_left, end[at], at), count)
        for other, begin in ((suffix + period, suffix), (suffix - period, suffix - period)):
            inside = (other >= 0) & (other < len(suffixes))
            place = place_of[np.where(inside, other, 0)]
            found = inside & (low <= place) & (place < high)
            starts.append(begin[found])
            periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(codes: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """Start, length and period of all runs of a sequence, one run a row, in order of start and period.

    `codes` are numbers from 0 on, of which the last one occurs only once.
    """
    levels = _ranks(codes)
    if len(levels) == 1:
        return np.zeros((0, 3), np.int64)
    start, period = _squares(levels)
    end = start + 2 * period
    start = start - _shared_backwards(levels, start, start + period)
    long = end - start >= np.maximum(least_length, least_repeats * period)
    runs = np.stack([start, end, period], 1)[long]
    runs = runs[np.lexsort(runs.T[::-1])]
    # A stretch that repeats every q words does so every 2q words too; only the smallest period counts.
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(1)]
    return np.stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)


def _repeats(codes: np.ndarray, width: int) -> bool:
    """Whether a stretch of `width` words, a power of two, may occur twice; never says no where one does."""
    mixed, done = codes.astype(np.uint64) + np.uint64(1), 1
    while done < width:
        mixed = (mixed[:-done] * _MIXER) ^ (mixed[done:] + (mixed[done:] >> np.uint64(29)))
        done *= 2
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def _document_runs(documents: list[Sequence[bytes]], least_length: int, least_repeats: int) -> list[np.ndarray]:
    """The runs of each document, given as its words."""
    # The first and the second of a run's periods on share this many words at least, whatever the period is.
    few = least_length // least_repeats
    shared = max(1, min(least_length - few, (least_repeats - 1) * (few + 1)))
    width = 1 << (shared.bit_length() - 1)
    runs, waiting, words = [np.zeros((0, 3), np.int64)] * len(documents), [], 0

    def search() -> None:
        edges = np.cumsum([0, *(len(codes) + 1 for _, codes in waiting)])
        # Codes of a document lie between its edges; the last one of them ends it.
        joined = np.concatenate([np.append(codes, len(codes)) + edge for (_, codes), edge in zip(waiting, edges)])
        found = find_runs(joined, least_length, least_repeats)
        cuts = np.searchsorted(found[:, 0], edges)
        for (n, _), edge, low, high in zip(waiting, edges, cuts, cuts[1:]):
            runs[n] = found[low:high] - [edge, 0, 0]

    for n, document in enumerate(documents):
        if len(document) < least_length:
            continue
        seen: dict[bytes, int] = {}
        codes = np.fromiter((seen.setdefault(word, len(seen)) for word in document), np.int64, len(document))
        if _repeats(codes, width):
            waiting.append((n, codes))
            words += len(codes)
        if words >= WORDS_AT_ONCE:
            search()
            waiting, words = [], 0
    if waiting:
        search()
    return runs


def _collapsed(words: Sequence[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that lie in a run behind its first period."""
    if not len(runs):
        return b" ".join(words)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[n] for n in np.flatnonzero(np.cumsum(inside[:-1]) == 0).tolist())


def periodic_runs(text: Column, least_length: int, least_repeats: int) -> Column:
    """All runs of the words of a text, and the text without their repetitions.

    Words end at ASCII white space. A run is a stretch of words in which words
    `period` apart are equal, for the smallest such period, and which is as long as
    it can be. Runs of at least `least_length` words and `least_repeats` periods
    (2 or more) are returned.

    Gives a struct of runs (start, counted in words from 0, length and period, in
    order of start and period) and collapsed (the words joined by single spaces,
    keeping only the first period of each run). Null and empty texts have no runs
    and an empty collapsed text.

    A text that repeats anything at length takes memory for about 4 bytes times its
    number of words and the number of bits of that number.
    """

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        starts, lengths, periods, counts, collapsed = [], [], [], [0], []
        for part in by_size(texts):
            documents = [(text or "").encode().split() for text in part.to_pylist()]
            for words, runs in zip(documents, _document_runs(documents, least_length, least_repeats)):
                starts.append(runs[:, 0])
                lengths.append(runs[:, 1])
                periods.append(runs[:, 2])
                counts.append(len(runs))
                collapsed.append(_collapsed(words, runs).decode())
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *values])) for values in (starts, lengths, periods)]
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return find(text)
