"""Byte-level BPE for batches of texts, encoding each distinct word of a batch once.

With the usual split pattern a space always opens a new piece, unless white
space stands on both sides of it. A text can therefore be cut before such spaces
and put together from the ids of its words, with the same result as if it were
encoded in one go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_AT_ONCE = 50_000
BYTES_AT_ONCE = 8_000_000

_PIECES = regex.compile(SPLIT_PATTERN)
_SPACE = 0x20
# Bytes that are white space, or that white space outside ASCII begins with in UTF-8 (of two and of three bytes).
_ASCII_SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20)
_LEADS_OF_TWO, _LEADS_OF_THREE = (0xC2,), (0xE1, 0xE2, 0xE3)


def _byte_table(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_SPACE, _OPENS_TWO, _OPENS_THREE = _byte_table(*_ASCII_SPACES), _byte_table(*_LEADS_OF_TWO), _byte_table(*_LEADS_OF_THREE)
_MAY_OPEN_SPACE = _IS_SPACE | _OPENS_TWO | _OPENS_THREE


def _word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words start in the UTF-8 bytes of texts that end at `ends`: before spaces, and where texts start."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    text_edge = np.zeros(len(data) + 1, bool)
    text_edge[0] = text_edge[ends] = True
    at = np.flatnonzero(data == _SPACE)
    before = _IS_SPACE[padded[at + 2]] | _OPENS_TWO[padded[at + 1]] | _OPENS_THREE[padded[at]]
    after = _MAY_OPEN_SPACE[padded[at + 4]] | text_edge[at + 1]
    starts = text_edge
    starts[at[~(before & after)]] = True
    return np.flatnonzero(starts[:-1])


def _pieces(word: str) -> list[str]:
    """The matches of the split pattern; the two usual kinds of word need no search."""
    if word[1:].isalpha() and word[0] == " ":
        return [word]
    if word[-1] in ".," and word[1:-1].isalpha() and word[0] == " ":
        return [word[:-1], word[-1]]
    return _PIECES.findall(word)


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _encode_distinct(words: list[str], encode_pieces: Callable[[list[str]], list[list[int]]]) -> pa.ListArray:
    number: dict[str, int] = {}
    of_words = [[number.setdefault(p, len(number)) for p in _pieces(w)] for w in words]
    pieces, ids, lengths = list(number), [], []
    for i in range(0, len(pieces), PIECES_AT_ONCE):
        part = encode_pieces(pieces[i : i + PIECES_AT_ONCE])
        ids.append(np.fromiter(chain.from_iterable(part), np.int32))
        lengths.append(np.fromiter(map(len, part), np.int64))
    of_pieces = _lists(np.concatenate(lengths), pa.array(np.concatenate(ids)))
    taken = of_pieces.take(pa.array(np.fromiter(chain.from_iterable(of_words), np.int32)))
    edges = np.cumsum([0, *map(len, of_words)])
    return pa.ListArray.from_arrays(taken.offsets.take(pa.array(edges)), taken.values)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text ends; null counts as empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]], edges[1:] - edges[0]


def _distinct(data: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Texts cut at `starts`: the distinct parts, the place of each part among them, and where each text's parts begin."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
    return parts.dictionary, parts.indices, np.append(0, np.searchsorted(starts, ends))


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts divided into words at ASCII white space.

    Returns the distinct words; the place among them of each word of all texts;
    and for each text where its words begin, with the total at the end. Null counts
    as empty. White space at the start of a text counts as one empty word.
    """
    data, ends = utf8(texts)
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    space = _IS_SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    edges = np.append(0, ends)
    starts[edges[edges < len(data)]] = True
    spaced, at, begins = _distinct(data, ends, np.flatnonzero(starts))
    words = pc.ascii_trim(spaced, "".join(map(chr, _ASCII_SPACES))).dictionary_encode()
    return words.dictionary, np.asarray(words.indices.take(at)).astype(np.int64), begins


def by_size(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """The texts in their order, in parts of about `most` bytes, so that a batch takes bounded memory."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // most
    edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        yield texts.slice(start, end - start)


def encode_texts(texts: pa.Array, encode_pieces: Callable[[list[str]], list[list[int]]]) -> pa.ListArray:
    """The ids of each text, list<int32>; null counts as empty.

    `encode_pieces` gives the ids for a list of matches of the split pattern.
    """
    parts = [_encode_part(part, encode_pieces) for part in by_size(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _encode_part(texts: pa.Array, encode_pieces: Callable[[list[str]], list[list[int]]]) -> pa.ListArray:
    data, ends = utf8(texts)
    if not len(data):
        return _lists(np.zeros(len(texts), np.int64), pa.array([], pa.int32()))
    words, at, begins = _distinct(data, ends, _word_starts(data, ends))
    ids = _encode_distinct(words.to_pylist(), encode_pieces).take(at)
    return pa.ListArray.from_arrays(ids.offsets.take(pa.array(begins)), ids.values)
