"""Byte-level BPE encoding and decoding on top of sentencepiece.

A rank file lists byte strings in merge order. Here it becomes a sentencepiece
BPE model, serialised directly: each byte is written as the character of the
same number, each byte string is a piece scored by its negative rank, and the
text is not normalised. sentencepiece merges the best-scored pair first, which is the
pair of lowest rank, so the ids are those of the ranks. Decoding maps the
pieces back to bytes.
"""

from __future__ import annotations

import base64
import functools
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from demopanel.llm.words import encode_texts

# Field numbers and values of sentencepiece's model format.
_NORMAL, _UNKNOWN = 1, 2
_MODEL_TYPE_BPE = 2


_NULL_BYTE = chr(0x100)  # sentencepiece takes no null character


def as_characters(data: bytes) -> str:
    """One character for each byte."""
    return data.decode("latin-1").replace("\0", _NULL_BYTE)


def as_bytes(characters: str) -> bytes:
    return characters.replace(_NULL_BYTE, "\0").encode("latin-1")


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _integer(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _piece(text: str, score: float, kind: int) -> bytes:
    return _message(1, _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _integer(3, kind))


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank), in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: the ranks aren't 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i is tokens[i]; one unknown piece follows."""
    pieces = b"".join(
        _piece(as_characters(token), -float(rank), _NORMAL) for rank, token in enumerate(tokens)
    )
    trainer = _integer(3, _MODEL_TYPE_BPE)
    no_dummy_prefix, keep_spaces, no_escapes = _integer(3, 0), _integer(4, 0), _integer(5, 0)
    normalizer = _message(1, b"identity") + no_dummy_prefix + keep_spaces + no_escapes
    return pieces + _piece("<unk>", 0.0, _UNKNOWN) + _message(2, trainer) + _message(3, normalizer)


@functools.lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@functools.lru_cache(maxsize=2)
def token_bytes(model: bytes) -> pa.Array:
    pieces = _processor(model)
    return pa.array([as_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size() - 1)], pa.large_binary())


def encode_batch(model: bytes, texts: pa.Array) -> pa.ListArray:
    """The ids of each text; null counts as empty."""
    encode = _processor(model).encode

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        return encode([as_characters(p.encode()) for p in pieces], num_threads=1)

    return encode_texts(texts, encode_pieces)


def decode_batch(model: bytes, ids: pa.ListArray) -> pa.Array:
    """The bytes that each list of ids stands for; null gives null."""
    first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
    tokens = token_bytes(model).take(ids.values.slice(first, last - first))
    edges = np.frombuffer(tokens.buffers()[1], np.int64)[np.asarray(ids.offsets) - first] if len(tokens) else np.zeros(len(ids) + 1, np.int64)
    joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(edges), tokens.buffers()[2]])
    return pc.if_else(ids.is_valid(), joined, None).cast(pa.binary())


class ByteBpe:
    """Encodes and decodes columns by the ranks in one file.

    The file is read where this object is made; the workers get the model as a
    broadcast value of the size of the vocabulary.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        self.model = spark.sparkContext.broadcast(sentencepiece_model(read_ranks(ranks_path)))

    def encode(self, text: Column) -> Column:
        """The ids of each text, array<int>; null counts as empty, and an empty text has no ids."""
        model = self.model

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            return encode_batch(model.value, texts)

        # Spark would otherwise encode again for each use of the column.
        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; null ids give null."""
        model = self.model

        @F.arrow_udf("binary")
        def decoded(lists: pa.Array) -> pa.Array:
            return decode_batch(model.value, lists)

        return decoded(ids)
