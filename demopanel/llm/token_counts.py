"""How many tokens each part of a document has when the whole document is encoded.

A token may cross the border between parts, so parts can't be counted one by
one. Each document is encoded once, every token's span of characters is joined
to the parts' spans, and a token belongs to the part that holds its first
character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from demopanel.llm.byte_bpe import ByteBpe, encode_batch, token_bytes
from demopanel.llm.words import by_size, utf8

CONTINUATION, LEAD_BITS = 0x80, 0xC0  # a byte within a UTF-8 character has these two highest bits


def _count(model: bytes, parts: pa.ListArray, separator: str) -> pa.Array:
    texts = pc.binary_join(parts, separator)
    ids = encode_batch(model, texts)
    lengths = np.asarray(pc.binary_length(token_bytes(model))).astype(np.int64)[np.asarray(ids.flatten())]
    data, _ = utf8(texts)
    # Tokens are byte strings; one that begins inside a character spans from that character on.
    characters = np.append(0, np.cumsum((data & LEAD_BITS) != CONTINUATION))
    begins = np.cumsum(lengths) - lengths
    token_starts = characters[begins + 1] - 1
    sizes = np.asarray(pc.utf8_length(parts.flatten())).astype(np.int64)
    per_text = np.diff(np.asarray(parts.offsets))
    last = np.cumsum(per_text) - 1
    separators = np.full(len(sizes), len(separator))
    separators[last[per_text > 0]] = 0
    part_ends = np.cumsum(sizes + separators)
    upto = np.searchsorted(token_starts, part_ends)
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), pa.array(np.diff(upto, prepend=0), pa.int64())
    )


def tokens_per_part(bpe: ByteBpe, parts: Column, separator: str) -> Column:
    """The number of tokens of each part, array<bigint>, for texts given as their parts.

    `parts` is an array<string>, such as the fields of a record or the lines of a
    text; the text is the parts joined by `separator`, which belongs to the part
    before it. A null part counts as empty, a null array as one without parts. The
    counts of a text add up to its number of tokens.
    """
    model = bpe.model

    @F.arrow_udf("array<bigint>")
    def counts(lists: pa.Array) -> pa.Array:
        lists = pa.ListArray.from_arrays(lists.offsets, lists.values)  # of a type that can be joined
        found, start = [], 0
        for part in by_size(pc.binary_join(lists, separator)):
            found.append(_count(model.value, lists.slice(start, len(part)), separator))
            start += len(part)
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))

    given = F.coalesce(parts, F.array().cast("array<string>"))
    return counts(F.transform(given, lambda part: F.coalesce(part, F.lit(""))))
