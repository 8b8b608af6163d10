"""Finds documents that consist of a known licence, however they are typeset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_digest(text: Column) -> Column:
    """A digest of the text's words in lower case, without lines whose first word is "copyright"; NULL without words.

    Words are unbroken runs of letters, with their accents, and digits.
    """
    kept = F.filter(F.split(F.lower(text), "[\\r\\n]+"), lambda line: ~line.rlike(r"^[^\p{L}\p{M}\p{N}]*copyright(?![\p{L}\p{M}\p{N}])"))
    words = F.regexp_extract_all(F.array_join(kept, "\n"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.when(F.size(words) > 0, F.sha2(F.array_join(words, " "), 256))


def license_texts(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Each document that consists of a known licence, with every licence of these words."""
    known = licenses.select("license_id", "license_name", words_digest(F.col("license_text")).alias("digest"))
    return documents.select("doc_id", words_digest(F.col("text")).alias("digest")).join(known, "digest").select("doc_id", "license_id", "license_name")
