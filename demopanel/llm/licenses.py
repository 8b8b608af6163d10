"""Finds licences by the digest of their canonical text.

Case, punctuation, white space, copyright lines and equivalent spellings don't
tell one licence from another. Texts are brought to a form without them, and
their digests are joined to those of known licences, treated the same way. A
document is looked up as a whole and line by line, since many only carry a
notice.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.llm.license_texts import LICENSES

# A line that states who holds the rights, rather than one of the terms that mention copyright.
COPYRIGHT_LINE = r"^[^\p{L}\p{N}(©]*(copyright[\s:]*(\(c\)|©|\d{4}|by |[<\[{])|\(c\)|©|all rights reserved)"

# Equivalent spellings, as parts of words in lower case without spaces; the first becomes the second.
SPELLINGS = [
    ("licence", "license"),
    ("copyrightowner", "copyrightholder"),
    ("https", "http"),
    ("isation", "ization"),
    ("ise", "ize"),
    ("yse", "yze"),
    ("our", "or"),
    ("ogue", "og"),
    ("centre", "center"),
    ("dgement", "dgment"),
    ("fulfil", "fulfill"),
    ("fulfilll", "fulfill"),
    ("wilful", "willful"),
    ("whilst", "while"),
    ("cheque", "check"),
]


def canonical_lines(text: Column) -> Column:
    """The letters and digits of each line in one spelling, array<string>; copyright lines become empty."""

    def canonical(line: Column) -> Column:
        lower = F.lower(line)
        plain = F.regexp_replace(lower, r"[^\p{L}\p{N}]+", "")
        for variant, usual in SPELLINGS:
            plain = F.replace(plain, F.lit(variant), F.lit(usual))
        return F.when(lower.rlike(COPYRIGHT_LINE), "").otherwise(plain)

    return F.transform(F.split(F.coalesce(text, F.lit("")), "[\r\n]+"), canonical)


def known_digests(spark: SparkSession, known: DataFrame | None = None) -> DataFrame:
    """Distinct license_id and digest of known licences: of a table with license_id and text, or of the built-in ones."""
    if known is None:
        names, texts = zip(*LICENSES)
        known = spark.createDataFrame(pa.table({"license_id": names, "text": texts}))
    canonical = F.array_join(canonical_lines(F.col("text")), "")
    return known.select("license_id", canonical.alias("text")).where("text <> ''").select(
        "license_id", F.sha2("text", 256).alias("digest")
    ).distinct()


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The known licences that documents consist of or have a line with.

    Reads doc_id and text; null and empty texts match nothing. Returns one row per
    document, licence and place: doc_id, license_id, line (from 0; null if the
    whole document is the licence). A document of one line that is a notice is
    found as a whole and by its line.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    parts = F.concat(F.array(F.array_join("lines", "")), F.col("lines"))
    looked_up = lines.select("doc_id", F.posexplode(parts).alias("place", "part")).where("part <> ''")
    looked_up = looked_up.withColumn("digest", F.sha2("part", 256))
    found = looked_up.join(known_digests(docs.sparkSession, known), "digest")
    return found.select("doc_id", "license_id", F.when(F.col("place") > 0, F.col("place") - 1).alias("line"))
