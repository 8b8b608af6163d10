"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def sample_per_label(labelled: DataFrame, per_label: int) -> DataFrame:
    """About `per_label` rows of each label, or all of a rarer one.

    Drawn by a hash of doc_id, so the same rows are drawn whatever their order
    and place. `labelled` has doc_id and label; there must be few labels.
    """
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect() if r.label is not None}
    share = F.lit(0)
    for label, count in sorted(counts.items()):
        share = F.when(F.col("label") == label, int(min(1, per_label / count) * STEPS)).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(STEPS)) < share)
