"""Confidence intervals from resampling whole areas, whose yearly figures depend on each other."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.sources.sinks import materialize
from demopanel.sources.tables import ENTITY

# At this number of draws a quantile's probability is off by more than a percentage point once in a billion intervals.
DRAWS = 10_000
BLOCK_AREAS = 1 << 13
PICKS_AT_ONCE = 1 << 22
# Values are added as whole numbers of this part of a unit, so that sums don't depend on their order.
PARTS = 1_000_000


def _draw_block(areas: pd.DataFrame) -> pd.DataFrame:
    """For each draw, the sum and the number of the values that one block of a country's areas adds to it."""
    country, block = areas["country_name"].iloc[0], int(areas["block"].iloc[0])
    sizes = np.asarray(areas["block_sizes"].iloc[0], np.int64)
    # All blocks of a country deal out the picks alike, so that each draw takes as many areas as there are.
    seed = zlib.crc32(country.encode())
    picks = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum(), DRAWS)[:, block]
    values = areas.sort_values(ENTITY)[["total", "years"]].to_numpy(np.int64)
    random, found = np.random.default_rng([seed, block]), []
    for draws in np.split(picks, np.flatnonzero(np.diff(np.cumsum(picks) // PICKS_AT_ONCE)) + 1):
        chosen = values[random.integers(len(values), size=int(draws.sum()))]
        sums, ends = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(chosen, 0)]), np.cumsum(draws)
        found.append(sums[ends] - sums[ends - draws])
    total, years = np.concatenate(found).T
    return pd.DataFrame({"country_name": country, "draw": np.arange(DRAWS), "total": total, "years": years})


def resampled_mean(figures: DataFrame, value: str) -> DataFrame:
    """The mean of `value` per country, with a 95% interval from drawing its areas anew, with all their values.

    Each draw takes as many areas as the country has, with replacement. The
    areas of a large country are dealt to blocks, each of which adds its part to
    every draw. Draws depend on names and ids only, so a rerun gives the same
    intervals. They are NULL for a country with one area.
    """
    known = figures.where(F.col(value).isNotNull())
    means = known.groupBy("country_name").agg(
        F.count_distinct(ENTITY).alias("area_count"), F.avg(F.col(value).cast("decimal(20,12)")).cast("double").alias(f"mean_{value}"))
    means = materialize(means, "means_by_country")
    areas = known.groupBy("country_name", ENTITY).agg(
        F.sum(F.round(F.col(value) * PARTS).cast("bigint")).alias("total"), F.count("*").alias("years"))
    blocks = F.expr(f"int(pmod(xxhash64({ENTITY}), ceil(area_count / {BLOCK_AREAS})))")
    dealt = areas.join(means.where("area_count > 1"), "country_name").select("country_name", ENTITY, "total", "years", blocks.alias("block"))
    dealt = materialize(dealt, "areas_by_country")
    sizes = dealt.groupBy("country_name", "block").count().groupBy("country_name").agg(
        F.array_sort(F.collect_list(F.struct("block", "count"))).alias("sizes"))
    # Blocks without an area are left out, so a block's place is its place among the others.
    sizes = sizes.select("country_name", F.col("sizes.count").alias("block_sizes"), F.posexplode("sizes.block").alias("place", "block"))
    placed = dealt.join(sizes, ["country_name", "block"]).drop("block").withColumnRenamed("place", "block")
    draws = placed.groupBy("country_name", "block").applyInPandas(_draw_block, "country_name string, draw int, total bigint, years bigint")
    drawn = draws.groupBy("country_name", "draw").agg((F.sum("total") / F.sum("years") / PARTS).alias("mean"))
    intervals = drawn.groupBy("country_name").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    return means.join(intervals, "country_name", "left").select(
        "country_name", "area_count", f"mean_{value}", F.col("bounds")[0].alias("ci_lower"), F.col("bounds")[1].alias("ci_upper"))
