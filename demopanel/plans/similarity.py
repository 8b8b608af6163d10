"""Areas whose populations developed alike, found exactly without comparing all areas.

Each area's growth over the years is a curve. Two sums over a curve, its weights
being the slowest waves of a random walk, place the area on a plane where no two
areas are farther apart than their curves are. The plane is cut into cells of
about equally many areas. The nearest areas in its own cell show how far an area
must look, and only the cells within that reach are searched again.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demopanel.sources.sinks import materialize
from demopanel.sources.tables import ENTITY, PERIOD

YEARS = 50
NEAREST = 5
AREAS_IN_CELL = 1000
AREAS_AT_ONCE = 200_000
_FOUND = f"{ENTITY} bigint, similar_area_id bigint, distance double"


def _curves(series: DataFrame) -> DataFrame:
    """The logarithm of each area's growth since the first of the last YEARS years, for areas with all of them."""
    last = series.agg(F.max(PERIOD)).first()[0] or 0
    recent = series.where(F.col(PERIOD) > last - YEARS).groupBy(ENTITY).agg(
        F.sort_array(F.collect_list(F.struct(PERIOD, "total_population"))).alias("figures")
    )
    usable = f"size(figures) = {YEARS} and forall(figures, f -> f.total_population > 0 and f.total_population < double('infinity'))"
    # Rounded, so that areas that grew by the same shares have the same curve.
    growth = "transform(figures, f -> round(ln(f.total_population / figures[0].total_population), 12) + 0D)"
    return recent.where(usable).select(ENTITY, F.expr(growth).alias("curve"))


def _wave(number: int) -> Column:
    """The sum of the curve weighted by a wave of length 1; waves of different numbers are at right angles."""
    weights = [2 / math.sqrt(2 * YEARS - 1) * math.sin((2 * number - 1) * math.pi * t / (2 * YEARS - 1)) for t in range(YEARS)]
    products = F.zip_with("curve", F.lit(weights), lambda value, weight: value * weight)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _part(value: Column, limits: Column) -> Column:
    """Which part between ascending limits the value lies in; the last limit is the largest value there is."""
    return F.least(F.size(F.filter(limits, lambda limit: limit < value)), F.size(limits) - 1)


def _nearest_in_cell(count: int):
    """For each area that looks into a cell, the `count` nearest of the areas that lie there."""

    def search(looking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(looking) and len(there):
            ids, curves = there[ENTITY].to_numpy(), np.stack(there["curve"])
            for first in range(0, len(looking), 1000):
                part = looking.iloc[first : first + 1000]
                own, own_curves = part[ENTITY].to_numpy(), np.stack(part["curve"])
                squares = (own_curves**2).sum(1)[:, None] + (curves**2).sum(1) - 2 * own_curves @ curves.T
                squares[own[:, None] == ids] = np.inf
                near = np.argpartition(squares, min(count, len(ids)) - 1, axis=1)[:, :count]
                distances = np.sqrt(((own_curves[:, None] - curves[near]) ** 2).mean(2))
                rows = pd.DataFrame({ENTITY: np.repeat(own, near.shape[1]), "similar_area_id": ids[near].ravel(), "distance": distances.ravel()})
                found.append(rows[rows[ENTITY] != rows["similar_area_id"]])
        return pd.concat(found) if found else pd.DataFrame({ENTITY: [], "similar_area_id": [], "distance": []})

    return search


def _search(looking: DataFrame, areas: DataFrame, count: int, blocks: int) -> DataFrame:
    """The nearest areas in each cell that an area looks into; `blocks` bounds how many look into a cell at once."""
    keys = ["across", "up", "block"]
    looking = looking.withColumn("block", F.pmod(F.xxhash64(ENTITY), F.lit(blocks)))
    there = areas.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    columns = [*keys, ENTITY, "curve"]
    # Both tables may stem from one; aliases make their columns different ones.
    looking = looking.select([F.col(c).alias(c) for c in columns])
    return looking.groupBy(keys).cogroup(there.select(columns).groupBy(keys)).applyInPandas(_nearest_in_cell(count), _FOUND)


def similar_areas(series: DataFrame, count: int = NEAREST, cell: int = AREAS_IN_CELL) -> DataFrame:
    """area_id, rank, similar_area_id, distance: the areas whose population grew most alike, nearest first.

    `series` has a total_population for every year of an area, as
    complete_population_series returns it. Areas without a positive figure in
    each of the last 50 years take no part. The distance is the root of the mean
    squared difference of the logarithms of growth. Of areas equally near any may
    be named.
    """
    alike = Window.partitionBy("curve").orderBy(ENTITY)
    curves = materialize(_curves(series).withColumn("copy", F.row_number().over(alike)), "growth_curves")
    # More areas with one curve than are named at most need no search: the first ones are at distance 0.
    areas = curves.where(F.col("copy") <= count + 1).select(ENTITY, "curve", _wave(1).alias("x"), _wave(2).alias("y"))
    areas = materialize(areas, "areas_on_plane")
    total = areas.count()
    parts = math.ceil(math.sqrt(max(total, 1) / cell))
    shares = [(i + 1) / parts for i in range(parts)]
    columns = F.lit(areas.agg(F.percentile_approx("x", shares)).first()[0] or [0.0])
    areas = areas.withColumn("across", _part(F.col("x"), columns))
    rows = materialize(areas.groupBy("across").agg(F.percentile_approx("y", shares).alias("rows")), "cell_limits")
    areas = materialize(areas.join(rows, "across").withColumn("up", _part(F.col("y"), F.col("rows"))).drop("rows"), "areas_in_cells")
    blocks = total // AREAS_AT_ONCE + 1

    near = _search(areas, areas, count, blocks).groupBy(ENTITY).agg(F.max("distance").alias("farthest"), F.count("*").alias("found"))
    # On the plane distances are sums of squares, not means. The rest allows for rounding.
    reach = F.when(F.col("found") == count, F.col("farthest") * math.sqrt(YEARS) * (1 + 1e-9) + 1e-6).otherwise(F.lit(1e300))
    looking = areas.join(near, ENTITY, "left").select(ENTITY, "curve", "x", "y", reach.alias("reach"))

    def parts_in_reach(axis: str, limits: Column) -> Column:
        return F.explode(F.sequence(_part(F.col(axis) - F.col("reach"), limits), _part(F.col(axis) + F.col("reach"), limits)))

    looking = looking.withColumn("across", parts_in_reach("x", columns)).join(rows, "across")
    found = _search(looking.withColumn("up", parts_in_reach("y", F.col("rows"))), areas, count, blocks)

    first = curves.where(F.col("copy") <= count).select("curve", F.col(ENTITY).alias("similar_area_id"))
    others = curves.where(F.col("copy") > count + 1).join(first, "curve").select(ENTITY, "similar_area_id", F.lit(0.0).alias("distance"))
    nearest_first = Window.partitionBy(ENTITY).orderBy("distance", "similar_area_id")
    ranked = found.union(others).withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= count)
    return ranked.select(ENTITY, "rank", "similar_area_id", "distance")
