"""When the trend of a series changed: its best division into periods with a straight line each."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.sources.tables import ENTITY, PERIOD

LEAST_VALUES = 5
# Sums of squared deviations below the first count as it; scores closer than the second count as equal.
LEAST_ERROR, SAME_SCORE = 1e-6, 1e-6


class Trend(NamedTuple):
    """Values start to end - 1 of a series, and how much their line rises a year."""

    start: int
    end: int
    slope: float


def _lines(years: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and squared deviations of the least-squares line through values start to end - 1, for every start and end."""
    x, y = years - years.mean(), values - values.mean()
    place = np.arange(len(x) + 1)
    count = place - place[:, None]
    sx, sy, sxx, sxy, syy = (s - s[:, None] for s in (np.append(0, np.cumsum(v)) for v in (x, y, x * x, x * y, y * y)))
    enough = count >= LEAST_VALUES
    count = np.where(enough, count, 1)
    sxx, sxy, syy = sxx - sx * sx / count, sxy - sx * sy / count, syy - sy * sy / count
    slope = sxy / np.where(enough, sxx, 1)
    return slope, np.where(enough, np.maximum(syy - slope * sxy, 0), np.inf)


def divide(years: np.ndarray, values: np.ndarray) -> list[Trend]:
    """The division of a series, in order of distinct years, with the smallest n ln(S / n) + 3 k ln(n).

    S is the sum of squared deviations from the lines of all k periods. Of
    equally good divisions the one with fewer periods counts, then the one whose
    first turning point is earlier, then the second, and so on.
    """
    n = len(values)
    if n < LEAST_VALUES:
        return []
    slope, error = _lines(years.astype(float), values)
    rest = [np.append(np.full(n, np.inf), 0.0), error[:, n]]  # the least error from each value on, by number of periods
    while len(rest) <= n // LEAST_VALUES:
        rest.append((error + rest[-1]).min(1))
    scores = [n * math.log(max(r[0], LEAST_ERROR) / n) + 3 * k * math.log(n) for k, r in enumerate(rest[1:], 1)]
    good = min(scores) + SAME_SCORE
    periods = next(k for k, score in enumerate(scores, 1) if score <= good)
    left = n * math.exp((good - 3 * periods * math.log(n)) / n)
    found, start = [], 0
    for later in reversed(range(periods)):
        end = int(np.argmax(error[start] + rest[later] <= left))
        found.append(Trend(start, end, float(slope[start, end])))
        left -= error[start, end]
        start = end
    return found


def turning_points(figures: DataFrame, value: str) -> DataFrame:
    """The periods of each area's series of `value`, numbered from 1; NULLs are left out.

    `figures` holds one row per area and year. An area's few values are gathered
    in one row, and areas are divided in batches.
    """

    @F.pandas_udf("array<struct<first_year:int,last_year:int,value_count:int,slope:double>>")
    def periods(series: pd.Series) -> pd.Series:
        found = []
        for points in series:
            years, values = np.array([p[PERIOD] for p in points]), np.array([p["value"] for p in points])
            found.append([(int(years[t.start]), int(years[t.end - 1]), t.end - t.start, t.slope) for t in divide(years, values)])
        return pd.Series(found)

    points = F.array_sort(F.collect_list(F.struct(PERIOD, F.col(value).alias("value"))))
    series = figures.where(F.col(value).isNotNull()).groupBy(ENTITY).agg(points.alias("points"))
    divided = series.select(ENTITY, F.posexplode(periods("points")).alias("place", "found"))
    return divided.select(ENTITY, (F.col("place") + 1).alias("period"), "found.*")
