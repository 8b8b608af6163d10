"""Linear regression over a panel whose areas and years each have a level of their own."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.sources.sinks import materialize
from demopanel.sources.tables import ENTITY, PERIOD

AREAS_AT_ONCE = 1000
# Factors count as undetermined if so small a share of their variation is left besides areas and years, or each other.
LEAST_SHARE = 1e-10


def _matrices(batch: pa.RecordBatch, years: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some areas at a time: where each area's rows begin, and the rows less their area's mean.

    A row holds its values, then a 1 for its year, except that the first year has no column.
    """
    for first in range(0, len(batch), AREAS_AT_ONCE):
        rows = batch["rows"].slice(first, AREAS_AT_ONCE)
        edges = np.asarray(rows.offsets).astype(np.int64)
        edges, points = edges - edges[0], rows.flatten()
        values = np.asarray(points.field("x").flatten()).reshape(len(points), -1)
        at = np.searchsorted(years, np.asarray(points.field(PERIOD)))
        table = np.concatenate([values, at[:, None] == np.arange(1, len(years))], 1)
        counts = np.diff(edges)
        means = np.add.reduceat(table, edges[:-1]) / counts[:, None]
        yield edges[:-1], table - np.repeat(means, counts, 0)


def _summed(series: DataFrame, years: Sequence[int], part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all areas of a square matrix that `part` gives for some of them."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for begins, table in _matrices(batch, years):
                total = total + part(begins, table)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    # One number for each pair of columns reaches the driver, however many areas there are.
    found = series.select("rows").mapInArrow(parts, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = [row["value"] for row in found.orderBy("place").collect()]
    return np.array(values).reshape(int(len(values) ** 0.5), -1)


def panel_regression(figures: DataFrame, outcome: str, factors: Sequence[str]) -> DataFrame:
    """How `outcome` moves with each factor once the levels of all areas and all years are removed.

    Rows with a NULL among these columns are left out. Returns one row per factor:
    factor, coefficient, std_error (clustered by area) and row_count. Both figures
    are NULL if the rows don't determine the coefficients.

    Areas are removed by taking each row less its area's mean. The few years
    stay as columns, so the least-squares solution follows exactly from the sums
    of products of all columns.
    """
    spark, k = figures.sparkSession, len(factors)
    known = figures.select(ENTITY, PERIOD, *factors, outcome).dropna()
    point = F.struct(PERIOD, F.array(*(F.col(c).cast("double") for c in (*factors, outcome))).alias("x"))
    series = materialize(known.groupBy(ENTITY).agg(F.array_sort(F.collect_list(point)).alias("rows")), "panel_series")
    years = sorted(row[0] for row in known.select(PERIOD).distinct().collect())
    row_count = series.agg(F.sum(F.size("rows"))).first()[0] or 0

    def rows(coefficients: Sequence[float | None], errors: Sequence[float | None]) -> DataFrame:
        found = [(f, c, e, row_count) for f, c, e in zip(factors, coefficients, errors)]
        return spark.createDataFrame(found, "factor string, coefficient double, std_error double, row_count bigint")

    if not row_count:
        return rows([None] * k, [None] * k)
    products = _summed(series, years, lambda begins, table: table.T @ table)
    # What years explain of the factors and the outcome, then what is left of their products.
    by_year = np.linalg.pinv(products[k + 1 :, k + 1 :], hermitian=True) @ products[k + 1 :, : k + 1]
    left = products[: k + 1, : k + 1] - products[: k + 1, k + 1 :] @ by_year
    raw = known.agg(*(F.var_pop(f) for f in factors)).first()
    scale = np.sqrt(np.maximum(np.array(raw, float) * row_count, 1e-300))
    shares = left[:k, :k] / scale / scale[:, None]
    if np.linalg.eigvalsh(shares)[0] < LEAST_SHARE:
        return rows([None] * k, [None] * k)
    inverse = np.linalg.inv(shares) / scale / scale[:, None]
    coefficients = inverse @ left[:k, k]

    def spread(begins: np.ndarray, table: np.ndarray) -> np.ndarray:
        rest = table[:, : k + 1] - table[:, k + 1 :] @ by_year
        error = rest[:, k] - rest[:, :k] @ coefficients
        of_area = np.add.reduceat(rest[:, :k] * error[:, None], begins)
        return of_area.T @ of_area

    variance = inverse @ _summed(series, years, spread) @ inverse
    return rows(coefficients.tolist(), np.sqrt(np.diag(variance)).tolist())
