"""Grouped statistics: correlations, moments and confidence intervals.

Every function is one grouped aggregation made of built-in aggregate
functions, so Spark combines partial results on the map side before it
shuffles, and a group as large as a third of the table costs no more than
its share of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demopanel.functions.numeric import number_to_text, round_half_away


def _list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def pearson(df: DataFrame, group: str | Sequence[str], x: str, y: str, scale: int = 2) -> DataFrame:
    """Pearson correlation of x and y per group over rows where both are non-NULL.

    Output: group columns, n_pairs and pearson_r, rounded to `scale`
    decimals; NULL when fewer than two pairs or either series is constant.
    Built on regr_sxy/regr_sxx/regr_syy, which stay defined (instead of
    failing under ANSI mode, as corr does) on a constant series.
    """
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    n = F.regr_count(y, x)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return df.groupBy(*_list(group)).agg(
        n.alias("n_pairs"), round_half_away(r, scale).alias("pearson_r")
    )


def _side_sums(df: DataFrame, entity: str, value: str, count: str, total: str, squares: str) -> DataFrame:
    v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    return df.groupBy(entity).agg(
        F.count(F.lit(1)).alias(count),
        F.sum(v).alias(total),
        F.sum(v * v).alias(squares),
        (F.min(v) < F.max(v)).alias(f"_varies_{value}"),
    )


def cross_pair_moments(
    left: DataFrame, right: DataFrame, entity: str, x: str, y: str
) -> DataFrame:
    """Count and sums over every pairing of an entity's left rows with its right rows.

    With m left rows (sums Sx, Sxx) and k right rows (Sy, Syy), the m*k pairs
    have n = m*k, sum_x = k*Sx, sum_y = m*Sy, sum_xy = Sx*Sy, sum_xx = k*Sxx and
    sum_yy = m*Syy. Each side is aggregated first and the two summaries are
    joined one-to-one, so the cost is linear in the rows, never m*k. NULL
    measures count as 0 and every pair counts in n. Also returns whether each
    side's values (NULL as 0) vary, which decides the exact correlation.
    """
    ls = _side_sums(left, entity, x, "_m", "_sx", "_sxx")
    rs = _side_sums(right, entity, y, "_k", "_sy", "_syy")
    j = ls.join(rs, entity, "inner")
    m, k = F.col("_m"), F.col("_k")
    return j.select(
        entity,
        (m * k).alias("n"),
        (k * F.col("_sx")).alias("sum_x"),
        (m * F.col("_sy")).alias("sum_y"),
        (F.col("_sx") * F.col("_sy")).alias("sum_xy"),
        (k * F.col("_sxx")).alias("sum_xx"),
        (m * F.col("_syy")).alias("sum_yy"),
        F.col(f"_varies_{x}").alias("x_varies"),
        F.col(f"_varies_{y}").alias("y_varies"),
    )


def cross_pair_pearson(left: DataFrame, right: DataFrame, entity: str, x: str, y: str) -> DataFrame:
    """The coefficient (n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2)(n*Syy - Sy^2)) over all cross pairs.

    Pairing every left row with every right row of the entity makes the
    numerator m*k*Sx*Sy - (k*Sx)(m*Sy) = 0 exactly, so the coefficient is 0
    when both sides vary and NULL (a zero denominator) when either side is
    constant. The exact value is returned rather than floating-point noise.
    """
    mom = cross_pair_moments(left, right, entity, x, y)
    r = F.when(F.col("x_varies") & F.col("y_varies"), F.lit(0.0))
    return mom.select(entity, r.alias("pearson_r"))


def round_decimal(value: Column, scale: int) -> Column:
    """Round as decimals are rounded on paper, halves away from zero, and return a DOUBLE.

    The double nearest to 75.445 lies below it, so rounding the double would
    give 75.44. Ten decimals are enough to see 75.445 for what it is.
    """
    return F.round(value.cast("decimal(28,10)"), scale).cast("double")


def exact_mean(value: str, scale: int) -> Column:
    """Average computed and rounded in decimal arithmetic, halves away from zero, returned as DOUBLE.

    A floating-point sum depends on the order in which partitions are
    combined, which can move a mean that sits exactly on a rounding half to
    either side. The decimal sum is exact, whatever the partitioning.
    """
    return F.round(F.avg(F.col(value).cast("decimal(28,10)")), scale).cast("double")


def mean_interval_aggregates(value: str, prefix: str = "life_expectancy", scale: int = 2) -> list[Column]:
    """Aggregates for with_interval_bounds: rounded mean and sample standard deviation, and the number of values."""
    return [
        exact_mean(value, scale).alias(f"mean_{prefix}"),
        round_decimal(F.stddev_samp(value), scale).alias(f"stddev_{prefix}"),
        F.count(value).alias("sample_size"),
    ]


def with_interval_bounds(
    df: DataFrame, z: float = 1.96, prefix: str = "life_expectancy", scale: int = 2
) -> DataFrame:
    """Append ci_lower and ci_upper, computed from the rounded mean and standard deviation and then rounded."""
    mean = F.col(f"mean_{prefix}")
    half = F.lit(z) * F.col(f"stddev_{prefix}") / F.sqrt(F.col("sample_size").cast("double"))
    return df.withColumn("ci_lower", round_decimal(mean - half, scale)).withColumn(
        "ci_upper", round_decimal(mean + half, scale)
    )


def mean_interval(
    df: DataFrame,
    group: str | Sequence[str],
    value: str,
    z: float = 1.96,
    prefix: str = "life_expectancy",
    scale: int = 2,
) -> DataFrame:
    """Per group: rounded mean and sample standard deviation, count and z-interval.

    The mean is exact (see exact_mean). Mean and standard deviation are
    rounded first and the bounds are computed from the rounded figures, then
    rounded themselves; this matches how the figures are published.
    sample_size counts non-NULL values; stddev is NULL below two values, and
    so are the bounds.
    """
    found = df.groupBy(*_list(group)).agg(*mean_interval_aggregates(value, prefix, scale))
    return with_interval_bounds(found, z, prefix, scale)


def interval_label(intervals: DataFrame, group: str | Sequence[str], out: str = "life_expectancy_ci") -> DataFrame:
    """'<lower> to <upper>' from mean_interval output; NULL unless more than one value."""
    label = F.when(
        F.col("sample_size") > 1,
        F.concat(number_to_text("ci_lower"), F.lit(" to "), number_to_text("ci_upper")),
    )
    return intervals.select(*_list(group), label.alias(out))
