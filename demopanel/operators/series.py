"""Period-over-period operators on one series per entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demopanel.functions.numeric import plus_zero, safe_ratio
from demopanel.sources.tables import ENTITY, PERIOD


def previous(value: str, entity: str = ENTITY, period: str = PERIOD) -> Column:
    """The value in the entity's nearest earlier period (a missing period is stepped over)."""
    return F.lag(value).over(Window.partitionBy(entity).orderBy(period))


def pct_change_expr(current: Column | str, prior: Column | str) -> Column:
    """(current - prior) / prior * 100; NULL when either is NULL or prior is 0."""
    cur = F.col(current) if isinstance(current, str) else current
    pri = F.col(prior) if isinstance(prior, str) else prior
    return plus_zero(safe_ratio(cur - pri, pri) * F.lit(100.0))


def with_pct_change(
    df: DataFrame,
    value: str,
    out: str,
    previous_out: str | None = None,
    entity: str = ENTITY,
    period: str = PERIOD,
) -> DataFrame:
    """Append the percentage change of `value` against the entity's previous period.

    Keys must be unique per (entity, period); apply current_rows first. The
    lag is computed once, as a column, and the change reads it.
    """
    prior = previous_out or f"_prev_{value}"
    df = df.withColumn(prior, previous(value, entity, period))
    df = df.withColumn(out, pct_change_expr(value, prior))
    return df if previous_out else df.drop(prior)


def elasticity_expr(response: Column | str, driver: Column | str) -> Column:
    """response / driver, 0 when either is NULL or the driver is 0."""
    return plus_zero(F.coalesce(safe_ratio(response, driver), F.lit(0.0)))
