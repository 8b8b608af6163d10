"""Population forecasts from each area's own trend, and how well they would have done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demopanel.sources.tables import ENTITY, PERIOD

YEARS_AHEAD = 10
LEAST_FIGURES = 10
# How many years up to the origin show the trend that goes on.
TREND_YEARS = 30
# 80% of a normal distribution lie within this many standard deviations of its mean.
WITHIN = 1.2816


def _range(freedom: Column) -> Column:
    """The 90% quantile of Student's t distribution, to about 1% from 3 degrees of freedom on."""
    z = WITHIN
    first, second = (z**3 + z) / 4, (5 * z**5 + 16 * z**3 + 3 * z) / 96
    return F.lit(z) + first / freedom + second / (freedom * freedom)


def forecast_population(figures: DataFrame) -> DataFrame:
    """Population of each area in the ten years after its last figure, and after the year ten years before that.

    `figures` holds one row per area and year with a positive total_population.
    A population grows by a share of itself, so a straight line is fitted to its
    logarithm. The range allows for the scatter around the line and for how well
    the line is known so far ahead. Each origin uses only the area's own
    figures up to it.
    """
    last = F.max(PERIOD).over(Window.partitionBy(ENTITY))
    origins = figures.withColumn("last", last).withColumn("origin_year", F.explode(F.array("last", F.col("last") - YEARS_AHEAD)))
    up_to = origins.where(F.col(PERIOD) <= F.col("origin_year"))
    # Years count from the origin, so that sums of squares stay small.
    at = F.when(F.col(PERIOD) > F.col("origin_year") - TREND_YEARS, (F.col(PERIOD) - F.col("origin_year")).cast("double"))
    size = F.ln("total_population")
    lines = up_to.groupBy(ENTITY, "origin_year").agg(
        F.count("*").alias("figures"), F.regr_count(size, at).alias("n"), F.regr_slope(size, at).alias("slope"),
        F.regr_intercept(size, at).alias("level"), F.regr_avgx(size, at).alias("middle"), F.regr_sxx(size, at).alias("sxx"),
        F.greatest(F.regr_syy(size, at) - F.regr_slope(size, at) * F.regr_sxy(size, at), F.lit(0.0)).alias("error"),
        F.max_by("total_population", PERIOD).alias("latest"),
    ).where(F.col("figures") >= LEAST_FIGURES)
    years = lines.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(YEARS_AHEAD))))
    known = F.col("n") > 3  # else the latest figure goes on
    spread = F.sqrt(F.col("error") / (F.col("n") - 2) * (1 + 1 / F.col("n") + F.pow(F.col("ahead") - F.col("middle"), 2) / F.col("sxx")))
    middle = F.when(known, F.col("level") + F.col("slope") * F.col("ahead")).otherwise(F.ln("latest"))
    width = F.when(known, spread * _range(F.col("n") - 2)).otherwise(F.lit(0.1) * F.sqrt("ahead"))
    found = years.withColumns({"middle_log": middle, "width": width})
    return found.select(
        ENTITY, "origin_year", (F.col("origin_year") + F.col("ahead")).alias(PERIOD),
        *(F.round(F.exp(F.col("middle_log") + sign * F.col("width"))).alias(name) for name, sign in (("population", 0), ("lower", -1), ("upper", 1))),
    )


def forecast_errors(forecasts: DataFrame, figures: DataFrame) -> DataFrame:
    """For each number of years ahead: how far the forecasts were off, and how often the figure lay in the range.

    Only forecasts whose year has a figure count. `median_error` is a share of
    the figure; `median_error_unchanged` is that of repeating the last figure.
    """
    before = figures.select(ENTITY, F.col(PERIOD).alias("at"), F.col("total_population").alias("latest"))
    origins = forecasts.select(ENTITY, "origin_year").distinct().join(before, ENTITY).where("at <= origin_year")
    latest = origins.groupBy(ENTITY, "origin_year").agg(F.max_by("latest", "at").alias("latest"))
    compared = forecasts.join(figures.select(ENTITY, PERIOD, "total_population"), [ENTITY, PERIOD]).join(latest, [ENTITY, "origin_year"])

    def error(value: str) -> Column:
        return F.percentile_approx(F.abs(F.col(value) - F.col("total_population")) / F.col("total_population"), 0.5)

    return compared.groupBy((F.col(PERIOD) - F.col("origin_year")).alias("years_ahead")).agg(
        F.count("*").alias("figures"), error("population").alias("median_error"), error("latest").alias("median_error_unchanged"),
        F.avg(F.col("total_population").between(F.col("lower"), F.col("upper")).cast("double")).alias("share_in_range"),
    )
