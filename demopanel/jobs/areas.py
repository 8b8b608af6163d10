"""Jobs that follow single areas through the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.functions.numeric import to_double
from demopanel.jobs.analyses import complete_population_series, current
from demopanel.plans import declines, forecast, history, similarity, turning_points
from demopanel.sources.sinks import materialize
from demopanel.sources.stored import store, store_and_read
from demopanel.sources.tables import DEATHS, KEY, POPULATION, VITALS, load_named


def figures_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population, deaths and death rate of each area-year as they were known at any time (question 1)."""
    return history.figures_as_known(load_named(spark, source_dir, POPULATION), load_named(spark, source_dir, DEATHS))


def decline_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's longest unbroken decline in population (questions 2 and 8)."""
    return declines.longest_declines(complete_population_series(spark, source_dir))


def birth_rate_turning_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each area's birth-rate trend changed, and how steep it was before and after (question 4)."""
    rates = current(spark, source_dir, VITALS).select(*KEY, to_double("birth_rate").alias("birth_rate"))
    return turning_points.turning_points(rates, "birth_rate")


def similar_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five areas whose population developed most like each area's over the last 50 years (question 2)."""
    return similarity.similar_areas(complete_population_series(spark, source_dir))


def population_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the next ten years' population of each area as `population_forecasts`, and return it.

    The same forecasts made ten years earlier are part of it; how well they did
    is stored as `population_forecast_errors`.
    """
    figures = current(spark, source_dir, POPULATION).select(*KEY, "total_population").where(F.col("total_population") > 0)
    figures = materialize(figures, "population_figures")
    forecasts = store_and_read(forecast.forecast_population(figures), "population_forecasts")
    store(forecast.forecast_errors(forecasts, figures), "population_forecast_errors")
    return forecasts
