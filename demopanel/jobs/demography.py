"""Jobs around the analysis-ready panel: building and storing it, and reports by country that read it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.plans import panel, quality
from demopanel.sources.stored import store, store_and_read
from demopanel.sources.tables import ENTITY, PERIOD, load_panels

REPORT_YEARS = 50


def build_demography_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed panel as table `demography_panel`, and texts that are not numbers as `non_numeric_values`."""
    raw = load_panels(spark, source_dir)
    texts = {name: df for name, df in raw.by_table_name().items() if name in quality.TEXT_MEASURES}
    store(quality.non_numeric_values(texts), "non_numeric_values")
    return store_and_read(panel.demography_panel(raw), "demography_panel")


def _latest_year(raw) -> Column:
    years = reduce(DataFrame.unionByName, [df.where(F.col(ENTITY).isNotNull()).select(PERIOD) for df in raw])
    return years.select(F.max(PERIOD)).scalar()


def country_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths, death rate, life expectancy, changes and elasticity of each country over the last 50 years."""
    raw = load_panels(spark, source_dir)
    return panel.country_report(panel.demography_panel(raw), _latest_year(raw), REPORT_YEARS)


def growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of births, deaths and migration in the variation of each country's growth rates."""
    return panel.growth_drivers(panel.demography_panel(load_panels(spark, source_dir)))
