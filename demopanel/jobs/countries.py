"""Jobs that compare countries, or clean their names, and one on what moves life expectancy everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.plans import countries, history, levels, regression, resampling
from demopanel.plans.panel import demography_panel
from demopanel.plans.rates import PER_THOUSAND
from demopanel.sources.sinks import materialize
from demopanel.sources.stored import store_and_read
from demopanel.sources.tables import DEATHS, ENTITY, load_panels


def country_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which spellings of country names mean the same country, and the common one of each."""
    return countries.country_spellings(list(load_panels(spark, source_dir)))


def unify_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all three tables with one spelling per country, as `unified_<table>`; return the deaths table."""
    raw = load_panels(spark, source_dir)
    spellings = materialize(countries.country_spellings(list(raw)), "country_spellings")
    stored = {
        name: store_and_read(countries.unify_names(table, spellings), f"unified_{name}")
        for name, table in raw.by_table_name().items()
    }
    return stored[DEATHS]


def death_rate_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Under-one death rates by area, country and worldwide, per decade and over all years (question 1)."""
    return levels.death_rate_by_level(demography_panel(load_panels(spark, source_dir)))


def excess_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per country and year above or below what the five years before suggest."""
    return levels.excess_deaths(demography_panel(load_panels(spark, source_dir)))


def deaths_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed each country's deaths over the last 50 years: population size or mortality (questions 9 and 10)."""
    return levels.deaths_change_drivers(materialize(demography_panel(load_panels(spark, source_dir)), "demography_panel"))


def life_expectancy_resampled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean life expectancy per country with an interval that counts areas, not years, as independent (question 7)."""
    panel = demography_panel(load_panels(spark, source_dir)).select("country_name", ENTITY, "life_expectancy")
    return resampling.resampled_mean(materialize(panel, "life_expectancies"), "life_expectancy")


def nowcast_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's deaths by year, with what late figures are still expected to add."""
    raw = load_panels(spark, source_dir)
    names = materialize(demography_panel(raw).select(ENTITY, "country_name").distinct(), "area_countries")
    return history.nowcast_deaths(raw.deaths, names)


def life_expectancy_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """How life expectancy moves with birth rate, under-one death rate and migration within areas."""
    panel = demography_panel(load_panels(spark, source_dir)).where("total_population > 0")
    rate = F.col("infant_deaths") / F.col("total_population") * PER_THOUSAND
    return regression.panel_regression(panel.withColumn("death_rate", rate), "life_expectancy", ["birth_rate", "death_rate", "net_migration"])
