"""Data-quality jobs over the raw panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demopanel.plans import quality
from demopanel.sources.sinks import new_location, save_and_reload
from demopanel.sources.tables import DEATHS, POPULATION, VITALS, load_named, load_panels


def _text_tables(spark, source_dir):
    return {DEATHS: load_named(spark, source_dir, DEATHS), VITALS: load_named(spark, source_dir, VITALS)}


def _all_tables(spark, source_dir):
    p = load_panels(spark, source_dir)
    return {POPULATION: p.population, DEATHS: p.deaths, VITALS: p.vitals}


def parse_numeric_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored text measure with its numeric value, NULL when not a finite number."""
    return quality.numeric_text_values(_text_tables(spark, source_dir))


def non_numeric_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine table of text measures that are present but not numbers, written and read back."""
    df = quality.non_numeric_values(_text_tables(spark, source_dir))
    return save_and_reload(df, new_location(spark, "non_numeric_values"))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-years stored more than once per raw table, with copies and variants."""
    return quality.duplicate_keys(_all_tables(spark, source_dir))


def unmatched_panel_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-years present in some but not all of the three raw tables."""
    p = load_panels(spark, source_dir)
    return quality.unmatched_panel_keys(p.population, p.deaths, p.vitals)


def year_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last year and missing years per table and area."""
    return quality.year_gaps(_all_tables(spark, source_dir))
