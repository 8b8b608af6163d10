"""The three raw demographic panels: names, declared schemas and loading.

Each panel has one row per reporting area and calendar year, as published.
Rows are stored in publication order, may repeat, and may be revised by a
later publication, so (area_id, year) is the intended key but is not unique
in the raw files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POPULATION = "population_demography"
DEATHS = "deaths_demography"
VITALS = "life_fertility_migration"

ENTITY = "area_id"
PERIOD = "year"
PUBLISHED = "reported_at"
KEY = (ENTITY, PERIOD)

POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total_population", T.DoubleType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

DEATHS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total_deaths", T.DoubleType()),
        T.StructField("infant_deaths", T.StringType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

VITALS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("birth_rate", T.StringType()),
        T.StructField("net_migration", T.DoubleType()),
        T.StructField("life_expectancy", T.DoubleType()),
        T.StructField("fertility_rate", T.DoubleType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {POPULATION: POPULATION_SCHEMA, DEATHS: DEATHS_SCHEMA, VITALS: VITALS_SCHEMA}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


class Panels(NamedTuple):
    """The three panels side by side, raw or reduced to current rows."""

    population: DataFrame
    deaths: DataFrame
    vitals: DataFrame

    def by_table_name(self) -> dict[str, DataFrame]:
        return {POPULATION: self.population, DEATHS: self.deaths, VITALS: self.vitals}


def table_path(source_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    stored = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(
                f"column {field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def load_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema.

    The stored schema (taken from the file footers, no data is read) is
    checked first, so a missing column or a changed type fails loudly instead
    of turning into a column of NULLs.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def load_named(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the three panels from a folder of Parquet tables."""
    return load_table(spark, table_path(source_dir, name), SCHEMAS[name])


def load_panels(spark: SparkSession, source_dir: str) -> Panels:
    """Read all three raw panels from a folder of Parquet tables."""
    return Panels(
        population=load_named(spark, source_dir, POPULATION),
        deaths=load_named(spark, source_dir, DEATHS),
        vitals=load_named(spark, source_dir, VITALS),
    )
