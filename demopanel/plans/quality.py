"""Data-quality reports over the raw panels: text measures, repeated keys, gaps.

These read stored rows as they are (before current-row reduction), since
their purpose is to show what the sources actually published.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.functions.numeric import to_double
from demopanel.sources.tables import DEATHS, ENTITY, KEY, PERIOD, PUBLISHED, VITALS

# The text-typed measure of each panel that holds numbers as text.
TEXT_MEASURES = {DEATHS: "infant_deaths", VITALS: "birth_rate"}


def numeric_text_values(tables: Mapping[str, DataFrame], measures: Mapping[str, str] = TEXT_MEASURES) -> DataFrame:
    """One row per stored row and text measure with its parsed value (NULL when not a number).

    Columns: table_name, area_id, year, reported_at, column_name, raw_value, value.
    """
    parts = [
        tables[name].select(
            F.lit(name).alias("table_name"),
            ENTITY,
            PERIOD,
            PUBLISHED,
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_value"),
            to_double(column).alias("value"),
        )
        for name, column in measures.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def non_numeric_values(tables: Mapping[str, DataFrame], measures: Mapping[str, str] = TEXT_MEASURES) -> DataFrame:
    """Stored text measures that are present but not finite numbers, for review."""
    vals = numeric_text_values(tables, measures)
    return vals.where(F.col("raw_value").isNotNull() & F.col("value").isNull()).drop("value")


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, area_id, year, row_count, distinct_rows for keys stored more than once.

    Identical rows collapse in a first grouping on the whole row (NULLs
    group together); the second grouping counts copies and variants per key.
    Repartitioning on area_id first lets both groupings share one shuffle.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.repartition(ENTITY).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy(*KEY).agg(
            F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.where(F.col("row_count") > 1).select(
                F.lit(name).alias("table_name"), *KEY, "row_count", "distinct_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_panel_keys(population: DataFrame, deaths: DataFrame, vitals: DataFrame) -> DataFrame:
    """Keys present in one or two of the three tables, with where each is present."""
    flags = ("in_population", "in_deaths", "in_vitals")

    def marks(df: DataFrame, which: str) -> DataFrame:
        return df.select(*KEY, *[F.lit(f == which).alias(f) for f in flags])

    union = marks(population, "in_population").unionByName(marks(deaths, "in_deaths")).unionByName(
        marks(vitals, "in_vitals")
    )
    # Dealt anew: the three parts may each be partitioned by area, but not alike once small partitions are merged.
    present = union.repartition(*KEY).groupBy(*KEY).agg(*[F.bool_or(f).alias(f) for f in flags])
    return present.where(~(F.col("in_population") & F.col("in_deaths") & F.col("in_vitals")))


def year_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, area_id, first_year, last_year, years_present, missing_years.

    The years of an area are gathered as the bits of whole numbers, 64 years in
    each, so memory and shuffles follow the number of areas, not of area-years.
    """
    stored = reduce(
        DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), ENTITY, PERIOD) for name, df in tables.items()]
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(PERIOD, F.lit(64)))
    spans = stored.groupBy("table_name", ENTITY, F.shiftright(PERIOD, 6).alias("_span")).agg(
        F.min(PERIOD).alias("first_year"), F.max(PERIOD).alias("last_year"), F.bit_or(bit).alias("_years")
    )
    # NULL counts as one more year.
    present = F.sum(F.coalesce(F.bit_count("_years"), F.lit(1))).cast("int")
    return spans.groupBy("table_name", ENTITY).agg(
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"), present.alias("years_present")
    ).withColumn("missing_years", F.col("last_year") - F.col("first_year") + 1 - F.col("years_present"))
