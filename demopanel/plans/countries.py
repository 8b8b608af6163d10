"""Country names as typed by the sources: which spellings mean the same country, and replacing the rare ones."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from demopanel.operators.columns import update_from


def plain_name(name: str) -> str:
    """The name in one case, one Unicode form and with single spaces; accents stay."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return " ".join(folded.split())


def country_spellings(tables: list[DataFrame]) -> DataFrame:
    """Each spelling of a country_name with its number of rows and the most frequent spelling of the same country.

    Of equally frequent spellings the smallest counts. Rows are counted per
    spelling first, so only the few distinct spellings reach Python.
    """

    @F.pandas_udf(StringType())
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    names = reduce(DataFrame.unionByName, [df.select("country_name") for df in tables]).where("country_name is not null")
    counted = names.groupBy(F.col("country_name").alias("spelling")).agg(F.count("*").alias("row_count"))
    common_first = Window.partitionBy("plain").orderBy(F.desc("row_count"), "spelling")
    return counted.withColumn("plain", plain("spelling")).select(
        "spelling", F.first("spelling").over(common_first).alias("country_name"), "row_count"
    )


def unify_names(table: DataFrame, spellings: DataFrame) -> DataFrame:
    """The table with each rare spelling in country_name replaced by the common one; all rows stay."""
    rare = spellings.where("spelling <> country_name")
    corrections = rare.select(F.col("spelling").alias("country_name"), F.col("country_name").alias("common_name"))
    return update_from(table, corrections, ["country_name"], {"country_name": "common_name"}).select(table.columns)
