"""Year-over-year percentage changes and the elasticity between two series.

Each change is computed within its own table, over current rows ordered by
year, before any pairing; the window partitions by area, which the
current-row step has already hash-partitioned on, so no further shuffle is
needed for the lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.operators.joins import join_panels
from demopanel.operators.series import elasticity_expr, with_pct_change
from demopanel.sources.tables import KEY


def population_pct_change(population: DataFrame) -> DataFrame:
    """area_id, year, total_population, previous_value, population_pct_change."""
    df = population.select(*KEY, "total_population")
    return with_pct_change(df, "total_population", "population_pct_change", "previous_value")


def deaths_pct_change(deaths: DataFrame) -> DataFrame:
    """area_id, year, total_deaths, previous_value, deaths_pct_change."""
    df = deaths.select(*KEY, "total_deaths")
    return with_pct_change(df, "total_deaths", "deaths_pct_change", "previous_value")


def elasticity(population: DataFrame, deaths: DataFrame, response: str = "population") -> DataFrame:
    """Per key in both tables: the two changes and their ratio, 0 where undefined.

    response='population' divides the population change by the deaths change;
    response='deaths' divides the deaths change by the population change.
    """
    pop = population_pct_change(population).select(*KEY, "population_pct_change")
    dea = deaths_pct_change(deaths).select(*KEY, "deaths_pct_change")
    pairs = join_panels(pop, dea)
    if response == "population":
        e = elasticity_expr("population_pct_change", "deaths_pct_change")
    elif response == "deaths":
        e = elasticity_expr("deaths_pct_change", "population_pct_change")
    else:
        raise ValueError("response must be 'population' or 'deaths'")
    return pairs.select(*KEY, "population_pct_change", "deaths_pct_change", e.alias("elasticity"))


def with_deaths_change(deaths: DataFrame) -> DataFrame:
    """Every current deaths row plus deaths_pct_change."""
    return with_pct_change(deaths, "total_deaths", "deaths_pct_change")


def with_elasticity(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Every current deaths row plus elasticity; NULL for keys without a population row.

    Reads deaths_pct_change from `deaths` when present, else computes it.
    """
    base = deaths if "deaths_pct_change" in deaths.columns else with_deaths_change(deaths)
    pop = population_pct_change(population).select(
        *KEY, "population_pct_change", F.lit(True).alias("_has_population")
    )
    joined = base.join(pop, list(KEY), "left")
    e = F.when(
        F.col("_has_population"), elasticity_expr("population_pct_change", "deaths_pct_change")
    )
    return joined.select(*base.columns, e.alias("elasticity"))
