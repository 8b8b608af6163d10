"""The three panels with their derived columns attached, as the analysis stores them.

Each function keeps every input row and column and appends columns, so the
result can replace the source table as a new version. Inputs are current
rows, except where a function says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demopanel.operators.current import latest_first_order
from demopanel.operators.series import elasticity_expr, pct_change_expr
from demopanel.operators.stats import interval_label, mean_interval
from demopanel.plans.changes import population_pct_change, with_deaths_change
from demopanel.plans.rates import growth_rate_expr, stored_death_rate_expr, with_growth_label
from demopanel.plans.summaries import correlation_all_pairs
from demopanel.sources.tables import ENTITY, KEY, PERIOD

DERIVED_DEATHS_COLUMNS = (
    "death_rate",
    "growth_rate",
    "growth_label",
    "pearson_r",
    "deaths_pct_change",
    "elasticity",
)


def with_pearson(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Every deaths row plus its area's all-pairs coefficient; NULL for areas without population rows."""
    r = correlation_all_pairs(population, deaths)
    return deaths.join(r, ENTITY, "left").select(*deaths.columns, "pearson_r")


def _area_years(deaths: DataFrame, population: DataFrame, vitals: DataFrame, areas: DataFrame | None) -> DataFrame:
    """The current rows of all three tables side by side: one row per area and year.

    The tables are stacked before they are shuffled, so one shuffle by area
    and one sort serve the picking of current rows, their pairing and all
    comparisons between an area's years. _in_<table> tells which tables have a row.
    """
    tables = {
        "deaths": deaths,
        "population": population,
        # Rows that differ only in these columns, last in the order of ties, give the same figures.
        "vitals": vitals.drop("life_expectancy", "fertility_rate"),
    }
    tagged = [df.withColumn("_table", F.lit(name)) for name, df in tables.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    keys = [*KEY, "_table"]
    # Each table's ties follow its own column order; the columns it lacks are NULL in all of its rows.
    ties = [c for c in population.columns if c not in deaths.columns]
    columns = [*deaths.columns, *ties, "birth_rate", "net_migration"]
    newest_first = Window.partitionBy(*keys).orderBy(*latest_first_order(columns, keys))
    rows = rows.where(F.col(ENTITY).isNotNull() & F.col(PERIOD).isNotNull()).repartition(ENTITY)
    if areas is not None:
        # Joined where the rows are dealt by area already. A semi join would be moved below and shuffle them once more.
        # Each task looks its rows up among the ids; a merge join would first hold and sort all rows, as the windows do again.
        rows = rows.join(areas.hint("shuffle_hash"), ENTITY)
    current = rows.withColumn("_pick", F.row_number().over(newest_first)).where("_pick = 1")
    own = [F.max(F.when(F.col("_table") == "deaths", F.col(c))).alias(c) for c in deaths.columns if c not in KEY]
    others = [F.max(c).alias(c) for c in ("total_population", "birth_rate", "net_migration")]
    present = [F.max(F.col("_table") == name).alias(f"_in_{name}") for name in tables]
    return current.groupBy(*KEY).agg(*own, *others, *present)


def _varies(value: str, table: str) -> Column:
    """Whether an area's figures in a table vary, NULL counting as 0; NULL for an area without rows there."""
    figure = F.when(F.col(f"_in_{table}"), F.coalesce(value, F.lit(0.0)))
    area = Window.partitionBy(ENTITY)
    return F.min(figure).over(area) < F.max(figure).over(area)


def enrich_deaths(
    deaths: DataFrame, population: DataFrame, vitals: DataFrame, areas: DataFrame | None = None
) -> DataFrame:
    """Current deaths rows plus death_rate, growth_rate, growth_label, pearson_r,
    deaths_pct_change and elasticity, in that order, in one lazy plan.

    Takes stored rows, superseded ones included, or current rows; of the latter,
    population and vitals need only their keys and figures. `areas` (distinct
    area_ids) limits the result to these areas.
    """
    earlier = Window.partitionBy(ENTITY).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    # The last year with a population row counts, even where its figure is NULL.
    before = F.last(F.when(F.col("_in_population"), F.struct("total_population")), ignorenulls=True).over(earlier)
    df = (
        _area_years(deaths, population, vitals, areas)
        .withColumn("_before", before)
        .withColumn("_population_change", pct_change_expr("total_population", "_before.total_population"))
        # Over all cross-year pairs the coefficient is 0, or NULL where a side is constant (see cross_pair_pearson).
        .withColumn("pearson_r", F.when(_varies("total_population", "population") & _varies("total_deaths", "deaths"), 0.0))
        .where("_in_deaths")
        .withColumn("death_rate", stored_death_rate_expr())
        .withColumn("growth_rate", F.when(F.col("_in_vitals"), growth_rate_expr()))
    )
    df = with_deaths_change(with_growth_label(df))
    change = elasticity_expr("_population_change", "deaths_pct_change")
    df = df.withColumn("elasticity", F.when(F.col("_in_population"), change))
    return df.select(*deaths.columns, *DERIVED_DEATHS_COLUMNS)


def enrich_population(population: DataFrame) -> DataFrame:
    """Current population rows plus population_pct_change."""
    change = population_pct_change(population).select(*KEY, "population_pct_change")
    return population.join(change, list(KEY), "left").select(*population.columns, "population_pct_change")


def enrich_vitals(vitals: DataFrame) -> DataFrame:
    """Current vitals rows plus the area's life_expectancy_ci label on every row."""
    labels = interval_label(mean_interval(vitals, ENTITY, "life_expectancy", z=1.96), ENTITY)
    return vitals.join(labels, ENTITY, "left").select(*vitals.columns, "life_expectancy_ci")
