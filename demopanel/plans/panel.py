"""The analysis-ready panel: one typed row per area and year from all three tables, and what it shows by country."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demopanel.functions.numeric import plus_zero, round_half_away, safe_ratio, to_double
from demopanel.operators.current import latest_first_order
from demopanel.operators.series import elasticity_expr, pct_change_expr
from demopanel.operators.stats import mean_interval_aggregates, with_interval_bounds
from demopanel.plans.rates import PER_THOUSAND
from demopanel.sources.tables import ENTITY, KEY, PERIOD, Panels

MEASURES = (
    "total_population", "total_deaths", "infant_deaths", "birth_rate", "net_migration", "life_expectancy", "fertility_rate",
)


def demography_panel(raw: Panels) -> DataFrame:
    """One row per area and year that any table has, with numbers for texts and one country spelling per area.

    The spelling is the one most current rows of the area have, the smallest
    of equally frequent ones. The tables are stacked before they are
    shuffled, so picking the current rows, finding the spelling and merging
    the three rows of a year all happen within one shuffle by area.
    """
    tagged = [df.withColumn("_table", F.lit(name)) for name, df in raw._asdict().items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    keys = [*KEY, "_table"]
    # A column that a table lacks is NULL in all of its rows, so it decides no tie.
    newest_first = Window.partitionBy(*keys).orderBy(*latest_first_order(rows.columns, keys))
    current = (
        rows.where(F.col(ENTITY).isNotNull() & F.col(PERIOD).isNotNull())
        .repartition(ENTITY)
        .withColumn("_pick", F.row_number().over(newest_first))
        .where("_pick = 1")
        .withColumn("country_name", F.mode("country_name", True).over(Window.partitionBy(ENTITY)))
    )
    texts = {"infant_deaths", "birth_rate"}
    # Each column comes from one table, so at most one of a year's rows has a value.
    return current.groupBy(*KEY).agg(
        *[F.max(c).alias(c) for c in ("country_name", "area_name")],
        *[F.max(to_double(c) if c in texts else c).alias(c) for c in MEASURES],
    )


def _change(value: str, first: Column, last: Column) -> Column:
    return pct_change_expr(F.sum(F.when(last, F.col(value))), F.sum(F.when(first, F.col(value))))


def country_report(panel: DataFrame, latest: Column, years: int) -> DataFrame:
    """Deaths, death rate, life expectancy and changes of each country over the `years` up to year `latest`.

    Changes compare the first of these years with the last, over the areas
    that have both a population and a deaths figure in both.
    """
    recent = panel.withColumn("_age", latest - F.col(PERIOD)).where(F.col("_age") < years)
    at_end = F.col("_age").isin(0, years - 1) & F.col("total_population").isNotNull() & F.col("total_deaths").isNotNull()
    comparable = F.count(F.when(at_end, 1)).over(Window.partitionBy(ENTITY)) == 2
    first, last = F.col("_comparable") & (F.col("_age") == years - 1), F.col("_comparable") & (F.col("_age") == 0)
    both = F.col("infant_deaths").isNotNull() & F.col("total_population").isNotNull()
    infants, people = (F.sum(F.when(both, F.col(c))) for c in ("infant_deaths", "total_population"))
    found = recent.withColumn("_comparable", comparable).groupBy("country_name").agg(
        F.sum("total_deaths").alias("total_deaths"),
        plus_zero(safe_ratio(infants, people) * PER_THOUSAND).alias("death_rate"),
        *mean_interval_aggregates("life_expectancy"),
        _change("total_population", first, last).alias("population_pct_change"),
        _change("total_deaths", first, last).alias("deaths_pct_change"),
    )
    return with_interval_bounds(found).select(
        "country_name", "total_deaths", "death_rate", "mean_life_expectancy", "ci_lower", "ci_upper",
        "population_pct_change", "deaths_pct_change",
        elasticity_expr("deaths_pct_change", "population_pct_change").alias("elasticity"),
    )


def growth_drivers(panel: DataFrame) -> DataFrame:
    """How much of the variation in a country's growth rates comes from births, deaths and migration.

    A factor's share is its covariance with the growth rate over the growth
    rate's variance, so the three shares add up to 1.
    """
    deaths = F.col("infant_deaths") / F.col("total_population") * PER_THOUSAND
    parts = (
        panel.where("total_population != 0")
        .select("country_name", F.col("birth_rate").alias("birth"), (-deaths).alias("death"), F.col("net_migration").alias("migration"))
        .dropna()
        .withColumn("growth", F.col("birth") + F.col("death") + F.col("migration"))
    )
    varies = F.min("growth") < F.max("growth")

    def share(factor: str) -> Column:
        return F.when(varies, round_half_away(safe_ratio(F.covar_pop(factor, "growth"), F.var_pop("growth")), 4))

    return parts.groupBy("country_name").agg(
        F.count("*").alias("area_years"), *[share(f).alias(f"{f}_share") for f in ("birth", "death", "migration")]
    )
