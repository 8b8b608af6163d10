"""Figures summed over areas, countries and the world, and what they say about deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demopanel.functions.numeric import plus_zero, safe_ratio
from demopanel.operators.series import pct_change_expr
from demopanel.plans.rates import PER_THOUSAND
from demopanel.sources.tables import ENTITY, PERIOD


def death_rate_by_level(panel: DataFrame) -> DataFrame:
    """Under-one death rate per area, per country and for the world, by decade and over all years.

    Rates come from summed counts, never from averaged rates. Areas are summed
    by decade first; all other levels are made from these few rows.
    """
    counts = ("area_years", "infant_deaths", "total_population")
    figures = panel.where("infant_deaths is not null and total_population is not null")
    by_area = figures.groupBy(ENTITY, "country_name", (F.floor(F.col(PERIOD) / 10) * 10).cast("int").alias("decade")).agg(
        F.count("*").alias("area_years"), F.sum("infant_deaths").alias("infant_deaths"), F.sum("total_population").alias("total_population"))
    country, area, decade = F.col("country_name"), F.col(ENTITY), F.col("decade")
    levels = [[country, area, decade], [country, area], [country, decade], [country], [decade], []]
    level = F.when(F.grouping(ENTITY) == 0, "area").when(F.grouping("country_name") == 0, "country").otherwise("world")
    summed = by_area.groupingSets(levels, country, area, decade).agg(level.alias("level"), *(F.sum(c).alias(c) for c in counts))
    rate = plus_zero(safe_ratio("infant_deaths", "total_population") * PER_THOUSAND)
    return summed.where("area_years > 0").select("level", "country_name", ENTITY, "decade", *counts, rate.alias("death_rate"))


def excess_deaths(panel: DataFrame, years: int = 5) -> DataFrame:
    """Deaths of each country and year against the mean death rate of the `years` calendar years before."""
    figures = panel.where("total_deaths is not null and total_population > 0")
    countries = figures.groupBy("country_name", PERIOD).agg(
        F.sum("total_population").alias("total_population"), F.sum("total_deaths").alias("total_deaths"))
    before = Window.partitionBy("country_name").orderBy(PERIOD).rangeBetween(-years, -1)
    rate = F.col("total_deaths") / F.col("total_population")
    compared = countries.withColumn("rate", rate).select(
        "*", F.avg("rate").over(before).alias("usual_rate"), F.count("rate").over(before).alias("years")).where(F.col("years") == years)
    expected = compared.withColumn("expected_deaths", F.col("total_population") * F.col("usual_rate"))
    return expected.select(
        "country_name", PERIOD, "total_population", "total_deaths", "expected_deaths",
        (F.col("total_deaths") - F.col("expected_deaths")).alias("excess_deaths"),
        pct_change_expr("total_deaths", "expected_deaths").alias("excess_pct"),
    )


def deaths_change_drivers(panel: DataFrame, years: int = 50) -> DataFrame:
    """How much of each country's change in deaths comes from population size and how much from mortality.

    Compares the panel's latest year with the one `years` - 1 earlier, over the
    areas that have figures in both. Each factor's change is valued at the mean
    of the other one, so the two effects add up to the whole change.
    """
    last = panel.select(F.max(PERIOD)).scalar()
    age = last - F.col(PERIOD)
    figures = panel.where((age.isin(0, years - 1)) & F.col("total_deaths").isNotNull() & (F.col("total_population") > 0))

    def at(end: bool, value: str):
        return F.max(F.when(F.col(PERIOD) == F.col("last") if end else F.col(PERIOD) < F.col("last"), F.col(value)))

    ends = figures.withColumn("last", last).groupBy(ENTITY, "country_name").agg(
        at(False, "total_population").alias("p0"), at(True, "total_population").alias("p1"),
        at(False, "total_deaths").alias("d0"), at(True, "total_deaths").alias("d1"),
    ).dropna().withColumns({"r0": F.expr("d0 / p0"), "r1": F.expr("d1 / p1")})
    return ends.groupBy("country_name").agg(
        F.count("*").alias("area_count"), F.sum("d0").alias("deaths_before"), F.sum("d1").alias("deaths_after"),
        F.sum(F.expr("(p1 - p0) * (r0 + r1) / 2")).alias("population_effect"),
        F.sum(F.expr("(r1 - r0) * (p0 + p1) / 2")).alias("mortality_effect"),
    )
