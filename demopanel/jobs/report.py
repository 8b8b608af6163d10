"""The report's ten questions answered in one run, as one long table.

Each question contributes its highest and lowest rows (areas or
area-years); question 6 contributes both the all-pairs coefficient (how
many areas get 0 and how many are undefined) and the same-year correlation
extremes. Every part reads the same current panels, which are computed once
and written to the shared folder before the parts run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demopanel.operators.current import current_rows
from demopanel.operators.ranking import extremes
from demopanel.plans import changes, rates, summaries
from demopanel.sources.sinks import materialize
from demopanel.sources.tables import ENTITY, KEY, PERIOD, load_panels

# Areas (or area-years) reported per side for each question.
REPORT_K = 5

QUESTIONS = {
    1: "under-one death rate per 1,000 people",
    2: "growth rate: birth rate - death rate + net migration",
    3: "total deaths over all years",
    4: "cumulative birth rate",
    5: "cumulative death rate",
    6: "correlation of population and deaths",
    7: "mean life expectancy at birth (95% interval)",
    8: "population percentage change",
    9: "deaths percentage change",
    10: "elasticity: deaths change / population change",
}


def _row(question: int, measure: str) -> list[Column]:
    return [F.lit(question).alias("question"), F.lit(measure).alias("measure")]


def _part(question: int, df: DataFrame, metric: str, keys: list[str], k: int) -> DataFrame:
    return extremes(df, metric, keys, k).select(
        *_row(question, QUESTIONS[question]), "side", "rank", *keys, F.col(metric).cast("double").alias("value")
    )


def demography_report(spark: SparkSession, source_dir: str, k: int = REPORT_K) -> DataFrame:
    """The report's findings in one table.

    Columns: question, measure, side, rank, area_id, year (NULL for figures
    over all years), value, and for question 7 the bounds ci_lower and
    ci_upper of the 95% interval.
    """
    raw = load_panels(spark, source_dir).by_table_name()
    pop, deaths, vitals = (materialize(current_rows(df), f"current_{name}") for name, df in raw.items())
    stored = rates.with_death_rate(deaths, pop)
    intervals = summaries.life_expectancy_ci(vitals)
    area_year = list(KEY)
    parts = [
        _part(1, rates.death_rate(pop, deaths), "death_rate", area_year, k),
        _part(2, rates.growth_rate(vitals, stored), "growth_rate", area_year, k),
        _part(3, summaries.total_deaths(deaths), "total_deaths", [ENTITY], k),
        _part(4, summaries.cumulative_birth_rate(vitals), "cumulative_birth_rate", [ENTITY], k),
        _part(5, summaries.cumulative_death_rate(stored), "cumulative_death_rate", [ENTITY], k),
        _part(6, summaries.correlation_by_year(pop, deaths), "pearson_r", [ENTITY], k),
        _part(7, intervals, "mean_life_expectancy", [ENTITY], k).join(
            intervals.select(ENTITY, "ci_lower", "ci_upper"), ENTITY
        ),
        _part(8, changes.population_pct_change(pop), "population_pct_change", area_year, k),
        _part(9, changes.deaths_pct_change(deaths), "deaths_pct_change", area_year, k),
        _part(10, changes.elasticity(pop, deaths, "deaths"), "elasticity", area_year, k),
    ]
    all_pairs = summaries.correlation_all_pairs(pop, deaths)
    counts = all_pairs.groupBy(
        F.when(F.col("pearson_r").isNull(), F.lit("all-pairs coefficient undefined"))
        .otherwise(F.lit("all-pairs coefficient 0"))
        .alias("side")
    ).agg(F.count(F.lit(1)).cast("double").alias("value"))
    parts.append(counts.select(*_row(6, "areas by all-pairs coefficient"), "side", "value"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.select("question", "measure", "side", "rank", ENTITY, PERIOD, "value", "ci_lower", "ci_upper")
