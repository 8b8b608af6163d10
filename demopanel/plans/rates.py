"""Per area-year rates: the under-one death rate and the growth rate.

Inputs are panels already reduced to current rows (one per area and year).
The death rate is under-one deaths per 1,000 people. It exists in two forms:

* the *previewed* rate (`death_rate`) pairs keys present in both tables and
  gives 0 when either figure is not a number;
* the *stored* rate (`with_death_rate`) is attached to every deaths row: 0
  when the under-one figure is not a number, NULL when no usable population
  exists for its key. The growth rate and the cumulative death rate read
  this stored form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demopanel.functions.numeric import plus_zero, safe_ratio, to_double
from demopanel.operators.joins import join_panels
from demopanel.sources.tables import KEY

PER_THOUSAND = 1000.0


def death_rate(population: DataFrame, deaths: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Under-one deaths per 1,000 people for keys present in both tables.

    Output: area_id, year, infant_deaths (text as stored), total_population,
    death_rate. 0 when either figure is missing or not a number; NULL when
    the population is 0. `carry` names further deaths columns to return first.
    """
    pairs = join_panels(
        deaths.select(*KEY, *carry, "infant_deaths"), population.select(*KEY, "total_population")
    )
    infant, pop = to_double("infant_deaths"), F.col("total_population")
    rate = F.when(
        infant.isNotNull() & pop.isNotNull(),
        plus_zero(safe_ratio(infant, pop) * F.lit(PER_THOUSAND)),
    ).otherwise(F.lit(0.0))
    return pairs.select(*carry, *KEY, "infant_deaths", "total_population", rate.alias("death_rate"))


def stored_death_rate_expr(infant_text: str = "infant_deaths", population: str = "total_population"):
    """0 when the under-one figure is not a number, else the rate; NULL without a usable population."""
    infant = to_double(infant_text)
    return F.when(infant.isNull(), F.lit(0.0)).otherwise(
        plus_zero(safe_ratio(infant, F.col(population)) * F.lit(PER_THOUSAND))
    )


def with_death_rate(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Every current deaths row, unchanged, plus its stored death_rate."""
    pop = population.select(*KEY, F.col("total_population").alias("_population"))
    joined = deaths.join(pop, list(KEY), "left")
    return joined.select(
        *deaths.columns, stored_death_rate_expr(population="_population").alias("death_rate")
    )


def growth_rate_expr(birth_text: str = "birth_rate", rate: str = "death_rate", migration: str = "net_migration"):
    """birth rate - death rate + net migration when all three are numbers, else 0."""
    birth = to_double(birth_text)
    parts_known = birth.isNotNull() & F.col(rate).isNotNull() & F.col(migration).isNotNull()
    return F.when(parts_known, plus_zero(birth - F.col(rate) + F.col(migration))).otherwise(F.lit(0.0))


def growth_rate(vitals: DataFrame, deaths_with_rate: DataFrame) -> DataFrame:
    """Growth rate for keys present in both vitals and deaths.

    Output: area_id, year, birth_rate (text as stored), death_rate (the
    stored rate), net_migration, growth_rate. Birth rate and net migration
    are both per 1,000 people, the unit of the death rate.
    """
    pairs = join_panels(
        vitals.select(*KEY, "birth_rate", "net_migration"),
        deaths_with_rate.select(*KEY, "death_rate"),
    )
    return pairs.select(
        *KEY, "birth_rate", "death_rate", "net_migration", growth_rate_expr().alias("growth_rate")
    )


def with_growth_rate(deaths_with_rate: DataFrame, vitals: DataFrame) -> DataFrame:
    """Every deaths row plus growth_rate; NULL for keys without a vitals row."""
    v = vitals.select(*KEY, "birth_rate", "net_migration", F.lit(True).alias("_has_vitals"))
    joined = deaths_with_rate.join(v, list(KEY), "left")
    return joined.select(
        *deaths_with_rate.columns,
        F.when(F.col("_has_vitals"), growth_rate_expr()).alias("growth_rate"),
    )


def growth_label_expr(rate: str = "growth_rate"):
    """'DECLINE' for a negative growth rate, 'GROWTH' otherwise (0 and NULL included)."""
    return F.when(F.col(rate) < 0, F.lit("DECLINE")).otherwise(F.lit("GROWTH"))


def with_growth_label(df: DataFrame, rate: str = "growth_rate") -> DataFrame:
    """Append growth_label to rows that carry a growth rate."""
    return df.withColumn("growth_label", growth_label_expr(rate))
