"""Figures as they were known at earlier times, from the publication times of all stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demopanel.functions.numeric import plus_zero, safe_ratio, to_double
from demopanel.operators.current import latest_first_order
from demopanel.plans.rates import PER_THOUSAND
from demopanel.sources.tables import ENTITY, KEY, PERIOD, PUBLISHED


def _publications(table: DataFrame, name: str, figures: Column) -> DataFrame:
    """One row per area, year and publication time, with the figures of the smallest row as column `name`."""
    moment = (*KEY, PUBLISHED)
    smallest_first = Window.partitionBy(*moment).orderBy(*latest_first_order(table.columns, moment))
    rows = table.where(F.col(ENTITY).isNotNull() & F.col(PERIOD).isNotNull() & F.col(PUBLISHED).isNotNull()).repartition(ENTITY)
    return rows.withColumn("_pick", F.row_number().over(smallest_first)).where("_pick = 1").select(*moment, figures.alias(name))


def figures_as_known(population: DataFrame, deaths: DataFrame) -> DataFrame:
    """Population, deaths and under-one death rate of each area-year, for each period in which they were known so.

    Takes all stored rows. A period starts when both tables have published a
    figure for the area-year, or when a publication changes one; it ends where
    the next one starts. Each publication is placed on the area-year's time
    line once, and the last known figures of either table are carried along it,
    so no publication is compared with another.
    """
    people = _publications(population, "people", F.struct("total_population"))
    dead = _publications(deaths, "dead", F.struct("total_deaths", to_double("infant_deaths").alias("infant_deaths")))
    line = Window.partitionBy(*KEY).orderBy(PUBLISHED)
    moments = people.join(dead, [*KEY, PUBLISHED], "full")
    known = moments.select(
        *KEY, F.col(PUBLISHED).alias("known_from"),
        *(F.last(c, ignorenulls=True).over(line).alias(c) for c in ("people", "dead")),
    ).where("people is not null and dead is not null")
    line = Window.partitionBy(*KEY).orderBy("known_from")
    figures = F.struct("people", "dead")
    before = F.lag(figures).over(line)
    changed = known.withColumn("_before", before).where(~F.col("_before").eqNullSafe(figures))
    return changed.select(
        *KEY, "known_from", F.lead("known_from").over(line).alias("known_until"), "people.*", "dead.*",
    ).withColumn("death_rate", plus_zero(safe_ratio("infant_deaths", "total_population") * PER_THOUSAND))


def nowcast_deaths(deaths: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country's deaths by year as reported, and as expected once all late figures are in.

    `deaths` holds all stored rows, `countries` the country_name of each area. From
    how much a year's deaths grew from each delay after it to the next, over all
    earlier years, follows how much the latest years have yet to grow.
    """
    latest = deaths.select(F.year(F.max(PUBLISHED))).scalar()
    published = _publications(deaths, "total", F.coalesce("total_deaths", F.lit(0.0)))
    line = Window.partitionBy(*KEY).orderBy(PUBLISHED)
    # What each publication adds to what was known before it; the sum of these is what is known.
    added = published.withColumn("added", F.col("total") - F.coalesce(F.lag("total").over(line), F.lit(0.0)))
    delay = F.greatest(F.year(PUBLISHED) - F.col(PERIOD), F.lit(0)).alias("delay")
    steps = added.join(countries, ENTITY).groupBy("country_name", PERIOD, delay).agg(F.sum("added").alias("added"))

    delays = steps.select("country_name", PERIOD).distinct().withColumn("latest", latest).where(F.col(PERIOD) <= F.col("latest"))
    delays = delays.select("country_name", PERIOD, "latest", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col(PERIOD))).alias("delay"))
    so_far = Window.partitionBy("country_name", PERIOD).orderBy("delay")
    known = delays.join(steps, ["country_name", PERIOD, "delay"], "left").withColumn("known", F.sum(F.coalesce("added", F.lit(0.0))).over(so_far))
    known = known.withColumn("next", F.lead("known").over(so_far))

    grown = known.where("next is not null").groupBy("country_name", "delay").agg(
        F.coalesce(safe_ratio(F.sum("next"), F.sum("known")), F.lit(1.0)).alias("factor"))
    longer = Window.partitionBy("country_name").orderBy(F.desc("delay"))
    growth = grown.select("country_name", "delay", F.product("factor").over(longer).alias("growth"))
    reported = known.where(F.col("delay") == F.col("latest") - F.col(PERIOD))
    return reported.join(growth, ["country_name", "delay"], "left").select(
        "country_name", PERIOD, F.col("known").alias("reported_deaths"),
        (F.col("known") * F.coalesce("growth", F.lit(1.0))).alias("expected_deaths"))
