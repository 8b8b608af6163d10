"""Table jobs: scans, schema changes, and derived tables written as new versions.

Jobs that store a table store it under a name (demopanel.sources.stored) and
return it as read back from there, so the result a caller sees is the durable
copy, and a later session finds it with `read_stored`. Earlier versions stay
readable. Source tables are never written.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demopanel.operators.columns import add_column as add_typed_column
from demopanel.operators.columns import drop_columns
from demopanel.operators.current import current_rows as reduce_to_current
from demopanel.plans import changes, enrich, rates
from demopanel.sources.sinks import new_location, save_and_reload, staged
from demopanel.sources.stored import read_stored, store, store_and_read
from demopanel.sources.tables import DEATHS, KEY, POPULATION, PUBLISHED, VITALS, load_named


def _published(spark, source_dir, name, before=None):
    rows = load_named(spark, source_dir, name)
    if before is not None:
        rows = rows.where(F.col(PUBLISHED) < F.lit(before.isoformat(sep=" ")).cast("timestamp_ntz"))
    return rows


def _current(spark, source_dir, name):
    return reduce_to_current(_published(spark, source_dir, name))


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw deaths table, every stored row and column, read with its declared schema."""
    return load_named(spark, source_dir, DEATHS)


def add_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw deaths table with an empty DOUBLE death_rate column appended."""
    return add_typed_column(load_named(spark, source_dir, DEATHS), "death_rate", T.DoubleType())


def drop_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw deaths table without infant_deaths; dropping an absent column is a no-op."""
    return drop_columns(load_named(spark, source_dir, DEATHS), "infant_deaths", "population_growth_rate")


def current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deaths table reduced to one current row per area and year, stored as a new table."""
    return store_and_read(_current(spark, source_dir, DEATHS), "current_deaths")


def staged_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population changes staged once as a temporary table, read back, then unstaged."""
    pct = changes.population_pct_change(_current(spark, source_dir, POPULATION))
    with staged(pct, f"staged_population_change_{uuid.uuid4().hex}") as t:
        return t.select(*pct.columns)


def enriched_deaths(spark: SparkSession, source_dir: str, published_before: datetime | None = None) -> DataFrame:
    """The deaths table with its six derived columns (not yet stored), as known now or at an earlier time."""
    return enrich.enrich_deaths(
        *(_published(spark, source_dir, name, published_before) for name in (DEATHS, POPULATION, VITALS))
    )


def enrich_deaths_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the deaths table with all six derived columns and store it as a new version."""
    return store_and_read(enriched_deaths(spark, source_dir), "enriched_deaths")


def persist_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the enriched deaths table to `target` and return it as read back.

    The default target is a new location under the shared folder for each run,
    so that earlier results stay readable; an existing target is refused.
    """
    target = target or new_location(spark, "persisted_enriched_deaths")
    return save_and_reload(enriched_deaths(spark, source_dir), target)


def reopen_stored_versions(
    spark: SparkSession, source_dir: str, published_before: datetime = datetime(2015, 1, 1)
) -> DataFrame:
    """What has changed in the enriched deaths since a past date: new area-years, and revised deaths or death rates.

    Both states are stored as versions of table `enriched_deaths_over_time`,
    the earlier one first, and compared as read back from there.
    """
    name = "enriched_deaths_over_time"
    earlier = store(enriched_deaths(spark, source_dir, published_before), name)
    later = store(enriched_deaths(spark, source_dir), name)
    figures = ("total_deaths", "death_rate")
    old = read_stored(spark, name, earlier).select(
        *KEY, *[F.col(c).alias(f"old_{c}") for c in figures], F.lit(True).alias("_known")
    )
    new = read_stored(spark, name, later).select(*KEY, *[F.col(c).alias(f"new_{c}") for c in figures])
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in figures]
    change = F.when(F.col("_known").isNull(), "new").when(~(same[0] & same[1]), "revised")
    both = new.join(old, list(KEY), "left").withColumn("change", change).where("change is not null")
    return both.select(*KEY, "change", *[f"{age}_{c}" for c in figures for age in ("old", "new")])


def enrich_population_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the population table with its year-over-year change and store it."""
    return store_and_read(enrich.enrich_population(_current(spark, source_dir, POPULATION)), "enriched_population")


def enrich_vitals_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the vitals table with each area's interval label and store it."""
    return store_and_read(enrich.enrich_vitals(_current(spark, source_dir, VITALS)), "enriched_vitals")


def _deaths_and_population(spark, source_dir):
    return _current(spark, source_dir, DEATHS), _current(spark, source_dir, POPULATION)


def store_death_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current deaths rows plus the stored death rate, written as a new version."""
    d, p = _deaths_and_population(spark, source_dir)
    return store_and_read(rates.with_death_rate(d, p), "deaths_with_death_rate")


def store_growth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current deaths rows plus death_rate and growth_rate, written as a new version."""
    d, p = _deaths_and_population(spark, source_dir)
    df = rates.with_growth_rate(rates.with_death_rate(d, p), _current(spark, source_dir, VITALS))
    return store_and_read(df, "deaths_with_growth_rate")


def store_growth_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current deaths rows plus growth_rate and growth_label, written as a new version."""
    d, p = _deaths_and_population(spark, source_dir)
    df = rates.with_growth_rate(rates.with_death_rate(d, p), _current(spark, source_dir, VITALS))
    df = rates.with_growth_label(df).select(*d.columns, "growth_rate", "growth_label")
    return store_and_read(df, "deaths_with_growth_label")


def store_pearson_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current deaths rows plus their area's all-pairs coefficient, written as a new version."""
    d, p = _deaths_and_population(spark, source_dir)
    return store_and_read(enrich.with_pearson(d, p), "deaths_with_pearson")


def store_deaths_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current deaths rows plus deaths_pct_change, written as a new version."""
    return store_and_read(changes.with_deaths_change(_current(spark, source_dir, DEATHS)), "deaths_with_change")


def store_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current deaths rows plus elasticity, written as a new version."""
    d, p = _deaths_and_population(spark, source_dir)
    df = changes.with_elasticity(d, p).select(*d.columns, "elasticity")
    return store_and_read(df, "deaths_with_elasticity")
