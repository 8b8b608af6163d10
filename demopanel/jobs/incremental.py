"""Keeps the enriched deaths table current as files with new rows arrive, run after run.

Which files have been read is tracked by a streaming checkpoint for each of the
three tables, so rows count whenever they land and however old their figures
are. Their new rows are merged into tables of current figures
(demopanel.streaming.upsert). Percentage changes and the correlation depend on a
whole area, so all rows of the areas with news are computed anew and replace
the stored ones. The new version of the enriched table notes which batches it
holds. A run that stops midway is simply rerun: areas whose news aren't in the
stored version yet are found again.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from demopanel.plans.enrich import enrich_deaths
from demopanel.sources.stored import current_version, read_stored, store
from demopanel.sources.tables import DEATHS, ENTITY, KEY, POPULATION, SCHEMAS, VITALS, table_path
from demopanel.streaming.jobs import BATCH_BYTES, publication_stream
from demopanel.streaming.upsert import last_batch, merge_publications, rows_after

ENRICHED = "enriched_deaths"


def refresh_enriched_deaths(spark: SparkSession, landing_dir: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Take in the files that are new in `landing_dir`; return the enriched deaths table.

    `landing_dir` has a folder `<table>.parquet` for each of the three tables.
    The result is the current version of table `enriched_deaths` in `state_dir`.
    """
    figures, batches, areas_with_news = {}, {}, []
    stored = current_version(spark, ENRICHED, state_dir)
    held = {} if stored is None else json.loads(stored.note)
    for name in (DEATHS, POPULATION, VITALS):
        state, schema = f"{state_dir}/{name}", SCHEMAS[name]
        stream = publication_stream(spark, table_path(landing_dir, name), schema, batch_bytes)
        figures[name] = merge_publications(stream, schema, state)
        batches[name] = last_batch(spark, state)
        news = rows_after(spark, state, schema, held.get(name, -1))
        if news is not None and batches[name] != held.get(name, -1):
            areas_with_news.append(news.select(ENTITY))
    if stored is not None and not areas_with_news:
        return read_stored(spark, ENRICHED, stored.version, state_dir)
    areas = None if stored is None else reduce(DataFrame.unionByName, areas_with_news).distinct()
    enriched = enrich_deaths(
        figures[DEATHS],
        figures[POPULATION].select(*KEY, "total_population"),
        figures[VITALS].select(*KEY, "birth_rate", "net_migration"),
        areas,
    )
    if stored is not None:
        unchanged = read_stored(spark, ENRICHED, stored.version, state_dir).join(areas, ENTITY, "left_anti")
        enriched = enriched.unionByName(unchanged)
    return read_stored(spark, ENRICHED, store(enriched, ENRICHED, state_dir, note=json.dumps(batches)), state_dir)
