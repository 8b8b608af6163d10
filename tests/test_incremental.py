"""The incremental refresh gives the same table as one run over all rows, whenever rows land."""

from __future__ import annotations

import pytest

from demopanel.jobs import incremental
from demopanel.jobs.tables import enriched_deaths
from demopanel.sources.tables import DEATHS, POPULATION, VITALS


def land(spark, source, landing, condition):
    for name in (POPULATION, VITALS, DEATHS):
        spark.read.parquet(f"{source}/{name}.parquet").where(condition(name)).write.mode("append").parquet(f"{landing}/{name}.parquet")


def assert_same(found, expected):
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected.select(*found.columns)).count() == 0


def test_rows_count_whenever_they_land_and_a_stopped_run_is_made_up_for(spark, sf_tiny, tmp_path, monkeypatch):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    new = "reported_at >= '2000-01-01'"
    # At first only new deaths and half of the areas' other figures are there.
    land(spark, sf_tiny, landing, lambda name: new if name == DEATHS else "area_id % 2 = 0")
    incremental.refresh_enriched_deaths(spark, landing, state)
    # Older publications land afterwards. This run stops once they are merged.
    land(spark, sf_tiny, landing, lambda name: f"not {new}" if name == DEATHS else "area_id % 2 <> 0")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "store", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh_enriched_deaths(spark, landing, state)
    expected = enriched_deaths(spark, sf_tiny)
    assert_same(incremental.refresh_enriched_deaths(spark, landing, state), expected)
    # Nothing new has landed since.
    assert_same(incremental.refresh_enriched_deaths(spark, landing, state), expected)
