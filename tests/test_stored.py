"""Named stored tables: found by a later session, with earlier versions still readable."""

from __future__ import annotations

import pytest

from demopanel.sources.stored import current_version, read_stored, store


def _values(df):
    return sorted(r[0] for r in df.collect())


def test_a_later_session_reads_the_newest_version_and_the_earlier_one_stays(spark):
    first = store(spark.range(3), "numbers", note="small")
    reader = read_stored(spark, "numbers")
    store(spark.range(5), "numbers")
    later = spark.newSession()
    assert _values(read_stored(later, "numbers")) == [0, 1, 2, 3, 4]
    assert _values(read_stored(later, "numbers", first)) == _values(reader) == [0, 1, 2]


def test_a_version_that_was_not_written_whole_is_never_current(spark, tmp_path):
    folder = str(tmp_path)
    whole = store(spark.range(3), "numbers", folder)
    broken = spark.range(3).selectExpr("raise_error('stopped midway') AS id")
    with pytest.raises(Exception, match="stopped midway"):
        store(broken, "numbers", folder)
    assert current_version(spark, "numbers", folder).version == whole


def test_a_table_never_stored_is_reported(spark, tmp_path):
    assert current_version(spark, "nothing", str(tmp_path)) is None
    with pytest.raises(LookupError):
        read_stored(spark, "nothing", folder=str(tmp_path))
