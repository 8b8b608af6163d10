"""Scalar functions and keyed updates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demopanel.functions.numeric import is_numeric, number_to_text, round_half_away, to_double
from demopanel.operators.columns import add_column, drop_columns, update_from

TEXT_CASES = [
    ("12", 12.0), (" 12 ", 12.0), ("-3.5", -3.5), (".5", 0.5), ("1e3", 1000.0), ("2.33e+01", 23.3), ("5.", 5.0),
    (None, None), ("", None), ("n/a", None), ("$5", None), ("1,000", None), ("21,4", None), ("+", None),
    (".", None), ("12d", None), ("1_000", None), ("NaN", None), ("Infinity", None), ("1e999", None),
    ("\t5", None), ("..", None), ("-", None), (" ", None), ("<5", None),
]


def test_to_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXT_CASES], "t string")
    got = [r[0] for r in df.select(to_double("t")).collect()]
    for (text, want), value in zip(TEXT_CASES, got):
        assert value == want or (want is not None and math.isclose(value, want)), (text, value)
    flags = [r[0] for r in df.select(is_numeric("t")).collect()]
    assert flags == [w is not None for _, w in TEXT_CASES]


def test_number_to_text(spark):
    df = spark.createDataFrame([(v,) for v in [70.0, 70.5, 70.25, 0.0, 100.0, -0.5, 10.1, 1234.56]], "v double")
    assert [r[0] for r in df.select(number_to_text("v")).collect()] == [
        "70", "70.5", "70.25", "0", "100", "-0.5", "10.1", "1234.56"
    ]


def test_round_half_away(spark):
    df = spark.createDataFrame([(v,) for v in [0.125, -0.125, 1.005, -0.001, 2.5, 70.014]], "v double")
    got = [r[0] for r in df.select(round_half_away("v")).collect()]
    assert got == [0.13, -0.13, 1.0, 0.0, 2.5, 70.01]
    assert math.copysign(1.0, got[3]) == 1.0


def test_update_from_keeps_rows_and_resolves_duplicates(spark):
    target = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)], "k int, v double")
    source = spark.createDataFrame([(1, 5.0), (2, None), (4, 9.0), (4, 7.0), (4, None)], "k int, v double")
    out = update_from(target, source, ["k"], {"v": "v"})
    assert out.columns == ["k", "v"]
    assert {r["k"]: r["v"] for r in out.collect()} == {1: 5.0, 2: None, 3: 3.0, 4: 7.0}


def test_update_from_adds_new_column(spark):
    target = spark.createDataFrame([(1,), (2,)], "k int")
    source = spark.createDataFrame([(1, "a")], "k int, s string")
    out = update_from(target, source, ["k"], {"label": F.upper("s")})
    assert out.columns == ["k", "label"]
    assert {r["k"]: r["label"] for r in out.collect()} == {1: "A", 2: None}


def test_add_and_drop_columns(spark):
    df = spark.createDataFrame([(1, "x")], "k int, s string")
    added = add_column(df, "rate", T.DoubleType())
    assert added.schema["rate"].dataType == T.DoubleType() and added.first()["rate"] is None
    assert drop_columns(df, "s", "no_such_column").columns == ["k"]


@pytest.mark.parametrize("bad", ["area_id string, year int", "year int"])
def test_load_table_rejects_wrong_schema(spark, tmp_path, bad):
    from demopanel.sources.tables import DEATHS_SCHEMA, SchemaMismatch, load_table

    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([], bad).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, path, DEATHS_SCHEMA)
