"""The Python extension points give the same answers as the built-in forms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import ms
from tidemark.operators import hooks


def readings(spark):
    rows = [("a", ms(0), 1), ("a", ms(50), 2), ("a", ms(160), 3), ("b", ms(10), 4)]
    return spark.createDataFrame(rows, "k string, ts timestamp, v int")


def test_scalar_and_expand(spark):
    df = readings(spark)
    double = hooks.scalar(lambda s: s * 2, "long")
    assert sorted(r.d for r in df.select(double("v").alias("d")).collect()) == [2, 4, 6, 8]

    def repeat(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.loc[pdf.index.repeat(pdf["v"]), ["k", "v"]]

    assert hooks.expand_rows(df, repeat, "k string, v int").count() == 10


def test_fold_per_window_and_pairs(spark):
    df = readings(spark)
    spread = hooks.fold(df, ["k"], lambda s: float(s.max() - s.min()), "v", "double", "spread")
    assert {r.k: r.spread for r in spread.collect()} == {"a": 2.0, "b": 0.0}

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "window_start": [pdf["window_start"].iloc[0]], "total": [int(pdf["v"].sum())]})

    got = sorted((r.k, r.total) for r in hooks.per_window(df, ["k"], "ts", "150 milliseconds", summarise,
                                                          "k string, window_start timestamp, total long").collect())
    assert got == [("a", 3), ("a", 3), ("b", 4)]

    left = df.where(F.col("v") <= 2)
    right = df.where(F.col("v") > 2)

    def sizes(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n_left": [len(lp)], "n_right": [len(rp)]})

    pairs = sorted(tuple(r) for r in hooks.per_window_pair(left, right, "k", "ts", "150 milliseconds", sizes,
                                                           "n_left long, n_right long").collect())
    assert pairs == [(0, 1), (0, 1), (2, 0)]
