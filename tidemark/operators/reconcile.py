"""Payment reconciliation between two sources (for example client and platform notices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_micros, plus_micros, time_bucket
from tidemark.functions.context import BUCKET, OWN, with_context
from tidemark.functions.rangejoin import range_join

HOUR_US = 3_600_000_000


def interval_match(a: DataFrame, b: DataFrame, key: str, a_ts: str, b_ts: str, tolerance_ms: int) -> DataFrame:
    """Pairs of an ``a`` and a ``b`` row with equal key within ``tolerance_ms`` either way,
    bounds included."""
    t = tolerance_ms * 1000
    return range_join(a, b, [key], a_ts, b_ts, -t, t, True, True)


def with_unmatched(
    df: DataFrame, key: str, ts: str, source: str, a: str, b: str, tolerance_ms: int, name: str, width_us: int = HOUR_US
) -> DataFrame:
    """The rows of sources ``a`` and ``b`` with ``name``: whether the other source has no row of equal
    key within ``tolerance_ms`` either way, bounds included.

    Rows without a key or time match nothing.  Both sources are judged in one pass over windows per
    (key, time bucket)."""
    t = tolerance_ms * 1000
    near = Window.partitionBy(key, BUCKET).orderBy(epoch_micros(ts)).rangeBetween(-t, t)
    others = F.when(F.col(source) == a, F.count_if(F.col(source) == b).over(near)).otherwise(
        F.count_if(F.col(source) == a).over(near)
    )
    alone = F.col(key).isNull() | F.col(ts).isNull() | (others == 0)
    rows = with_context(df.where(F.col(source).isin(a, b)), ts, t, t, width_us)
    return rows.withColumn(name, alone).where(F.col(OWN)).drop(BUCKET, OWN)


def reconcile(df: DataFrame, key: str, ts: str, source: str, a: str, b: str, tolerance_ms: int) -> DataFrame:
    """Rows of source ``a`` or ``b`` that have no counterpart from the other source in time.
    Amounts are not compared; two rows from one source never match each other."""
    return with_unmatched(df, key, ts, source, a, b, tolerance_ms, "_alone").where(F.col("_alone")).drop("_alone")


def reconcile_parity(df: DataFrame, key: str, ts: str, delay_ms: int) -> DataFrame:
    """The flag-and-timer rule: every row sets a timer at ``ts + delay``; a timer at ``d``
    reports the key when the number of its rows in ``(previous timer, d]`` is odd.

    The timer that counts a row is the earliest deadline at or after it, that is the
    smallest ``ts' + delay`` over the key's times ``ts'`` in ``[ts - delay, ts]``.  That is a
    bounded range self-join over distinct (key, time), bucketed by time, followed by two
    ordinary aggregations - no per-key window over the whole history."""
    d_us = delay_ms * 1000
    times = df.select(F.col(key).alias("_k"), F.col(ts).alias("_t")).distinct()
    earlier = times.select(F.col("_k"), F.col("_t").alias("_t2"))
    bucketed = times.withColumn("_b", time_bucket("_t", d_us))
    spans = earlier.withColumn(
        "_b", F.explode(F.sequence(time_bucket("_t2", d_us), time_bucket(plus_micros("_t2", d_us), d_us)))
    )
    cond = (
        (bucketed["_k"] == spans["_k"]) & (bucketed["_b"] == spans["_b"])
        & (spans["_t2"] <= bucketed["_t"]) & (F.unix_micros(spans["_t2"]) >= F.unix_micros(bucketed["_t"]) - F.lit(d_us))
    )
    timer_of = (
        bucketed.join(spans, cond)
        .groupBy(bucketed["_k"], bucketed["_t"])
        .agg(F.min(spans["_t2"]).alias("_first"))
        .select("_k", "_t", plus_micros("_first", d_us).alias("deadline"))
    )
    return (
        df.select(F.col(key).alias("_k"), F.col(ts).alias("_t"))
        .join(timer_of, ["_k", "_t"])
        .groupBy("_k", "deadline")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") % 2 == 1)
        .select(F.col("_k").alias(key), "deadline")
    )
