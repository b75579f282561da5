"""Gap-based sessions that split hot keys by time.

Sessions are first built inside each (key, hour by default) with Spark's ``session_window``
(sort-based, so a bucket never needs to fit in memory).  Only a session within one gap of a
bucket's edge can continue in the next bucket, so at most two per (key, bucket) are compared
across buckets; all others are final.  A session ends at its last row plus the gap, and rows
exactly one gap apart share a session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import plus_micros, time_bucket

_UNB = Window.unboundedPreceding


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: str,
    gap_us: int,
    width_us: int = 3_600_000_000,
) -> DataFrame:
    """One row per session: ``keys``, ``session_start``, ``session_end`` and ``n`` rows."""
    keys = list(keys)
    width = max(width_us, gap_us)
    micro = (
        df.withColumn("_ss_b", time_bucket(ts, width))
        .groupBy(*keys, "_ss_b", F.session_window(ts, gap).alias("_ss_w"))
        .agg(F.count(F.lit(1)).alias("_ss_n"))
        .select(*keys, "_ss_b", F.col("_ss_w.start").alias("_ss_start"), F.col("_ss_w.end").alias("_ss_end"), "_ss_n")
    )
    # Sessions inside a bucket get a partition of their own; those at its edges share the key's.
    at_edge = (time_bucket(plus_micros("_ss_start", -gap_us), width) < F.col("_ss_b")) | (
        time_bucket("_ss_end", width) > F.col("_ss_b")
    )
    micro = micro.withColumn("_ss_own", F.when(~at_edge, F.col("_ss_start"))).drop("_ss_b")
    in_order = Window.partitionBy(*keys, "_ss_own").orderBy("_ss_start", "_ss_end")
    prev_end = F.max("_ss_end").over(in_order.rowsBetween(_UNB, -1))
    starts = F.when(prev_end.isNull() | (F.col("_ss_start") > prev_end), 1).otherwise(0)
    return (
        micro.withColumn("_ss_new", starts)
        .withColumn("_ss_id", F.sum("_ss_new").over(in_order.rowsBetween(_UNB, 0)))
        .groupBy(*keys, "_ss_own", "_ss_id")
        .agg(
            F.min("_ss_start").alias("session_start"),
            F.max("_ss_end").alias("session_end"),
            F.sum("_ss_n").cast("bigint").alias("n"),
        )
        .drop("_ss_own", "_ss_id")
    )
