"""Timers as data: each row is emitted, then one follow-up per key and deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import plus_micros


def with_followups(df: DataFrame, key: str, seq: str, at: str, delay_ms: int, at_name: str) -> DataFrame:
    """Rows of ``kind`` 'row' and one 'timer' row per distinct (key, at + delay).

    Equal deadlines of one key are one timer, as with a timer service keyed by (key, time).
    The distinct is an aggregation with map-side combine."""
    rows = df.select(F.lit("row").alias("kind"), F.col(key), F.col(seq).alias(seq), F.col(at).alias(at_name))
    timers = (
        df.select(F.col(key), plus_micros(at, delay_ms * 1000).alias(at_name))
        .distinct()
        .select(F.lit("timer").alias("kind"), F.col(key), F.lit(None).cast("bigint").alias(seq), F.col(at_name))
    )
    return rows.unionByName(timers)
