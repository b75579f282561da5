"""Time buckets with context, for windows that look a bounded time back or ahead.

A window partitioned by key alone puts a hot key's whole history into one task.  Partitioned by
(key, time bucket) it is spread, but rows near a bucket's edge miss their neighbours.  Here those
neighbours are copied into the bucket, marked as context, and dropped after the window has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import plus_micros, time_bucket

BUCKET, OWN = "_ctx_bucket", "_ctx_own"


def with_context(df: DataFrame, ts: str, back_us: int, ahead_us: int, width_us: int) -> DataFrame:
    """Rows with ``BUCKET``, once per bucket in which a row up to ``back_us`` later or ``ahead_us``
    earlier may lie, and ``OWN``, true in the row's own bucket.  A row without a time has the null
    bucket."""
    buckets = F.sequence(time_bucket(plus_micros(ts, -ahead_us), width_us), time_bucket(plus_micros(ts, back_us), width_us))
    return df.select("*", F.explode_outer(buckets).alias(BUCKET)).withColumn(
        OWN, F.col(BUCKET).eqNullSafe(time_bucket(ts, width_us))
    )
