"""Chains of events: records of given kinds that follow one another within a limited time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def chains(events: DataFrame, key: str, millis: str, kind: str, steps: Sequence[str], within_ms: int) -> DataFrame:
    """The rows of the last step that complete a chain: per ``key`` one row of each of ``steps``, each later
    than the one before, and at most ``within_ms`` from first to last.  ``started_ms`` is the latest time at
    which such a chain begins.  Any rows may lie between.

    Each key's time is cut into stretches, which hold the last rows of the stretch before as well, so that
    a busy key is spread over tasks.  Within one, each step looks at the latest start seen so far, in
    one pass over the sorted rows."""
    width = max(HOUR_MS, within_ms)

    def stretch(ahead: int):
        moved = F.col(millis) + ahead
        return (moved - F.pmod(moved, F.lit(width))).cast("bigint")

    rows = events.where(F.col(kind).isin(*steps)).withColumn(
        "_stretch", F.explode(F.array_distinct(F.array(stretch(0), stretch(within_ms))))
    )
    earlier = Window.partitionBy(key, "_stretch").orderBy(millis).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("started_ms", F.when(F.col(kind) == steps[0], F.col(millis)))
    for before, step in zip(steps, steps[1:]):
        latest = F.max(F.when(F.col(kind) == before, F.col("started_ms"))).over(earlier)
        rows = rows.withColumn("_latest", latest).withColumn(
            "started_ms", F.when(F.col(kind) == step, F.col("_latest")).otherwise(F.col("started_ms"))
        )
    complete = (F.col(kind) == steps[-1]) & (F.col("started_ms") >= F.col(millis) - within_ms)
    return rows.where(complete & (F.col("_stretch") == stretch(0))).select(*events.columns, "started_ms")
