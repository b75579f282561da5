"""Stream operators that act when a time set by a row has passed: follow-ups and odd-count reports.

Timers and what they need live in Spark's state store, so they survive a restart, and a key with
none pending takes no space.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.streaming.clock import by_clock
from tidemark.streaming.frames import HOUR_MS, Deadlines, share_of

# Ship this module's processors to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

class FollowUps(Deadlines):
    """Emits each deadline of a key once it has passed; equal pending deadlines are one."""

    def due(self, rows: pd.DataFrame, passed: int) -> tuple[pd.DataFrame, pd.DataFrame]:
        over = rows["deadline"] <= passed
        return rows[~over], rows.loc[over, ["key", "deadline"]].drop_duplicates()


def followups(
    stream: DataFrame, key: str, at: str, after_ms: int, delay: str, ticks: DataFrame | None = None
) -> DataFrame:
    """``key`` and ``at``: one row per key and time ``after_ms`` behind a row's ``at``, once the watermark
    of ``at`` has passed it.

    Rows without a key or time set no timer.  No row is dropped for being late: a deadline that has
    passed already is emitted at once, again if it had been before.  A busy key is spread by the hour.

    With ``ticks`` (see ``tidemark.streaming.clock``) ``at`` is a time of arrival, and follow-ups are due by
    the clock, also while the stream is silent; ``delay`` then has no effect."""
    # ``at`` itself is left out of the processor's input, since Spark would drop late rows by it.
    known = stream.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    rows = (known.withWatermark(at, delay) if ticks is None else by_clock(known, at, ticks)).select(
        F.col(key).alias("key"), (F.unix_millis(at) + after_ms).alias("deadline")
    ).withColumn("share", share_of("key", F.floor(F.col("deadline") / HOUR_MS)))
    kind = stream.schema[key].dataType
    fired = rows.groupBy("share").transformWithStateInPandas(
        statefulProcessor=FollowUps(), outputStructType=T.StructType([T.StructField("key", kind), T.StructField("deadline", T.LongType())]),
        outputMode="Append", timeMode="EventTime",
    )
    return fired.select(F.col("key").alias(key), F.timestamp_millis("deadline").alias(at))


class OddCounts(Deadlines):
    """A deadline takes all rows of its key up to it that no earlier one took, and reports an odd number."""

    def due(self, rows: pd.DataFrame, passed: int) -> tuple[pd.DataFrame, pd.DataFrame]:
        over = rows["deadline"] <= passed
        ends = rows.loc[over, ["key", "deadline"]].drop_duplicates().rename(columns={"deadline": "end"}).sort_values("end")
        rows = pd.merge_asof(rows.sort_values("at"), ends, left_on="at", right_on="end", by="key", direction="forward")
        counts = rows[rows["end"].notna()].groupby(["key", "end"], as_index=False)["n"].sum()
        odd = counts[counts["n"] % 2 == 1].astype({"end": "int64"})
        rest = rows[rows["deadline"] > passed]
        rest = rest.assign(n=rest["n"].where(rest["end"].isna(), 0)).drop(columns="end")  # taken, but its deadline is to come
        return rest, odd[["key", "end"]].rename(columns={"end": "deadline"})


def reconcile_parity(stream: DataFrame, key: str, ts: str, after_ms: int, delay: str) -> DataFrame:
    """``key`` and ``deadline``: each row sets a deadline ``after_ms`` behind its time; a deadline reports the
    key if an odd number of its rows has come up to it since the previous one.

    The stream form of ``tidemark.operators.reconcile.reconcile_parity``.  Rows behind the watermark are
    dropped, and so are rows without a key or time."""
    rows = stream.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withWatermark(ts, delay).select(
        share_of(key).alias("share"), F.col(key).alias("key"), ts, F.unix_millis(ts).alias("at"),
        (F.unix_millis(ts) + after_ms).alias("deadline"), F.lit(1).alias("n"),
    )
    kind = stream.schema[key].dataType
    odd = rows.groupBy("share").transformWithStateInPandas(
        statefulProcessor=OddCounts(), outputStructType=T.StructType([T.StructField("key", kind), T.StructField("deadline", T.LongType())]),
        outputMode="Append", timeMode="EventTime",
    )
    return odd.select(F.col("key").alias(key), F.timestamp_millis("deadline").alias("deadline"))
