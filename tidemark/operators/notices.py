"""Alarms turned into notices: the first alarm opens one, and those shortly after it only add to it.

Where a notice ends depends on where it began, so that the alarms must be read one after another.  That
is done by a table function, which Spark hands the rows of each group in order, however many batches
they take.  It can also be used from SQL::

    spark.udtf.register("notices", notice_function(150))
    spark.sql("SELECT * FROM notices(TABLE(alarms) PARTITION BY detector_id ORDER BY ts)")
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import epoch_micros, time_bucket
from tidemark.functions.scan import running_max

# Ship the table function to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR_US = 3_600_000_000


def notice_function(quiet_ms: int, key_type: str = "string", value_type: str = "int"):
    """A table function from ``(key, ts, value)`` rows in order of time to ``key, notice_at, n, max_value``."""
    quiet = dt.timedelta(milliseconds=quiet_ms)

    class Notices:
        def __init__(self) -> None:
            self.open: list | None = None

        def eval(self, row: T.Row) -> Iterator[tuple]:
            key, ts, value = row[0], row[1], row[2]
            if self.open is None or ts - self.open[1] >= quiet:
                if self.open:
                    yield tuple(self.open)
                self.open = [key, ts, 0, None]
            self.open[2] += 1
            if value is not None and (self.open[3] is None or value > self.open[3]):
                self.open[3] = value

        def terminate(self) -> Iterator[tuple]:
            if self.open:
                yield tuple(self.open)

    return F.udtf(Notices, returnType=f"key {key_type}, notice_at timestamp, n bigint, max_value {value_type}")


def notices(alarms: DataFrame, key: str, ts: str, seq: str, value: str, quiet_ms: int, width_us: int = HOUR_US) -> DataFrame:
    """``key, notice_at, n, max_value`` of each notice: an alarm less than ``quiet_ms`` after the start of
    the open notice of its key belongs to it.  ``seq`` orders alarms of equal time.

    After a silence of ``quiet_ms`` the next alarm always opens a notice, so that the stretches between
    silences are read apart and a busy key is spread over tasks."""
    bucket, at = time_bucket(ts, width_us), epoch_micros(ts)
    before = running_max(alarms, [key], at, [ts, seq], bucket, "_before", include_current=False)
    opens = F.when(F.col("_before").isNull() | (at - F.col("_before") >= quiet_ms * 1000), at)
    stretches = running_max(before, [key], opens, [ts, seq], bucket, "_stretch").select(key, ts, value, "_stretch")
    kinds = (alarms.schema[c].dataType.simpleString() for c in (key, value))
    found = notice_function(quiet_ms, *kinds)(stretches.asTable().partitionBy(key, "_stretch").orderBy(ts))
    return found.withColumnRenamed("key", key)
