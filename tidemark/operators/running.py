"""Running (per-row) state per key: counts, histories, latest values, reductions.

Each input row gets the state of its key after applying all of the key's rows up to and
including it, in a given order.  Counts, sums and maxima use the two-level prefix scan of
``tidemark.functions.scan``, and the latest value per source that of ``tidemark.functions.folds``, so
a hot key is spread over tasks.  Histories grow with every row of the key, so their output is
inherently proportional to rows x history; they are built last, per key and time bucket, from the list
carried into the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_micros, time_bucket
from tidemark.functions.context import BUCKET, OWN, with_context
from tidemark.functions.folds import latest_by, running_fold
from tidemark.functions.scan import first_row_values, running_count, running_lists, running_max, running_sum

_UNB = Window.unboundedPreceding
HOUR_US = 3_600_000_000
HISTORY_US = 6 * HOUR_US  # each bucket carries the whole history before it


def keyed_running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, name: str = "count") -> DataFrame:
    """Rows of the key so far, this one included."""
    return running_count(df, keys, order, bucket, name=name)


def logical_clock(df: DataFrame, key: str, order: Sequence[str], bucket: Column, name: str = "tick") -> DataFrame:
    """A per-key counter from 0 that ticks on each row."""
    return running_count(df, [key], order, bucket, name="_rc").withColumn(name, F.col("_rc") - 1).drop("_rc")


def _recent_times(keys: Sequence[str], ts: str, ttl_ms: int) -> Column:
    """The times less than ``ttl_ms`` before a row, up to the row itself; ``n`` numbers the rows."""
    recent = Window.partitionBy(*keys).orderBy(epoch_micros(ts)).rangeBetween(1 - ttl_ms * 1000, 0)
    entries = F.collect_list(F.struct(F.col("n"), F.col(ts).alias("t"))).over(recent)
    return F.transform(F.array_sort(F.filter(entries, lambda e: e["n"] <= F.col("n"))), lambda e: e["t"])


def recent_history(
    df: DataFrame, key: str, ts: str, tiebreak: str, ttl_ms: int, name: str = "history", width_us: int = HOUR_US
) -> DataFrame:
    """Add ``name``: the times of the key's rows so far that are less than ``ttl_ms`` old at this row.

    Windows are per (key, time bucket), with the rows just before each bucket copied into it."""
    rows = with_context(df, ts, ttl_ms * 1000, 0, width_us)
    in_order = Window.partitionBy(key, BUCKET).orderBy(ts, tiebreak)
    found = rows.withColumn("n", F.row_number().over(in_order)).withColumn(name, _recent_times([key, BUCKET], ts, ttl_ms))
    return found.where(F.col(OWN)).select(*df.columns, name)


def latest_by_source(
    df: DataFrame, key: str, ts: str, tiebreak: str, payment: str = "payment", source: str = "source",
    name: str = "latest", width_us: int = HOUR_US,
) -> DataFrame:
    """Add ``name``: the last payment of each non-null source among the key's rows so far, as a map."""
    return running_fold(
        df, [key], [source, payment, ts, tiebreak], [ts, tiebreak], time_bucket(ts, width_us), latest_by(),
        "map<string,double>", name,
    )


def running_histories(
    df: DataFrame, key: str, ts: str, tiebreak: str, payment: str = "payment", source: str = "source",
    done: str = "done", ttl_ms: int = 200,
) -> DataFrame:
    """Per-row states of a key:

    ``n`` (rows so far), ``history`` (their times), ``ttl_history`` (times whose entry is
    younger than ``ttl_ms`` at this row), ``payment_sum`` (exact two-decimal sum),
    ``first_source``/``first_done`` (of the key's first row), ``max_ts`` and ``sources``
    (non-null sources in order)."""
    w = Window.partitionBy(key).orderBy(ts, tiebreak).rowsBetween(_UNB, 0)
    short = df.withColumn("n", F.row_number().over(w).cast("bigint")).select(
        *df.columns,
        "n",
        _recent_times([key], ts, ttl_ms).alias("ttl_history"),
        F.sum(F.col(payment).cast("decimal(18,2)")).over(w).cast("double").alias("payment_sum"),
        F.first(source).over(w).alias("first_source"),
        F.first(done).over(w).alias("first_done"),
        F.max(ts).over(w).alias("max_ts"),
    )
    return running_lists(short, [key], {"history": ts, "sources": source}, [ts, tiebreak, "n"], time_bucket(ts, HISTORY_US))


def running_state(df: DataFrame, key: str, ts: str, tiebreak: str, ttl_ms: int = 200) -> DataFrame:
    """Every per-row state of a key: ``running_histories`` and ``latest`` (last payment per source)."""
    return running_histories(latest_by_source(df, key, ts, tiebreak), key, ts, tiebreak, ttl_ms=ttl_ms)


def running_reduce(
    df: DataFrame, key: str, ts: str, tiebreak: str, payment: str = "payment", source: str = "source", done: str = "done",
    width_us: int = HOUR_US,
) -> DataFrame:
    """Per row: the key's exact payment sum so far, the first row's source and done flag, and
    the largest time so far, which is the row's own since rows are ordered by time.  The sum is a
    two-level scan over time buckets, so a hot key's history is never in one window."""
    bucket = time_bucket(ts, width_us)
    cents = F.col(payment).cast("decimal(18,2)")
    summed = running_sum(df, [key], cents, [ts, tiebreak], bucket, "_sum")
    firsts = first_row_values(summed.withColumn("max_ts", F.col(ts)), [key], [ts, tiebreak], {"first_source": source, "first_done": done})
    return firsts.withColumn("payment_sum", F.col("_sum").cast("double")).drop("_sum")


def running_max_compare(
    left: DataFrame, right: DataFrame, ts: str, seq: str, value: str, factor: int = 100, start: int = 0,
    width_us: int = HOUR_US,
) -> DataFrame:
    """One global running maximum ``m`` (from ``start``) of ``factor * value`` over left rows;
    each right row reports ``m`` as it stands and ``verdict`` '>' or '<=' against its value.

    Rows are ordered by (ts, left before right, seq).  The global order is scanned in two
    levels over time buckets, so no single task sees every row."""
    tagged = left.select(ts, seq, F.col(value).cast("bigint").alias("_v"), F.lit(0).alias("_side")).unionByName(
        right.select(ts, seq, F.col(value).cast("bigint").alias("_v"), F.lit(1).alias("_side"))
    )
    contrib = F.when(F.col("_side") == 0, F.col("_v") * F.lit(factor))
    scanned = running_max(tagged, [], contrib, [ts, "_side", seq], time_bucket(ts, width_us), "_m")
    m = F.greatest(F.lit(start).cast("bigint"), F.col("_m"))
    return (
        scanned.where(F.col("_side") == 1)
        .select(
            F.col(seq).alias("seq"),
            F.col("_v").alias("val"),
            m.alias("m"),
            F.when(F.col("_v").isNull(), F.lit(None).cast("string")).when(m > F.col("_v"), ">").otherwise("<=").alias("verdict"),
        )
    )


def watermark_audit(
    df: DataFrame, event_time: str, arrival: str, seq: str, delay_ms: int, width_us: int = 60_000_000,
) -> DataFrame:
    """Each row with the watermark it met: the largest event time among rows that arrived
    before it (in (arrival, seq) order), minus the delay and 1 ms; ``is_late`` when its event
    time is at or below that watermark."""
    scanned = running_max(
        df, [], epoch_micros(event_time), [arrival, seq], time_bucket(arrival, width_us), "_max_before",
        include_current=False,
    )
    wm = F.timestamp_micros(F.col("_max_before") - F.lit(delay_ms * 1000 + 1000))
    return scanned.withColumn("watermark", wm).withColumn("is_late", F.col(event_time) <= F.col("watermark")).drop("_max_before")
