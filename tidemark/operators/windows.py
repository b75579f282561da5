"""Time windows, sessions and count windows.

Time windows are ``[start, start + size)``, aligned to the epoch (Spark's ``window``), on any
timestamp column: event time, arrival time or an ingest stamp.  Aggregations over them use
partial aggregation before the shuffle, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import concat_in_order, duration_us, time_bucket
from tidemark.functions.context import BUCKET, OWN, with_context
from tidemark.functions.scan import running_count
from tidemark.functions.sessions import sessionize

_UNB = Window.unboundedPreceding
HOUR_US = 3_600_000_000


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end``; a sliding window copies a row into every
    window holding it (size / slide copies)."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (
        df.withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def _dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows dealt out by key and ``BUCKET`` over all shuffle partitions.  Without the number, Spark would
    merge partitions by their size before the rows are copied."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, BUCKET)


def dealt_windows(df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str) -> DataFrame:
    """``with_window`` for operators that need every row of a window, with the column ``BUCKET``.

    Rows are dealt out by key and hour before they are copied into their windows, so that a row travels
    once and not once per window.  Operators over ``[*keys, BUCKET]`` then find each window in one place."""
    size_us, slide_us, us = duration_us(size), duration_us(slide), F.unix_micros(ts)
    near = with_context(df.where(F.col(ts).isNotNull()), ts, 0, size_us, HOUR_US).drop(OWN)
    last, before = us - F.pmod(us, F.lit(slide_us)), us - size_us
    starts = F.sequence(before - F.pmod(before, F.lit(slide_us)) + slide_us, last, F.lit(slide_us))
    # exploding keeps Spark's knowledge of how the rows were dealt out; F.window would lose it
    copies = _dealt(near, keys).withColumn("_ws", F.explode(starts))
    return copies.transform(_window_bounds(size_us)).where(time_bucket("window_start", HOUR_US) == F.col(BUCKET))


def window_count(df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Rows per (keys, window).  Sliding windows count per slide-sized pane first, so the
    size / slide copies are made of pane counts, not of rows."""
    if slide and duration_us(size) % duration_us(slide) == 0:
        panes = _panes(df, keys, ts, duration_us(slide)).agg(F.count(F.lit(1)).alias("n"))
        dealt = _dealt_panes(panes, F.col("_pane"), keys, duration_us(size), duration_us(slide))
        return _pane_windows(dealt, keys, duration_us(size), duration_us(slide)).agg(
            F.sum("n").alias("n")
        ).drop(BUCKET).transform(_window_bounds(duration_us(size)))
    return (
        with_window(df, ts, size, slide)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _pane_start(ts: str, slide_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(slide_us)).cast("bigint") * F.lit(slide_us)


def _panes(df: DataFrame, keys: Sequence[str], ts: str, slide_us: int):
    return df.groupBy(*keys, _pane_start(ts, slide_us).alias("_pane"))


def _hour(start: Column) -> Column:
    return F.floor(start / F.lit(HOUR_US)).cast("bigint")


def _dealt_panes(df: DataFrame, pane: Column, keys: Sequence[str], size_us: int, slide_us: int) -> DataFrame:
    """Rows or panes dealt out by key and hour, once for each hour in which a window holding their ``pane`` starts."""
    return _dealt(df.withColumn(BUCKET, F.explode(F.sequence(_hour(pane - F.lit(size_us - slide_us)), _hour(pane)))), keys)


def _pane_windows(panes: DataFrame, keys: Sequence[str], size_us: int, slide_us: int):
    """Each pane copied into the windows that contain it, grouped by window start.

    The panes come from ``_dealt_panes``, so that the copies don't travel."""
    starts = F.sequence(F.col("_pane") - F.lit(size_us - slide_us), F.col("_pane"), F.lit(slide_us))
    copies = panes.withColumn("_ws", F.explode(starts))
    return copies.where(_hour(F.col("_ws")) == F.col(BUCKET)).groupBy(*keys, BUCKET, "_ws")


def _window_bounds(size_us: int):
    def add(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("window_start", F.timestamp_micros("_ws"))
            .withColumn("window_end", F.timestamp_micros(F.col("_ws") + F.lit(size_us)))
            .drop("_ws")
        )
    return add


def window_extent(df: DataFrame, keys: Sequence[str], ts: str, size: str) -> DataFrame:
    """Rows per (keys, window) with the first and last time in it."""
    return (
        with_window(df, ts, size)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("first_time"), F.max(ts).alias("last_time"))
    )


def window_concat(
    df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str | None, text: str, tiebreak: str
) -> DataFrame:
    """Rows per (keys, window) and the window's ``text`` values joined in (ts, tiebreak) order,
    with no separator; nulls contribute nothing.

    Sliding windows are built from slide-sized panes: each pane's text is joined once, and
    a window joins its (size / slide) pane strings in pane order.  A dense key is sorted once
    per pane instead of once per window it falls in.  Joining makes the texts no shorter, so the
    rows are dealt out first and the panes stay where they are built."""
    if slide and duration_us(size) % duration_us(slide) == 0:
        size_us, slide_us = duration_us(size), duration_us(slide)
        ordered = F.collect_list(F.struct(F.col(ts), F.col(tiebreak), F.col(text).alias("_t")))
        dealt = _dealt_panes(df, _pane_start(ts, slide_us), keys, size_us, slide_us)
        panes = _panes(dealt, [*keys, BUCKET], ts, slide_us).agg(
            F.count(F.lit(1)).alias("_n"), concat_in_order(ordered, "_t").alias("_s")
        )
        return _pane_windows(panes, keys, size_us, slide_us).agg(
            F.sum("_n").alias("n"),
            concat_in_order(F.collect_list(F.struct(F.col("_pane"), F.col("_s").alias("_t"))), "_t").alias("activities"),
        ).drop(BUCKET).transform(_window_bounds(size_us))
    return concat_windowed(with_window(df, ts, size, slide), keys, ts, text, tiebreak)


def concat_windowed(windowed: DataFrame, keys: Sequence[str], ts: str, text: str, tiebreak: str) -> DataFrame:
    """``window_concat`` over rows that already carry ``window_start`` and ``window_end``."""
    ordered = F.collect_list(F.struct(F.col(ts), F.col(tiebreak), F.col(text).alias("_t")))
    return windowed.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), concat_in_order(ordered, "_t").alias("activities")
    )


def window_members(
    df: DataFrame, keys: Sequence[str], ts: str, size: str, order: Sequence[str], members: Sequence[str]
) -> DataFrame:
    """Every row of each (keys, window), as structs of ``members`` sorted by ``order``."""
    sort_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in members])
    ordered = F.array_sort(F.collect_list(sort_struct))
    return (
        with_window(df, ts, size)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.transform(ordered, lambda x: F.struct(*[x[c].alias(c) for c in members])).alias("members"))
    )


def window_all_members(df: DataFrame, ts: str, size: str, member: str) -> DataFrame:
    """Non-keyed windows: count and the sorted member values."""
    return (
        with_window(df, ts, size)
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(member)).alias("members"))
    )


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int) -> DataFrame:
    """Gap sessions per key: ``session_start``, ``session_end`` (last row + gap) and ``n``."""
    return sessionize(df, keys, ts, f"{gap_seconds} seconds", gap_seconds * 1_000_000)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts_for_bucket: Column, name: str = "row_no") -> DataFrame:
    """1-based row number per key in ``order`` (two-level scan; ``ts_for_bucket`` must be a
    bucket that is monotone in the order)."""
    return running_count(df, keys, order, ts_for_bucket, name=name)


def count_tumbling(numbered: DataFrame, keys: Sequence[str], size: int, seq: str, length_of: str) -> DataFrame:
    """Full groups of ``size`` consecutive rows per key (an incomplete tail is never emitted):
    ``group_no``, first and last ``seq``, and the total code-point length of ``length_of``.

    Needs ``row_no`` from ``number_rows``; the grouping is an ordinary aggregation."""
    g = ((F.col("row_no") - 1) / F.lit(size)).cast("bigint") + 1
    return (
        numbered.withColumn("group_no", g)
        .groupBy(*keys, "group_no")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by(seq, "row_no").alias("first_seq"),
            F.max_by(seq, "row_no").alias("last_seq"),
            F.sum(F.length(length_of)).cast("int").alias("joined_length"),
        )
        .where(F.col("_n") == size)
        .drop("_n")
    )


def count_sliding(numbered: DataFrame, totals: DataFrame, keys: Sequence[str], size: int, every: int, length_of: str) -> DataFrame:
    """On every ``every``-th row of a key, the last ``size`` rows: ``row_no``, ``n`` covered and
    the code-point length of ``length_of`` joined over them.

    Each row is sent to the (at most ceil(size / every)) firing rows that cover it and the
    firings are plain aggregations - no per-key window, so a hot key spreads over tasks.
    ``totals`` holds each key's row count (``total``), which bounds the firings."""
    copies = -(-size // every)
    first_fire = F.ceil(F.col("row_no") / F.lit(every)).cast("bigint") * every
    fires = F.sequence(first_fire, first_fire + F.lit((copies - 1) * every), F.lit(every))
    return (
        numbered.withColumn("_fire", F.explode(fires))
        .where(F.col("_fire") <= F.col("row_no") + F.lit(size - 1))
        .join(totals, list(keys))
        .where(F.col("_fire") <= F.col("total"))
        .groupBy(*keys, F.col("_fire").alias("row_no"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("n"),
            F.sum(F.length(length_of)).cast("int").alias("joined_length"),
        )
    )


def global_summary(df: DataFrame, keys: Sequence[str], seq: str, time: str) -> DataFrame:
    """One endless window per key, emitted once at end of input."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
    )


def early_fire_purge(
    windowed: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, text: str, cycle: int = 21, silent: int = 10
) -> DataFrame:
    """Early results in cycles of ``cycle`` rows per (keys, window): positions 1..``silent``
    emit nothing; each later position emits the cycle's ``text`` so far; the window then
    restarts empty.  Partitions are (keys, window, cycle), bounded by the window's rows."""
    part = [*keys, "window_start"]
    k = F.row_number().over(Window.partitionBy(*part).orderBy(ts, tiebreak))
    pos_w = Window.partitionBy(*part, "cycle").orderBy("row_k").rowsBetween(_UNB, 0)
    return (
        windowed.withColumn("row_k", k.cast("bigint"))
        .withColumn("cycle", ((F.col("row_k") - 1) / F.lit(cycle)).cast("bigint"))
        .withColumn("_p", (F.col("row_k") - 1) % F.lit(cycle) + 1)
        .withColumn("activities", F.array_join(F.collect_list(text).over(pos_w), ""))
        .where(F.col("_p") > silent)
        .select(*keys, "window_start", "row_k", "cycle", "activities")
    )


def emit_every_n(windowed: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, text: str, every: int = 5) -> DataFrame:
    """The window's running ``text`` concatenation on every ``every``-th row."""
    part = [*keys, "window_start"]
    order = Window.partitionBy(*part).orderBy(ts, tiebreak)
    return (
        windowed.withColumn("row_k", F.row_number().over(order).cast("bigint"))
        .withColumn("activities", F.array_join(F.collect_list(text).over(order.rowsBetween(_UNB, 0)), ""))
        .where(F.col("row_k") % every == 0)
        .select(*keys, "window_start", "row_k", "activities")
    )
