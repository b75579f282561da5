"""Jobs over typed process logs: projections, keyed counts, windows, sessions, count
windows, triggers, timers and clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import event_time_from_millis, time_bucket
from tidemark.functions.context import BUCKET
from tidemark.functions.folds import fold, quantiles
from tidemark.operators import ranking, running, timers, transforms, windows
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

LOG_COLUMNS = ["log_seq", "activity", "unified_time", "process_global_uid", "agent_id", "arrival_ts"]
HOUR_US = 3_600_000_000
LAST_MILLIS = 253_402_300_799_999  # the end of the year 9999


def logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "process_logs")


def timed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Logs with ``event_time`` from ``unified_time``; rows without time or agent dropped."""
    return (
        logs(spark, folder)
        .where(F.col("agent_id").isNotNull() & F.col("unified_time").isNotNull())
        .withColumn("event_time", event_time_from_millis("unified_time"))
    )


# ---------------------------------------------------------------- projections and filters

def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.project(logs(spark, folder), ["log_seq", "activity", "agent_id", "unified_time"])


PROJECT_FIELDS_SQL = "SELECT log_seq, activity, agent_id, unified_time FROM process_logs"


def project_with_literal(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.project_with_literal(logs(spark, folder), ["log_seq", "activity", "agent_id"])


PROJECT_WITH_LITERAL_SQL = "SELECT log_seq, activity, agent_id, CAST(1 AS BIGINT) AS one FROM process_logs"


def filter_activity(spark: SparkSession, folder: str, activity: str = "process_create") -> DataFrame:
    return transforms.filter_equals(logs(spark, folder), "activity", activity).select(*LOG_COLUMNS)


FILTER_ACTIVITY_SQL = f"SELECT {', '.join(LOG_COLUMNS)} FROM process_logs WHERE activity = 'process_create'"


def flatten_fields(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.flatten_fields(
        logs(spark, folder), "log_seq", ["activity", "agent_id", "process_global_uid", "unified_time"]
    )


FLATTEN_FIELDS_SQL = """
SELECT log_seq, CAST(pos AS INTEGER) AS pos, value FROM (
  SELECT log_seq, 0 AS pos, activity AS value FROM process_logs
  UNION ALL SELECT log_seq, 1, agent_id FROM process_logs
  UNION ALL SELECT log_seq, 2, process_global_uid FROM process_logs
  UNION ALL SELECT log_seq, 3, CAST(unified_time AS VARCHAR) FROM process_logs)
"""


def bucket_key(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return transforms.bucket_by_number(logs(spark, folder), "agent_id", n).select("log_seq", "agent_id", "bucket")


def side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row and, beside it, a one per row: two folders written in one pass over the logs
    and read back together."""
    both = transforms.with_side_output(
        logs(spark, folder), ["log_seq", "activity", "agent_id"], ["log_seq"], F.lit(1)
    ).select("output", "log_seq", "activity", "agent_id", "side_value")
    path = scratch_path(spark, "side-output")
    both.write.partitionBy("output").parquet(path)
    return spark.read.schema(both.schema).parquet(path).select(*both.columns)


SIDE_OUTPUT_SQL = """
SELECT 'main' AS output, log_seq, activity, agent_id, CAST(NULL AS INTEGER) AS side_value FROM process_logs
UNION ALL
SELECT 'side', log_seq, NULL, NULL, 1 FROM process_logs
"""


# ---------------------------------------------------------------- keyed counts and clocks

def keyed_reduce(spark: SparkSession, folder: str) -> DataFrame:
    df = logs(spark, folder).where(F.col("activity").isNotNull() & F.col("agent_id").isNotNull())
    return running.keyed_running_count(
        df, ["activity", "agent_id"], ["arrival_ts", "log_seq"], time_bucket("arrival_ts", HOUR_US), "count"
    ).select("log_seq", "activity", "agent_id", "count")


KEYED_REDUCE_SQL = """
SELECT log_seq, activity, agent_id,
       row_number() OVER (PARTITION BY activity, agent_id ORDER BY arrival_ts, log_seq) AS count
FROM process_logs WHERE activity IS NOT NULL AND agent_id IS NOT NULL
"""


def keyed_count(spark: SparkSession, folder: str) -> DataFrame:
    return (
        logs(spark, folder)
        .where(F.col("activity").isNotNull() & F.col("agent_id").isNotNull())
        .groupBy("activity", "agent_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


KEYED_COUNT_SQL = """
SELECT activity, agent_id, count(*) AS n FROM process_logs
WHERE activity IS NOT NULL AND agent_id IS NOT NULL GROUP BY 1, 2
"""


def logical_clock(spark: SparkSession, folder: str) -> DataFrame:
    df = logs(spark, folder).where(F.col("agent_id").isNotNull())
    return running.logical_clock(
        df, "agent_id", ["arrival_ts", "log_seq"], time_bucket("arrival_ts", HOUR_US)
    ).select("log_seq", "agent_id", "tick")


LOGICAL_CLOCK_SQL = """
SELECT log_seq, agent_id, row_number() OVER (PARTITION BY agent_id ORDER BY arrival_ts, log_seq) - 1 AS tick
FROM process_logs WHERE agent_id IS NOT NULL
"""


# ---------------------------------------------------------------- event time

def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return logs(spark, folder).select("log_seq", event_time_from_millis("unified_time").alias("event_time"))


ASSIGN_EVENT_TIME_SQL = """
SELECT log_seq, make_timestamptz(CAST(unified_time AS BIGINT) * 1000) AS event_time FROM process_logs
"""


def assign_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock processing time: one value per query (per micro-batch on a stream)."""
    return logs(spark, folder).select("log_seq", F.current_timestamp().alias("ingest_ts"))


def watermark_audit(spark: SparkSession, folder: str, delay_ms: int = 2000) -> DataFrame:
    df = logs(spark, folder).withColumn("event_time", event_time_from_millis("unified_time"))
    return running.watermark_audit(df, "event_time", "arrival_ts", "log_seq", delay_ms).select(
        "log_seq", "event_time", "arrival_ts", "watermark", "is_late"
    )


WATERMARK_AUDIT_SQL = """
WITH t AS (
  SELECT log_seq, make_timestamptz(CAST(unified_time AS BIGINT) * 1000) AS event_time, arrival_ts,
         max(CAST(unified_time AS BIGINT)) OVER (ORDER BY arrival_ts, log_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM process_logs)
SELECT log_seq, event_time, arrival_ts,
       make_timestamptz((prev_max - 2001) * 1000) AS watermark,
       event_time <= make_timestamptz((prev_max - 2001) * 1000) AS is_late
FROM t
"""


# ---------------------------------------------------------------- event-time windows

def _window_sql(size_ms: int) -> str:
    return (
        f"make_timestamptz(CAST(floor(CAST(unified_time AS BIGINT) / {size_ms}) AS BIGINT) * {size_ms} * 1000)"
    )


_TIMED = "FROM process_logs WHERE agent_id IS NOT NULL AND unified_time IS NOT NULL"


def window_count(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_count(timed_logs(spark, folder), ["agent_id"], "event_time", "2 seconds").select(
        "agent_id", "window_start", "window_end", "n"
    )


WINDOW_COUNT_SQL = f"""
SELECT agent_id, ws AS window_start, ws + INTERVAL 2 SECOND AS window_end, count(*) AS n
FROM (SELECT agent_id, {_window_sql(2000)} AS ws {_TIMED}) GROUP BY 1, 2
"""


def agent_window_ranking(spark: SparkSession, folder: str) -> DataFrame:
    counts = windows.window_count(timed_logs(spark, folder), ["agent_id"], "event_time", "2 seconds")
    return ranking.ranking_ascending(counts, "agent_id", "window_end").select("window_end", "ranking")


AGENT_WINDOW_RANKING_SQL = f"""
WITH c AS (
  SELECT agent_id, ws + INTERVAL 2 SECOND AS window_end, count(*) AS n
  FROM (SELECT agent_id, {_window_sql(2000)} AS ws {_TIMED}) GROUP BY 1, 2)
SELECT window_end, list({{'agent_id': agent_id, 'n': n}} ORDER BY n, agent_id) AS ranking
FROM c GROUP BY window_end
"""


def window_top_n(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    counts = windows.window_count(timed_logs(spark, folder), ["agent_id"], "event_time", "1 hour")
    return ranking.top_n(counts, "agent_id", n, "window_start")


WINDOW_TOP_N_SQL = f"""
WITH c AS (
  SELECT ws AS window_start, agent_id, count(*) AS n
  FROM (SELECT agent_id, {_window_sql(3600000)} AS ws {_TIMED}) GROUP BY 1, 2),
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, agent_id) AS INTEGER) AS rank,
             agent_id, n FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def tumbling_event(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_extent(timed_logs(spark, folder), ["agent_id"], "event_time", "3 seconds").select(
        "agent_id", "window_start", "window_end", "n", "first_time", "last_time"
    )


TUMBLING_EVENT_SQL = f"""
SELECT agent_id, ws AS window_start, ws + INTERVAL 3 SECOND AS window_end, count(*) AS n,
       make_timestamptz(min(ms) * 1000) AS first_time, make_timestamptz(max(ms) * 1000) AS last_time
FROM (SELECT agent_id, CAST(unified_time AS BIGINT) AS ms, {_window_sql(3000)} AS ws {_TIMED}) GROUP BY 1, 2
"""


def _sliding_sql(filter_arrival: bool) -> str:
    extra = "AND arrival_ts < make_timestamptz((s + 10000) * 1000)" if filter_arrival else ""
    return f"""
WITH t AS (SELECT agent_id, activity, log_seq, arrival_ts, CAST(unified_time AS BIGINT) AS ms {_TIMED}),
w AS (SELECT t.*, s FROM t, LATERAL (SELECT unnest(range(CAST(floor(ms / 1000) AS BIGINT) * 1000 - 9000,
                                                         CAST(floor(ms / 1000) AS BIGINT) * 1000 + 1, 1000)) AS s))
SELECT agent_id, make_timestamptz(s * 1000) AS window_start, make_timestamptz((s + 10000) * 1000) AS window_end,
       count(*) AS n, coalesce(string_agg(activity, '' ORDER BY ms, log_seq), '') AS activities
FROM w WHERE ms >= s AND ms < s + 10000 {extra} GROUP BY agent_id, s
"""


def sliding_activity_concat(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_concat(
        timed_logs(spark, folder), ["agent_id"], "event_time", "10 seconds", "1 second", "activity", "log_seq"
    ).select("agent_id", "window_start", "window_end", "n", "activities")


SLIDING_ACTIVITY_CONCAT_SQL = _sliding_sql(False)


def emit_on_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Each window as it stood when the clock passed its end: only rows that arrived before
    the window end count."""
    arrived = _sliding_rows(spark, folder).where(F.col("arrival_ts") < F.col("window_end"))
    return windows.concat_windowed(arrived, ["agent_id", BUCKET], "event_time", "activity", "log_seq").select("agent_id", "window_start", "window_end", "n", "activities")


EMIT_ON_CLOCK_SQL = _sliding_sql(True)


def session_event(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sessions(timed_logs(spark, folder), ["agent_id"], "event_time", 2).select(
        "agent_id", "session_start", "session_end", "n"
    )


def _session_sql(ts_expr: str, where: str) -> str:
    return f"""
WITH t AS (SELECT agent_id, {ts_expr} AS us FROM process_logs WHERE {where}),
g AS (SELECT agent_id, us, CASE WHEN us - lag(us) OVER (PARTITION BY agent_id ORDER BY us) <= 2000000 THEN 0 ELSE 1 END AS new FROM t),
s AS (SELECT agent_id, us, sum(new) OVER (PARTITION BY agent_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT agent_id, make_timestamptz(min(us)) AS session_start, make_timestamptz(max(us) + 2000000) AS session_end, count(*) AS n
FROM s GROUP BY agent_id, sid
"""


SESSION_EVENT_SQL = _session_sql("CAST(unified_time AS BIGINT) * 1000", "agent_id IS NOT NULL AND unified_time IS NOT NULL")


# ---------------------------------------------------------------- arrival-time windows

def _arrived_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs(spark, folder).where(F.col("agent_id").isNotNull())


def arrival_window_collect(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_members(
        _arrived_logs(spark, folder), ["agent_id"], "arrival_ts", "3 seconds",
        ["arrival_ts", "log_seq"], ["log_seq", "activity", "unified_time"],
    ).select("agent_id", "window_start", "window_end", "members")


ARRIVAL_WINDOW_COLLECT_SQL = """
WITH t AS (SELECT *, CAST(floor(epoch_us(arrival_ts) / 3000000) AS BIGINT) * 3000000 AS s FROM process_logs WHERE agent_id IS NOT NULL)
SELECT agent_id, make_timestamptz(s) AS window_start, make_timestamptz(s + 3000000) AS window_end,
       list({'log_seq': log_seq, 'activity': activity, 'unified_time': unified_time} ORDER BY arrival_ts, log_seq) AS members
FROM t GROUP BY agent_id, s
"""


def sliding_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_count(_arrived_logs(spark, folder), ["agent_id"], "arrival_ts", "10 seconds", "1 second").select(
        "agent_id", "window_start", "window_end", "n"
    )


SLIDING_ARRIVAL_SQL = """
WITH t AS (SELECT agent_id, epoch_us(arrival_ts) AS us FROM process_logs WHERE agent_id IS NOT NULL),
w AS (SELECT agent_id, us, s FROM t, LATERAL (SELECT unnest(range(CAST(floor(us / 1000000) AS BIGINT) * 1000000 - 9000000,
                                                                 CAST(floor(us / 1000000) AS BIGINT) * 1000000 + 1, 1000000)) AS s))
SELECT agent_id, make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end, count(*) AS n
FROM w WHERE us >= s AND us < s + 10000000 GROUP BY agent_id, s
"""


def session_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return windows.sessions(_arrived_logs(spark, folder), ["agent_id"], "arrival_ts", 2).select(
        "agent_id", "session_start", "session_end", "n"
    )


SESSION_ARRIVAL_SQL = _session_sql("epoch_us(arrival_ts)", "agent_id IS NOT NULL")


def window_all_collect(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_all_members(logs(spark, folder), "arrival_ts", "2 seconds", "log_seq").select(
        "window_start", "window_end", "n", "members"
    )


WINDOW_ALL_COLLECT_SQL = """
WITH t AS (SELECT log_seq, CAST(floor(epoch_us(arrival_ts) / 2000000) AS BIGINT) * 2000000 AS s FROM process_logs)
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 2000000) AS window_end, count(*) AS n,
       list(log_seq ORDER BY log_seq) AS members
FROM t GROUP BY s
"""


# ---------------------------------------------------------------- count windows and triggers

def _numbered(spark: SparkSession, folder: str) -> DataFrame:
    df = timed_logs(spark, folder)
    return windows.number_rows(df, ["agent_id"], ["unified_time", "log_seq"], time_bucket("event_time", HOUR_US))


def count_tumbling(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    return windows.count_tumbling(_numbered(spark, folder), ["agent_id"], size, "log_seq", "agent_id").select(
        "agent_id", "group_no", "first_seq", "last_seq", "joined_length"
    )


COUNT_TUMBLING_SQL = f"""
WITH t AS (SELECT agent_id, log_seq, row_number() OVER (PARTITION BY agent_id ORDER BY unified_time, log_seq) AS r {_TIMED}),
g AS (SELECT agent_id, (r - 1) // 5 + 1 AS group_no, r, log_seq FROM t)
SELECT agent_id, group_no, arg_min(log_seq, r) AS first_seq, arg_max(log_seq, r) AS last_seq,
       CAST(sum(length(agent_id)) AS INTEGER) AS joined_length
FROM g GROUP BY 1, 2 HAVING count(*) = 5
"""


def count_sliding(spark: SparkSession, folder: str, size: int = 5, every: int = 3) -> DataFrame:
    numbered = _numbered(spark, folder)
    totals = timed_logs(spark, folder).groupBy("agent_id").agg(F.count(F.lit(1)).alias("total"))
    return windows.count_sliding(numbered, totals, ["agent_id"], size, every, "agent_id").select(
        "agent_id", "row_no", "n", "joined_length"
    )


COUNT_SLIDING_SQL = f"""
WITH t AS (SELECT agent_id, row_number() OVER (PARTITION BY agent_id ORDER BY unified_time, log_seq) AS r {_TIMED}),
f AS (SELECT agent_id, r,
        count(*) OVER w AS n, sum(length(agent_id)) OVER w AS len
      FROM t WINDOW w AS (PARTITION BY agent_id ORDER BY r ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT agent_id, r AS row_no, CAST(n AS INTEGER) AS n, CAST(len AS INTEGER) AS joined_length FROM f WHERE r % 3 = 0
"""


def global_window(spark: SparkSession, folder: str) -> DataFrame:
    return windows.global_summary(_arrived_logs(spark, folder), ["agent_id"], "log_seq", "unified_time").select(
        "agent_id", "n", "first_seq", "last_seq", "first_time", "last_time"
    )


GLOBAL_WINDOW_SQL = """
SELECT agent_id, count(*) AS n, min(log_seq) AS first_seq, max(log_seq) AS last_seq,
       min(unified_time) AS first_time, max(unified_time) AS last_time
FROM process_logs WHERE agent_id IS NOT NULL GROUP BY agent_id
"""


def _sliding_rows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.dealt_windows(timed_logs(spark, folder), ["agent_id"], "event_time", "10 seconds", "1 second")


def early_fire_purge(spark: SparkSession, folder: str) -> DataFrame:
    return windows.early_fire_purge(_sliding_rows(spark, folder), ["agent_id", BUCKET], "event_time", "log_seq", "activity").drop(BUCKET)


_SLIDING_ROWS_SQL = f"""
WITH t AS (SELECT agent_id, activity, log_seq, CAST(unified_time AS BIGINT) AS ms {_TIMED}),
w AS (SELECT t.*, s FROM t, LATERAL (SELECT unnest(range(CAST(floor(ms / 1000) AS BIGINT) * 1000 - 9000,
                                                         CAST(floor(ms / 1000) AS BIGINT) * 1000 + 1, 1000)) AS s)
      WHERE ms >= s AND ms < s + 10000),
k AS (SELECT *, row_number() OVER (PARTITION BY agent_id, s ORDER BY ms, log_seq) AS row_k FROM w)
"""

EARLY_FIRE_PURGE_SQL = _SLIDING_ROWS_SQL + """
, c AS (SELECT *, (row_k - 1) // 21 AS cycle, (row_k - 1) % 21 + 1 AS p FROM k)
SELECT agent_id, make_timestamptz(s * 1000) AS window_start, row_k, cycle,
       coalesce(string_agg(activity, '') OVER (PARTITION BY agent_id, s, cycle ORDER BY row_k ROWS UNBOUNDED PRECEDING), '') AS activities
FROM c QUALIFY p > 10
"""


def emit_every_n(spark: SparkSession, folder: str, every: int = 5) -> DataFrame:
    return windows.emit_every_n(_sliding_rows(spark, folder), ["agent_id", BUCKET], "event_time", "log_seq", "activity", every).drop(BUCKET)


EMIT_EVERY_N_SQL = _SLIDING_ROWS_SQL + """
SELECT agent_id, make_timestamptz(s * 1000) AS window_start, row_k,
       coalesce(string_agg(activity, '') OVER (PARTITION BY agent_id, s ORDER BY row_k ROWS UNBOUNDED PRECEDING), '') AS activities
FROM k QUALIFY row_k % 5 = 0
"""


# ---------------------------------------------------------------- timers

def event_timers(spark: SparkSession, folder: str, delay_ms: int = 2) -> DataFrame:
    return timers.with_followups(timed_logs(spark, folder), "agent_id", "log_seq", "event_time", delay_ms, "event_time").select(
        "kind", "agent_id", "log_seq", "event_time"
    )


EVENT_TIMERS_SQL = f"""
SELECT 'row' AS kind, agent_id, log_seq, make_timestamptz(CAST(unified_time AS BIGINT) * 1000) AS event_time {_TIMED}
UNION ALL
SELECT DISTINCT 'timer', agent_id, CAST(NULL AS BIGINT), make_timestamptz((CAST(unified_time AS BIGINT) + 2) * 1000) {_TIMED}
"""


def clock_timers(spark: SparkSession, folder: str, delay_ms: int = 10_000) -> DataFrame:
    return timers.with_followups(_arrived_logs(spark, folder), "agent_id", "log_seq", "arrival_ts", delay_ms, "at").select(
        "kind", "agent_id", "log_seq", "at"
    )


CLOCK_TIMERS_SQL = """
SELECT 'row' AS kind, agent_id, log_seq, make_timestamptz(epoch_us(arrival_ts)) AS at FROM process_logs WHERE agent_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'timer', agent_id, CAST(NULL AS BIGINT), make_timestamptz(epoch_us(arrival_ts) + 10000000) FROM process_logs WHERE agent_id IS NOT NULL
"""


def late_arrival_report(spark: SparkSession, folder: str, delay_ms: int = 2000) -> DataFrame:
    """Per hour of arrival: rows, rows that met a watermark already past their event time,
    and how far behind the watermark the latest of them was (ms).  A monitoring view of how
    much a stream job with this delay would drop."""
    audited = watermark_audit(spark, folder, delay_ms)
    behind = (F.unix_millis("watermark") - F.unix_millis("event_time"))
    return (
        windows.with_window(audited, "arrival_ts", "1 hour")
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("is_late"), 1)).alias("late"),
            F.max(F.when(F.col("is_late"), behind)).alias("max_behind_ms"),
        )
        .select(F.col("window_start").alias("arrival_hour"), "n", "late", "max_behind_ms")
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH a AS ({WATERMARK_AUDIT_SQL})
SELECT make_timestamptz(CAST(floor(epoch_us(arrival_ts) / 3600000000) AS BIGINT) * 3600000000) AS arrival_hour,
       count(*) AS n, count(*) FILTER (WHERE is_late) AS late,
       max(epoch_ms(watermark) - epoch_ms(event_time)) FILTER (WHERE is_late) AS max_behind_ms
FROM a GROUP BY 1
"""


BUCKET_KEY_SQL = """
WITH t AS (SELECT log_seq, agent_id,
  CASE WHEN regexp_full_match(agent_id, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(agent_id AS DOUBLE) * 3.0 END AS x FROM process_logs)
SELECT log_seq, agent_id,
  CAST(CASE WHEN x IS NULL THEN NULL WHEN x >= 2147483647 THEN 2147483647 WHEN x <= -2147483648 THEN -2147483648
            ELSE trunc(x) END AS INTEGER) AS bucket
FROM t
"""


def session_top_agents(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per UTC day of session start, the ``n`` event-time sessions (2 s gap) with the most
    rows; ties by agent_id, then session start."""
    sessions = session_event(spark, folder).withColumn("day_start", F.window("session_start", "1 day").start)
    w = Window.partitionBy("day_start").orderBy(F.col("n").desc(), "agent_id", "session_start")
    return (
        sessions.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("day_start", "rank", "agent_id", "session_start", "session_end", "n")
    )


SESSION_TOP_AGENTS_SQL = f"""
WITH s AS ({SESSION_EVENT_SQL}),
d AS (SELECT make_timestamptz(CAST(floor(epoch_us(session_start) / 86400000000) AS BIGINT) * 86400000000) AS day_start, * FROM s),
r AS (SELECT day_start, CAST(row_number() OVER (PARTITION BY day_start ORDER BY n DESC, agent_id, session_start) AS INTEGER) AS rank,
             agent_id, session_start, session_end, n FROM d)
SELECT * FROM r WHERE rank <= 3
"""


# ---------------------------------------------------------------- processes

FIRST_MS, LAST_MS = 10**12, 253_402_300_799_999  # below are clocks in seconds; the last is the end of 9999


def process_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """When each process ran and for how long, from its create and exit records, with the agent of
    its earliest record.  Processes without a create or an exit are listed too."""
    rows = logs(spark, folder).where(F.col("process_global_uid").isNotNull())
    millis = F.col("unified_time")
    at = event_time_from_millis(F.when(millis.between(FIRST_MS, LAST_MS), millis))
    # Copies change neither the bounds nor the earliest record, so only the count removes them.
    found = rows.groupBy("process_global_uid").agg(
        F.min_by("agent_id", F.when(F.col("agent_id").isNotNull(), F.col("log_seq"))).alias("agent_id"),
        F.min(F.when(F.col("activity") == "process_create", at)).alias("started_at"),
        F.max(F.when(F.col("activity") == "process_exit", at)).alias("ended_at"),
        F.count_distinct("log_seq").alias("n"),
    )
    duration = F.unix_millis("ended_at") - F.unix_millis("started_at")
    return found.select("process_global_uid", "agent_id", "started_at", "ended_at", duration.alias("duration_ms"), "n")


PROCESS_LIFETIMES_SQL = """
WITH once AS (SELECT DISTINCT ON (log_seq) * FROM process_logs WHERE process_global_uid IS NOT NULL),
timed AS (SELECT *, CASE WHEN unified_time BETWEEN 1000000000000 AND 253402300799999
                         THEN CAST(unified_time AS BIGINT) END AS ms FROM once),
bounds AS (SELECT process_global_uid, arg_min(agent_id, log_seq) FILTER (agent_id IS NOT NULL) AS agent_id,
                  min(ms) FILTER (activity = 'process_create') AS a, max(ms) FILTER (activity = 'process_exit') AS b,
                  count(*) AS n FROM timed GROUP BY 1)
SELECT process_global_uid, agent_id, to_timestamp(a / 1000.0), to_timestamp(b / 1000.0), b - a, n FROM bounds
"""


def agent_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How late each agent's records arrive, to find slow or broken hosts: the median and the 95th and
    99th percentile of the delay in milliseconds, each within half a percent."""
    known = F.col("agent_id").isNotNull() & F.col("unified_time").between(10**12, LAST_MILLIS)
    delay = F.greatest(F.unix_micros("arrival_ts") / 1000 - F.col("unified_time").cast("bigint"), F.lit(0.0))
    delays = logs(spark, folder).where(known).dropDuplicates(["log_seq"]).select("agent_id", delay.alias("delay"))
    found = fold(delays, ["agent_id"], ["delay"], quantiles([50, 95, 99]), "struct<n: bigint, q50: double, q95: double, q99: double>", "of")
    return found.select("agent_id", "of.n", *(F.col(f"of.q{p}").alias(f"p{p}_ms") for p in (50, 95, 99)))
