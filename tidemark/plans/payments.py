"""Jobs over payment notices: interval matching, reconciliation, rule gates and per-order
running state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import event_time_from_millis
from tidemark.operators import reconcile, rules, running
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

PAY_COLUMNS = ["pay_id", "order_id", "payment", "source", "ts"]
PAY_SCHEMA = "pay_id long, order_id long, payment double, source string, ts timestamp"
TOLERANCE_MS = 500


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")


def switches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "switch_changes")


def allow_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "allow_list_changes")


# ---------------------------------------------------------------- matching and reconciliation

def match_sides(pay: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    client = pay.where(F.col("source") == "client").select(
        "order_id", F.col("pay_id").alias("client_pay_id"), F.col("ts").alias("client_ts"))
    platform = pay.where(F.col("source") == "platform").select(
        "order_id", F.col("pay_id").alias("platform_pay_id"), F.col("ts").alias("platform_ts"))
    return reconcile.interval_match(client, platform, "order_id", "client_ts", "platform_ts", tolerance_ms).select(
        "order_id", "client_pay_id", "platform_pay_id", "client_ts", "platform_ts"
    )


def payment_interval_match(spark: SparkSession, folder: str) -> DataFrame:
    return match_sides(payments(spark, folder))


PAYMENT_INTERVAL_MATCH_SQL = """
SELECT c.order_id, c.pay_id AS client_pay_id, p.pay_id AS platform_pay_id, c.ts AS client_ts, p.ts AS platform_ts
FROM payments c JOIN payments p ON c.order_id = p.order_id
 AND c.source = 'client' AND p.source = 'platform'
 AND epoch_us(p.ts) BETWEEN epoch_us(c.ts) - 500000 AND epoch_us(c.ts) + 500000
"""


def unmatched_payments(pay: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    return reconcile.reconcile(
        pay.select("order_id", "pay_id", "source", "ts", "payment"), "order_id", "ts", "source", "client", "platform", tolerance_ms
    )


def payment_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_payments(payments(spark, folder))


def _unmatched_sql(src: str) -> str:
    return f"""
WITH p AS ({src})
SELECT a.order_id, a.pay_id, a.source, a.ts, a.payment FROM p a
WHERE a.source IN ('client', 'platform') AND NOT EXISTS (
  SELECT 1 FROM p b WHERE b.order_id = a.order_id AND b.source IN ('client', 'platform') AND b.source <> a.source
    AND epoch_us(b.ts) BETWEEN epoch_us(a.ts) - 500000 AND epoch_us(a.ts) + 500000)
"""


PAYMENT_RECONCILE_SQL = _unmatched_sql("SELECT * FROM payments")


def payment_reconcile_parity(spark: SparkSession, folder: str) -> DataFrame:
    pay = payments(spark, folder).where(F.col("source").isin("client", "platform"))
    return reconcile.reconcile_parity(pay, "order_id", "ts", TOLERANCE_MS)


PAYMENT_RECONCILE_PARITY_SQL = """
WITH p AS (SELECT order_id, ts FROM payments WHERE source IN ('client', 'platform')),
d AS (SELECT DISTINCT order_id, epoch_us(ts) + 500000 AS dl FROM p),
b AS (SELECT order_id, dl, lag(dl) OVER (PARTITION BY order_id ORDER BY dl) AS prev FROM d)
SELECT b.order_id, make_timestamptz(b.dl) AS deadline FROM b JOIN p ON p.order_id = b.order_id
  AND epoch_us(p.ts) <= b.dl AND (b.prev IS NULL OR epoch_us(p.ts) > b.prev)
GROUP BY b.order_id, b.dl HAVING count(*) % 2 = 1
"""


# ---------------------------------------------------------------- rule gates

def switch_gate(spark: SparkSession, folder: str) -> DataFrame:
    return rules.switch_gate(payments(spark, folder).select(*PAY_COLUMNS), switches(spark, folder))


_SWITCH_STATE_SQL = """
(SELECT s.is_open FROM switch_changes s WHERE s.is_open IS NOT NULL AND s.ts <= {t}
 ORDER BY s.ts DESC, s.change_id DESC LIMIT 1)
"""
_ALLOW_STATE_SQL = """
(SELECT a.op FROM allow_list_changes a WHERE a.op IS NOT NULL AND a.id = {k} AND a.ts <= {t}
 ORDER BY a.ts DESC, a.change_id DESC LIMIT 1)
"""

SWITCH_GATE_SQL = f"""
SELECT pay_id, order_id, payment, source, ts FROM payments p
WHERE coalesce({_SWITCH_STATE_SQL.format(t='p.ts')}, true)
"""


def allow_list_filter(spark: SparkSession, folder: str) -> DataFrame:
    return rules.allow_list_filter(payments(spark, folder).select(*PAY_COLUMNS), allow_changes(spark, folder), "order_id")


ALLOW_LIST_FILTER_SQL = f"""
SELECT pay_id, order_id, payment, source, ts FROM payments p
WHERE coalesce({_ALLOW_STATE_SQL.format(k='p.order_id', t='p.ts')}, false)
"""


def gated_payments(spark: SparkSession, folder: str) -> DataFrame:
    return rules.two_level_gate(
        payments(spark, folder).select(*PAY_COLUMNS), switches(spark, folder), allow_changes(spark, folder), "order_id"
    )


def payment_two_level_gate(spark: SparkSession, folder: str) -> DataFrame:
    return gated_payments(spark, folder)


_GATED_SQL = f"""
SELECT pay_id, order_id, payment, source, ts FROM payments p
WHERE coalesce({_SWITCH_STATE_SQL.format(t='p.ts')}, true)
  AND coalesce({_ALLOW_STATE_SQL.format(k='p.order_id', t='p.ts')}, false)
"""

PAYMENT_TWO_LEVEL_GATE_SQL = _GATED_SQL


def gated_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_payments(gated_payments(spark, folder))


GATED_RECONCILE_SQL = _unmatched_sql(_GATED_SQL)


def log_switch_gate_marked(spark: SparkSession, folder: str) -> DataFrame:
    logs = (
        read_table(spark, folder, "process_logs")
        .where(F.col("agent_id").isNotNull() & F.col("unified_time").isNotNull())
        .select("log_seq", "agent_id", "activity", event_time_from_millis("unified_time").alias("event_time"))
    )
    sw = switches(spark, folder)
    passed = rules.switch_gate(logs, sw, "event_time")
    marked = rules.gate_with_markers(
        passed, sw, {"change_id": F.col("change_id"), "event_time": F.col("ts"), "is_open": F.col("is_open")}
    )
    return marked.select("is_marker", "log_seq", "agent_id", "activity", "event_time", "change_id", "is_open")


LOG_SWITCH_GATE_MARKED_SQL = f"""
SELECT false AS is_marker, log_seq, agent_id, activity, make_timestamptz(CAST(unified_time AS BIGINT) * 1000) AS event_time,
       CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS BOOLEAN) AS is_open
FROM process_logs p WHERE agent_id IS NOT NULL AND unified_time IS NOT NULL
  AND coalesce({_SWITCH_STATE_SQL.format(t='make_timestamptz(CAST(p.unified_time AS BIGINT) * 1000)::TIMESTAMPTZ')}, true)
UNION ALL
SELECT true, NULL, NULL, NULL, make_timestamptz(epoch_us(ts)), change_id, is_open FROM switch_changes
"""


# ---------------------------------------------------------------- per-order running state

def payment_histories(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_histories(payments(spark, folder), "order_id", "ts", "pay_id")


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    from tidemark.functions.columns import time_bucket
    from tidemark.functions.scan import running_count as scan_count

    pay = payments(spark, folder)
    return scan_count(pay, ["order_id"], ["ts", "pay_id"], time_bucket("ts", running.HOUR_US), "n").select(
        "pay_id", "order_id", "ts", "n"
    )


_ORDERED = "PARTITION BY order_id ORDER BY ts, pay_id ROWS UNBOUNDED PRECEDING"

RUNNING_COUNT_SQL = f"SELECT pay_id, order_id, ts, count(*) OVER ({_ORDERED}) AS n FROM payments"


def running_history(spark: SparkSession, folder: str) -> DataFrame:
    return payment_histories(spark, folder).select("pay_id", "order_id", "ts", "history")


RUNNING_HISTORY_SQL = f"SELECT pay_id, order_id, ts, list(ts) OVER ({_ORDERED}) AS history FROM payments"


def running_history_ttl(spark: SparkSession, folder: str) -> DataFrame:
    return running.recent_history(payments(spark, folder), "order_id", "ts", "pay_id", ttl_ms=200).select(
        "pay_id", "order_id", "ts", "history"
    )


RUNNING_HISTORY_TTL_SQL = f"""
WITH n AS (SELECT *, row_number() OVER ({_ORDERED}) AS rn FROM payments)
SELECT a.pay_id, a.order_id, a.ts,
       list(b.ts ORDER BY b.rn) AS history
FROM n a JOIN n b ON a.order_id = b.order_id AND b.rn <= a.rn AND epoch_us(a.ts) - epoch_us(b.ts) < 200000
GROUP BY a.order_id, a.rn, a.pay_id, a.ts
"""


def running_latest_by(spark: SparkSession, folder: str) -> DataFrame:
    return running.latest_by_source(payments(spark, folder), "order_id", "ts", "pay_id").select(
        "pay_id", "order_id", "ts", "latest"
    )


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_reduce(payments(spark, folder), "order_id", "ts", "pay_id").select(
        "pay_id", "order_id", "payment_sum", F.col("first_source").alias("source"), F.col("first_done").alias("done"), "max_ts"
    )


RUNNING_REDUCE_SQL = f"""
SELECT pay_id, order_id, CAST(sum(CAST(payment AS DECIMAL(18,2))) OVER ({_ORDERED}) AS DOUBLE) AS payment_sum,
       first(source) OVER ({_ORDERED}) AS source, first(done) OVER ({_ORDERED}) AS done,
       max(ts) OVER ({_ORDERED}) AS max_ts
FROM payments
"""


def running_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payment_histories(spark, folder).select(
        "pay_id", "order_id", "payment_sum", F.col("history").alias("timestamps"), "sources"
    )


RUNNING_SUMMARY_SQL = f"""
SELECT pay_id, order_id, CAST(sum(CAST(payment AS DECIMAL(18,2))) OVER ({_ORDERED}) AS DOUBLE) AS payment_sum,
       list(ts) OVER ({_ORDERED}) AS timestamps,
       coalesce(list(source) FILTER (WHERE source IS NOT NULL) OVER ({_ORDERED}), []) AS sources
FROM payments
"""


def payment_state_profile(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_state(payments(spark, folder), "order_id", "ts", "pay_id", ttl_ms=200).select(
        "pay_id", "order_id", "n", "history", "ttl_history", "latest", "payment_sum", "first_source", "max_ts", "sources"
    )


def payment_amount_mismatch(spark: SparkSession, folder: str, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Matched client and platform notices of one order (within the tolerance) whose amounts
    differ, with the difference client - platform (null when an amount is missing)."""
    pay = payments(spark, folder)
    client = pay.where(F.col("source") == "client").select(
        "order_id", F.col("pay_id").alias("client_pay_id"), F.col("ts").alias("client_ts"), F.col("payment").alias("client_payment"))
    platform = pay.where(F.col("source") == "platform").select(
        "order_id", F.col("pay_id").alias("platform_pay_id"), F.col("ts").alias("platform_ts"), F.col("payment").alias("platform_payment"))
    pairs = reconcile.interval_match(client, platform, "order_id", "client_ts", "platform_ts", tolerance_ms)
    diff = (F.col("client_payment").cast("decimal(18,2)") - F.col("platform_payment").cast("decimal(18,2)")).cast("double")
    return pairs.where(~F.col("client_payment").eqNullSafe(F.col("platform_payment"))).select(
        "order_id", "client_pay_id", "platform_pay_id", "client_payment", "platform_payment", diff.alias("difference")
    )


PAYMENT_AMOUNT_MISMATCH_SQL = """
SELECT c.order_id, c.pay_id AS client_pay_id, p.pay_id AS platform_pay_id, c.payment AS client_payment,
       p.payment AS platform_payment,
       CAST(CAST(c.payment AS DECIMAL(18,2)) - CAST(p.payment AS DECIMAL(18,2)) AS DOUBLE) AS difference
FROM payments c JOIN payments p ON c.order_id = p.order_id
 AND c.source = 'client' AND p.source = 'platform'
 AND epoch_us(p.ts) BETWEEN epoch_us(c.ts) - 500000 AND epoch_us(c.ts) + 500000
WHERE c.payment IS DISTINCT FROM p.payment
"""


# ---------------------------------------------------------------- statements and periods

def payment_daily_statement(spark: SparkSession, folder: str, detail: str | None = None) -> DataFrame:
    """Per UTC day and source: notices and their amount, and how much of both the other source lacks.

    The notices behind it are written to the new folder ``detail``, by default one in the shared checkpoint
    folder; those that the other source lacks are its part ``lacking=true``."""
    sides = payments(spark, folder).where(F.col("source").isin("client", "platform")).dropDuplicates(["pay_id"])
    rows = reconcile.with_unmatched(sides, "order_id", "ts", "source", "client", "platform", TOLERANCE_MS, "lacking")
    detail = detail or scratch_path(spark, "statement")
    rows.select(*PAY_COLUMNS, "lacking").write.partitionBy("lacking").parquet(detail)
    rows = spark.read.schema(f"{PAY_SCHEMA}, lacking boolean").parquet(detail)
    cents = F.coalesce(F.col("payment"), F.lit(0)).cast("decimal(18,2)")

    def totals(of_kind: Column, prefix: str) -> list[Column]:
        amount = F.coalesce(F.sum(F.when(of_kind, cents)).cast("double"), F.lit(0.0))
        return [F.count_if(of_kind).alias(f"{prefix}n"), amount.alias(f"{prefix}amount")]

    day = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 86_400) * 86_400).alias("day_start")
    return rows.groupBy(day, "source").agg(*totals(F.lit(True), ""), *totals(F.col("lacking"), "unmatched_"))


PAYMENT_DAILY_STATEMENT_SQL = """
WITH once AS (SELECT DISTINCT ON (pay_id) * FROM payments WHERE source IN ('client', 'platform')),
flagged AS (SELECT *, NOT EXISTS (FROM once o WHERE o.order_id = p.order_id AND o.source <> p.source
                                  AND abs(epoch_us(o.ts) - epoch_us(p.ts)) <= 500000) AS lacking FROM once p)
SELECT to_timestamp(epoch_us(ts) // 86400000000 * 86400), source, count(*),
       CAST(coalesce(sum(CAST(payment AS DECIMAL(18, 2))), 0) AS DOUBLE), count(*) FILTER (lacking),
       CAST(coalesce(sum(CAST(payment AS DECIMAL(18, 2))) FILTER (lacking), 0) AS DOUBLE)
FROM flagged GROUP BY 1, 2
"""


def allow_list_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The unbroken periods in which each order id was allowed; an open one has no end."""
    changes = allow_changes(spark, folder).where(F.col("op").isNotNull())
    states = changes.groupBy("id", "ts").agg(F.max_by("op", "change_id").alias("op"))
    in_time = Window.partitionBy("id").orderBy("ts")
    turns = states.withColumn("before", F.coalesce(F.lag("op").over(in_time), F.lit(False))).where("op != before")
    return turns.withColumn("allowed_to", F.lead("ts").over(in_time)).where("op").select(
        "id", F.col("ts").alias("allowed_from"), "allowed_to"
    )


ALLOW_LIST_PERIODS_SQL = """
WITH states AS (SELECT id, ts, arg_max(op, change_id) AS op FROM allow_list_changes WHERE op IS NOT NULL GROUP BY 1, 2),
turns AS (SELECT * FROM states QUALIFY op <> coalesce(lag(op) OVER (PARTITION BY id ORDER BY ts), false)),
ends AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM turns)
SELECT id, ts, until FROM ends WHERE op
"""


def gate_daily_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and outcome of the payment gates: notices and their amount, so that what each rule held back
    can be read off."""
    rows = payments(spark, folder).dropDuplicates(["pay_id"])
    judged = rules.gate_outcome(rows, switches(spark, folder), allow_changes(spark, folder), "order_id")
    day = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 86_400) * 86_400).alias("day_start")
    amount = F.sum(F.coalesce(F.col("payment"), F.lit(0)).cast("decimal(18,2)")).cast("double")
    return judged.groupBy(day, "outcome").agg(F.count("*").alias("n"), amount.alias("amount"))


GATE_DAILY_STATEMENT_SQL = """
WITH once AS (SELECT DISTINCT ON (pay_id) order_id, payment, epoch_us(ts) AS us FROM payments),
s AS (SELECT epoch_us(ts) AS us, arg_max(is_open, change_id) AS is_open FROM switch_changes WHERE is_open IS NOT NULL GROUP BY 1),
a AS (SELECT id, epoch_us(ts) AS us, arg_max(op, change_id) AS op FROM allow_list_changes WHERE op IS NOT NULL GROUP BY 1, 2),
j AS (SELECT p.us, p.payment, CASE WHEN NOT coalesce(s.is_open, true) THEN 'closed' WHEN a.op IS NULL THEN 'unlisted'
                                   WHEN a.op THEN 'passed' ELSE 'removed' END AS outcome
      FROM once p ASOF LEFT JOIN s ON p.us >= s.us ASOF LEFT JOIN a ON p.order_id = a.id AND p.us >= a.us)
SELECT make_timestamptz(CAST(floor(us / 86400000000) AS BIGINT) * 86400000000) AS day_start, outcome, count(*) AS n,
       CAST(sum(CAST(coalesce(payment, 0) AS DECIMAL(18, 2))) AS DOUBLE) AS amount
FROM j GROUP BY 1, 2
"""
