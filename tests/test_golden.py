"""Small hand-built inputs with results worked out by hand.

Times are milliseconds after 2024-01-01 UTC (see ``tests.helpers.ms``)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import ms
from tidemark.operators import layout, reconcile, rules, running, text, transforms, windows
from tidemark.plans import payments

DETECTORS = [
    ("left", "10001", False, 50, 0), ("left", "10001", True, 60, 100),
    ("left", "10002", False, 40, 200), ("left", "10002", True, 55, 290),
    ("right", "10001", True, 55, 20), ("right", "10001", True, 70, 80),
    ("right", "10002", True, 55, 250), ("right", "10002", True, 55, 280),
]


def offsets(rows, *cols):
    """Replace fixture timestamps by their millisecond offsets."""
    base = ms(0)
    out = []
    for r in rows:
        out.append(tuple(int((getattr(r, c) - base).total_seconds() * 1000) if hasattr(getattr(r, c), "year") else getattr(r, c) for c in cols))
    return sorted(out, key=str)


PAYMENTS_A = [(10001, 120.85, "client", 0), (10001, 120.85, "platform", 200), (10002, 5613.06, "platform", 800),
              (10002, 5613.06, "client", 1000), (10004, 560.08, "platform", 1500), (10003, 450.55, "client", 2000),
              (10009, 42.01, "platform", 2000)]


def payments_df(spark, rows):
    data = [(i + 1, o, p, True, s, ms(t)) for i, (o, p, s, t) in enumerate(rows)]
    return spark.createDataFrame(data, "pay_id long, order_id long, payment double, done boolean, source string, ts timestamp")


def test_reconciliation(spark):
    pay = payments_df(spark, PAYMENTS_A)
    pairs = offsets(payments.match_sides(pay).collect(), "order_id", "client_ts", "platform_ts")
    assert pairs == sorted([(10001, 0, 200), (10002, 1000, 800)], key=str)
    assert sorted(r.order_id for r in payments.unmatched_payments(pay).collect()) == [10003, 10004, 10009]
    parity = offsets(reconcile.reconcile_parity(pay, "order_id", "ts", 500).collect(), "order_id", "deadline")
    assert parity == sorted([(10003, 2500), (10004, 2000), (10009, 2500)], key=str)


def test_reconcile_edge_cases(spark):
    rows = [(1, 1.0, "client", 0), (1, 1.0, "platform", 500),  # exactly 500 ms apart: a match
            (2, 1.0, "client", 0), (2, 1.0, "client", 100),  # one side twice: both unmatched
            (3, 1.0, "platform", 0), (3, 1.0, "client", 501)]  # 501 ms apart: both unmatched
    got = sorted((r.order_id, r.source) for r in payments.unmatched_payments(payments_df(spark, rows)).collect())
    assert got == [(2, "client"), (2, "client"), (3, "client"), (3, "platform")]


PAYMENTS_B = [(10001, 120.85, "client", 0), (10001, 120.85, "platform", 200), (10002, 5613.06, "platform", 700),
              (10002, 5613.06, "client", 1000), (10004, 560.08, "platform", 1500), (10003, 450.55, "client", 2000),
              (10009, 42.01, "platform", 2000)]


def test_gates(spark):
    pay = payments_df(spark, PAYMENTS_B).select(*payments.PAY_COLUMNS)
    switches = spark.createDataFrame(
        [(i, ms(t), o) for i, (t, o) in enumerate([(0, True), (300, False), (900, True), (1200, False), (1800, True)])],
        "change_id long, ts timestamp, is_open boolean")
    allow = spark.createDataFrame(
        [(i, k, o, ms(t)) for i, (k, o, t) in enumerate([(10001, True, 0), (10002, True, 0), (10003, False, 0), (10004, True, 100), (10009, False, 500)])],
        "change_id long, id long, op boolean, ts timestamp")
    j7 = offsets(rules.switch_gate(pay, switches).collect(), "order_id", "ts")
    assert j7 == sorted([(10001, 0), (10001, 200), (10002, 1000), (10003, 2000), (10009, 2000)], key=str)
    j9 = offsets(rules.allow_list_filter(pay, allow, "order_id").collect(), "order_id", "ts")
    assert j9 == sorted([(10001, 0), (10001, 200), (10002, 700), (10002, 1000), (10004, 1500)], key=str)
    j10 = offsets(rules.two_level_gate(pay, switches, allow, "order_id").collect(), "order_id", "ts")
    assert j10 == sorted([(10001, 0), (10001, 200), (10002, 1000)], key=str)


def test_gate_removal_and_readd(spark):
    pay = payments_df(spark, [(7, 1.0, "client", t) for t in (50, 150, 250, 350)]).select(*payments.PAY_COLUMNS)
    allow = spark.createDataFrame(
        [(1, 7, True, ms(100)), (2, 7, False, ms(200)), (3, 7, None, ms(250)), (4, 7, True, ms(300))],
        "change_id long, id long, op boolean, ts timestamp")
    got = offsets(rules.allow_list_filter(pay, allow, "order_id").collect(), "ts")
    assert got == sorted([(150,), (350,)], key=str)


def test_running_state(spark):
    pay = payments_df(spark, PAYMENTS_B)
    out = {(r.order_id, r.n): r for r in running.running_state(pay, "order_id", "ts", "pay_id", ttl_ms=200).collect()}
    second = out[(10001, 2)]
    assert [int((t - ms(0)).total_seconds() * 1000) for t in second.history] == [0, 200]
    assert [int((t - ms(0)).total_seconds() * 1000) for t in second.ttl_history] == [200]
    assert second.latest == {"client": 120.85, "platform": 120.85}
    assert second.payment_sum == 241.70 and second.first_source == "client"
    assert second.sources == ["client", "platform"]
    other = out[(10002, 2)]
    assert other.payment_sum == 11226.12 and other.first_source == "platform"
    assert [int((t - ms(0)).total_seconds() * 1000) for t in other.ttl_history] == [1000]


def test_running_max_compare_orders(spark):
    def run(left_ts, right_ts):
        left = spark.createDataFrame([(i, v, ms(t)) for i, (v, t) in enumerate(zip([1, 3, 5, 7], left_ts))], "seq long, val int, ts timestamp")
        right = spark.createDataFrame([(10 + i, v, ms(t)) for i, (v, t) in enumerate(zip([100, 200, 600, 700], right_ts))], "seq long, val long, ts timestamp")
        return sorted((r.m, r.verdict, r.val) for r in running.running_max_compare(left, right, "ts", "seq", "val").collect())

    assert run([0, 1, 2, 3], [4, 5, 6, 7]) == [(700, "<=", 700), (700, ">", 100), (700, ">", 200), (700, ">", 600)]
    assert run([0, 2, 4, 6], [1, 3, 5, 7]) == [(100, "<=", 100), (300, ">", 200), (500, "<=", 600), (700, "<=", 700)]
    assert run([4, 5, 6, 7], [0, 1, 2, 3]) == [(0, "<=", 100), (0, "<=", 200), (0, "<=", 600), (0, "<=", 700)]


def test_tokenize_java_split(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, " a  b  "), (3, ""), (4, "  "), (5, "\ta b\t")], "line_id long, value string")
    got = {}
    for r in text.tokenize(lines).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    assert [w for _, w in sorted(got[1])] == ["a", "b", "a"]
    assert [w for _, w in sorted(got[2])] == ["", "a", "", "b"]
    assert [w for _, w in sorted(got[3])] == [""]
    assert 4 not in got
    assert [w for _, w in sorted(got[5])] == ["\ta", "b\t"]
    counts = {(r.line_id, r.pos): r["count"] for r in text.word_count_running(text.tokenize(lines)).collect()}
    assert counts[(1, 1)] == 1 and counts[(1, 3)] == 2 and counts[(2, 2)] == 3


def _numbered(spark, n):
    df = spark.createDataFrame([("k", i, ms(i)) for i in range(1, n + 1)], "agent_id string, log_seq long, event_time timestamp")
    return df, windows.number_rows(df, ["agent_id"], ["event_time", "log_seq"], F.lit(0))


def test_count_windows(spark):
    df, numbered = _numbered(spark, 22)
    tumbling = sorted((r.first_seq, r.last_seq) for r in windows.count_tumbling(numbered, ["agent_id"], 5, "log_seq", "agent_id").collect())
    assert tumbling == [(1, 5), (6, 10), (11, 15), (16, 20)]
    totals = df.groupBy("agent_id").agg(F.count(F.lit(1)).alias("total"))
    sliding = sorted((r.row_no, r.n) for r in windows.count_sliding(numbered, totals, ["agent_id"], 5, 3, "agent_id").collect())
    assert sliding == [(3, 3), (6, 5), (9, 5), (12, 5), (15, 5), (18, 5), (21, 5)]


def test_early_fire_and_every_n(spark):
    df = spark.createDataFrame([("k", i, ms(i), f"{i % 10}") for i in range(1, 23)], "agent_id string, log_seq long, event_time timestamp, activity string")
    win = df.withColumn("window_start", F.lit(ms(0)))
    fired = sorted((r.row_k, r.activities) for r in windows.early_fire_purge(win, ["agent_id"], "event_time", "log_seq", "activity").collect())
    assert [k for k, _ in fired] == list(range(11, 22))
    assert fired[0][1] == "12345678901" and fired[-1][1] == "123456789012345678901"
    every = sorted((r.row_k, len(r.activities)) for r in windows.emit_every_n(win, ["agent_id"], "event_time", "log_seq", "activity", 5).collect())
    assert every == [(5, 5), (10, 10), (15, 15), (20, 20)]


def test_sessions_share_exact_gap(spark):
    df = spark.createDataFrame([("a", ms(t)) for t in (0, 2000, 4001, 4001, 10000)], "agent_id string, ts timestamp")
    got = sorted((int((r.session_start - ms(0)).total_seconds() * 1000), int((r.session_end - ms(0)).total_seconds() * 1000), r.n)
                 for r in windows.sessions(df, ["agent_id"], "ts", 2).collect())
    assert got == [(0, 4000, 2), (4001, 6001, 2), (10000, 12000, 1)]


def test_layouts(spark):
    nums = spark.createDataFrame([(i,) for i in range(20)], "v long")
    for n, sizes in ((3, [7, 7, 6]), (5, [4] * 5)):
        placed = layout.custom_modulo(nums, n, "v")
        assert sorted(r["count"] for r in placed.groupBy("part").count().collect()) == sorted(sizes)
        assert placed.where(F.col("part") != F.pmod("v", F.lit(n))).count() == 0
    assert layout.replicate(nums, 3).count() == 60
    balanced = layout.balanced(nums.repartition(3), 8)
    sizes = [r["count"] for r in balanced.groupBy("part").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 20
    assert layout.single(nums.repartition(4)).rdd.getNumPartitions() == 1
    assert layout.resize(nums.repartition(6), 2).rdd.getNumPartitions() == 2


def test_log_fixture_counts(spark):
    rows = [("process_create", Decimal(1645327532920), "660fa076-cb11-41e7-b855-c6b3f8b0cd3c", "6152873b378feae2"),
            ("process_exit", Decimal(1645327532921), "266a608b-ad53-4b64-a3b9-ca1889c8cac3", "6152873b378feae2")] * 3
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "log_seq long, activity string, unified_time decimal(38,0), process_global_uid string, agent_id string")
    assert transforms.filter_equals(df, "activity", "process_create").count() == 3
    assert transforms.flatten_fields(df, "log_seq", ["activity", "agent_id", "process_global_uid", "unified_time"]).count() == 24
    flat = transforms.flatten_fields(df, "log_seq", ["unified_time"]).first()
    assert flat.value == "1645327532920"
    counts = running.keyed_running_count(df, ["activity", "agent_id"], ["log_seq"], F.lit(0)).groupBy("activity").agg(
        F.sort_array(F.collect_list("count")).alias("c")).collect()
    assert all(r.c == [1, 2, 3] for r in counts)
    bucketed = transforms.bucket_by_number(
        spark.createDataFrame([("0.5",), ("12e3",), ("abc",), (" 1",), ("1d",), ("99999999999",), ("-0.9",)], "agent_id string"), "agent_id", 3)
    assert [r.bucket for r in bucketed.collect()] == [1, 36000, None, None, None, 2147483647, -2]


def test_window_top_n_ties(spark):
    counts = spark.createDataFrame([(ms(0), "b", 2), (ms(0), "a", 2), (ms(0), "c", 5), (ms(0), "d", 1)],
                                   "window_start timestamp, agent_id string, n long")
    from tidemark.operators import ranking
    top = sorted((r["rank"], r.agent_id) for r in ranking.top_n(counts, "agent_id", 3).collect())
    assert top == [(1, "c"), (2, "a"), (3, "b")]
    asc = ranking.ranking_ascending(counts.withColumn("window_end", F.lit(ms(1))), "agent_id").first().ranking
    assert [(e.agent_id, e.n) for e in asc] == [("d", 1), ("a", 2), ("b", 2), ("c", 5)]


def test_log_decoding_and_rejects(spark):
    from tidemark.sources import messages

    # made-up bus messages, including broken ones, for the test
    values = ['{"Activity":"x","activity":"y"}', '{"ACTIVITY":"z"}', '{"activity":"\\u00e9","unified_time":"12.5"}',
              '{"activity":"a","unified_time":1.5e3,"tags":["p"],"n":1}', '{"activity":null,"pguid":5}',
              '[{"activity":"q"}]', '{"activity":"tr', 'plain text', '', None, '"str"']
    df = spark.createDataFrame([("t", 0, i, None, v, None) for i, v in enumerate(values)],
                               "topic string, kafka_partition int, msg_offset long, msg_key string, value string, msg_ts timestamp")
    typed = {r.msg_offset: (r.activity, r.unified_time, r.process_global_uid) for r in messages.decode_logs(df).collect()}
    assert typed == {0: ("y", None, None), 1: (None, None, None), 2: ("é", Decimal(13), None),
                     3: ("a", Decimal(1500), None), 4: (None, None, "5")}
    assert sorted(r.msg_offset for r in messages.rejects(df).collect()) == [5, 6, 7, 8, 9, 10]


def test_running_word_count_is_independent_of_bucket_size(spark, data_dir):
    from tidemark.plans import text as text_jobs

    tokens = text.tokenize(text_jobs.lines(spark, f"{data_dir}/sf0.001"))
    fine = text.word_count_running(tokens, lines_per_bucket=2).collect()
    coarse = text.word_count_running(tokens).collect()
    assert sorted(map(tuple, fine)) == sorted(map(tuple, coarse))
