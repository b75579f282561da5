"""Property tests: the scalable forms (bucketed scans, joins, as-of lookups, sessions,
timers) agree with plain Python loops on small random inputs with ties, copies and nulls."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import ms
from tidemark.functions.asof import asof_state
from tidemark.functions.columns import time_bucket
from tidemark.functions.rangejoin import range_anti_join, range_join
from tidemark.functions.scan import running_count, running_max
from tidemark.functions.sessions import sessionize
from tidemark.operators import reconcile, running

SETTINGS = settings(max_examples=8, deadline=None)
times = st.integers(min_value=0, max_value=5000)
small_keys = st.sampled_from(["a", "b", "c"])
WIDTH_US = 700_000  # a bucket width that does not divide the fixture spacing


@SETTINGS
@given(st.lists(st.tuples(small_keys, times, st.integers(0, 3)), min_size=1, max_size=40))
def test_running_count_matches_loop(spark, rows):
    df = spark.createDataFrame([(k, ms(t), s) for k, t, s in rows], "k string, ts timestamp, s int")
    got = Counter((r.k, r.ts, r.s, r.n) for r in running_count(df, ["k"], ["ts", "s"], time_bucket("ts", WIDTH_US)).collect())
    want = Counter()
    for k in {r[0] for r in rows}:
        ordered = sorted((t, s) for kk, t, s in rows if kk == k)
        for i, (t, s) in enumerate(ordered, 1):
            want[(k, ms(t), s, i)] += 1
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(times, st.integers(0, 1), st.one_of(st.none(), st.integers(-5, 9))), min_size=1, max_size=40))
def test_running_max_matches_loop(spark, rows):
    rows = [(t, i, side, v) for i, (t, side, v) in enumerate(rows)]
    df = spark.createDataFrame([(ms(t), i, v) for t, i, _s, v in rows], "ts timestamp, seq long, v int")
    got = {r.seq: r.m for r in running_max(df, [], F.col("v"), ["ts", "seq"], time_bucket("ts", WIDTH_US), "m", include_current=False).collect()}
    best = None
    for t, i, _s, v in sorted(rows):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


@SETTINGS
@given(
    st.lists(st.tuples(small_keys, times), min_size=0, max_size=25),
    st.lists(st.tuples(small_keys, times, st.one_of(st.none(), st.booleans())), min_size=0, max_size=15),
)
def test_asof_state_matches_loop(spark, data, changes):
    d = spark.createDataFrame([(i, k, ms(t)) for i, (k, t) in enumerate(data)], "rid long, k string, ts timestamp")
    c = spark.createDataFrame([(i, k, ms(t), s) for i, (k, t, s) in enumerate(changes)], "cid long, ck string, cts timestamp, s boolean")
    out = asof_state(d, c, "ts", "cts", "s", "state", ["k"], ["ck"], ["cid"], F.lit(False), width_us=WIDTH_US)
    got = {r.rid: r.state for r in out.collect()}
    for i, (k, t) in enumerate(data):
        applicable = [(ct, cid, s) for cid, (ck, ct, s) in enumerate(changes) if ck == k and ct <= t and s is not None]
        assert got[i] == (max(applicable)[2] if applicable else False)


@SETTINGS
@given(st.lists(st.tuples(small_keys, times), max_size=20), st.lists(st.tuples(small_keys, times), max_size=20),
       st.booleans())
def test_range_join_and_anti_join_match_loops(spark, left, right, inclusive):
    lo, hi = -300_000, 300_000
    l = spark.createDataFrame([(i, k, ms(t)) for i, (k, t) in enumerate(left)], "lid long, k string, lt timestamp")
    r = spark.createDataFrame([(i, k, ms(t)) for i, (k, t) in enumerate(right)], "rid long, k string, rt timestamp")

    def hit(lt, rt):
        d = (rt - lt) * 1000
        return lo <= d <= hi if inclusive else lo < d < hi

    pairs = Counter((x.lid, x.rid) for x in range_join(l, r, ["k"], "lt", "rt", lo, hi, inclusive, inclusive, WIDTH_US).collect())
    want = Counter((i, j) for i, (k, t) in enumerate(left) for j, (k2, t2) in enumerate(right) if k == k2 and hit(t, t2))
    assert pairs == want
    alone = sorted(x.lid for x in range_anti_join(l, r, ["k"], "lt", "rt", lo, hi, inclusive, inclusive, WIDTH_US).collect())
    assert alone == sorted(i for i, (k, t) in enumerate(left) if not any(k == k2 and hit(t, t2) for k2, t2 in right))


@SETTINGS
@given(st.lists(st.tuples(small_keys, st.integers(0, 20_000)), min_size=1, max_size=30))
def test_sessions_match_loop(spark, rows):
    df = spark.createDataFrame([(k, ms(t)) for k, t in rows], "k string, ts timestamp")
    got = Counter((r.k, r.session_start, r.session_end, r.n) for r in sessionize(df, ["k"], "ts", "2 seconds", 2_000_000, width_us=3_000_000).collect())
    want = Counter()
    for k in {r[0] for r in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > 2000:
                want[(k, ms(start), ms(last + 2000), n)] += 1
                start, n = t, 0
            last, n = t, n + 1
        want[(k, ms(start), ms(last + 2000), n)] += 1
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 3000)), min_size=1, max_size=25))
def test_reconcile_parity_matches_timer_loop(spark, rows):
    df = spark.createDataFrame([(o, ms(t)) for o, t in rows], "order_id long, ts timestamp")
    got = Counter((r.order_id, r.deadline) for r in reconcile.reconcile_parity(df, "order_id", "ts", 500).collect())
    want = Counter()
    for o in {r[0] for r in rows}:
        ts = sorted(t for oo, t in rows if oo == o)
        deadlines = sorted({t + 500 for t in ts})
        prev = None
        for d in deadlines:
            count = sum(1 for t in ts if t <= d and (prev is None or t > prev))
            if count % 2:
                want[(o, ms(d))] += 1
            prev = d
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(times, st.one_of(st.none(), times)), min_size=1, max_size=30))
def test_watermark_audit_matches_loop(spark, rows):
    df = spark.createDataFrame([(i, ms(a), None if e is None else ms(e)) for i, (a, e) in enumerate(rows)],
                               "log_seq long, arrival_ts timestamp, event_time timestamp")
    got = {r.log_seq: (r.watermark, r.is_late) for r in running.watermark_audit(df, "event_time", "arrival_ts", "log_seq", 2000).collect()}
    seen = None
    for a, i, e in sorted((a, i, e) for i, (a, e) in enumerate(rows)):
        wm = None if seen is None else ms(seen - 2001)
        late = None if (wm is None or e is None) else ms(e) <= wm
        assert got[i] == (wm, late)
        if e is not None:
            seen = e if seen is None else max(seen, e)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 2000),
                          st.one_of(st.none(), st.sampled_from(["client", "platform", "bank"])),
                          st.one_of(st.none(), st.sampled_from([1.25, 2.5, 10.0]))), min_size=1, max_size=20))
def test_latest_by_source_matches_loop(spark, rows):
    data = [(i, o, p, True, s, ms(t)) for i, (o, t, s, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "pay_id long, order_id long, payment double, done boolean, source string, ts timestamp")
    got = {r.pay_id: r.latest for r in running.running_state(df, "order_id", "ts", "pay_id").collect()}
    for o in {r[0] for r in rows}:
        latest = {}
        for t, i, s, p in sorted((t, i, s, p) for i, (oo, t, s, p) in enumerate(rows) if oo == o):
            if s is not None:
                latest[s] = p
            assert got[i] == latest


@SETTINGS
@given(st.lists(st.tuples(small_keys, times, st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=40))
def test_running_sum_matches_loop(spark, rows):
    from tidemark.functions.scan import running_sum

    df = spark.createDataFrame([(i, k, ms(t), v) for i, (k, t, v) in enumerate(rows)], "i long, k string, ts timestamp, v long")
    got = {r.i: r.s for r in running_sum(df, ["k"], F.col("v"), ["ts", "i"], time_bucket("ts", WIDTH_US), "s").collect()}
    for k in {r[0] for r in rows}:
        total = None
        for t, i, v in sorted((t, i, v) for i, (kk, t, v) in enumerate(rows) if kk == k):
            if v is not None:
                total = v if total is None else total + v
            assert got[i] == total


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.one_of(st.none(), times),
                          st.sampled_from([None, "client", "platform", "bank"])), min_size=1, max_size=30))
def test_reconcile_matches_loop(spark, rows):
    data = [(i, o, None if t is None else ms(t), s) for i, (o, t, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "i long, order_id long, ts timestamp, source string")
    flagged = reconcile.with_unmatched(df, "order_id", "ts", "source", "client", "platform", 500, "alone", width_us=WIDTH_US)
    got = {r.i: r.alone for r in flagged.collect()}

    def near(a, b):
        return None not in (a[0], a[1], b[1]) and a[0] == b[0] and abs(a[1] - b[1]) <= 500

    sides = {i: r for i, r in enumerate(rows) if r[2] in ("client", "platform")}
    assert got == {i: not any(r[2] != o[2] and near(r, o) for o in sides.values()) for i, r in sides.items()}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 2000)), min_size=1, max_size=30))
def test_recent_history_matches_loop(spark, rows):
    df = spark.createDataFrame([(i, o, ms(t)) for i, (o, t) in enumerate(rows)], "pay_id long, order_id long, ts timestamp")
    found = running.recent_history(df, "order_id", "ts", "pay_id", ttl_ms=200, width_us=WIDTH_US)
    got = {r.pay_id: r.history for r in found.collect()}
    for i, (o, t) in enumerate(rows):
        assert got[i] == [ms(u) for u, j in sorted((u, j) for j, (p, u) in enumerate(rows) if p == o) if (u, j) <= (t, i) and t - u < 200]
