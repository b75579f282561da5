"""Alarm notices against a plain loop over the alarms of each detector."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.helpers import ms
from tidemark.operators.notices import notice_function, notices


def plain(rows, quiet_ms):
    found = []
    for key in {r[1] for r in rows}:
        start, n, top = None, 0, None
        for _, _, at, value in sorted((r for r in rows if r[1] == key), key=lambda r: r[2]):
            if start is None or at - start >= quiet_ms:
                found.append((key, start, n, top))
                start, n, top = at, 0, None
            n, top = n + 1, max((v for v in (top, value) if v is not None), default=None)
        found.append((key, start, n, top))
    return Counter((k, ms(s), n, t) for k, s, n, t in found if n)


@pytest.mark.parametrize("spread_ms,width_us", [(2_000, 100_000), (60_000, 3_600_000_000)])
def test_notices_equal_plain_loop(spark, spread_ms, width_us):
    """Long runs of alarms also cross the borders of time buckets."""
    rng = random.Random(spread_ms)
    rows = [(i, rng.choice("aab"), rng.randrange(spread_ms), rng.choice([None, *range(50)])) for i in range(400)]
    df = spark.createDataFrame([(i, k, ms(t), v) for i, k, t, v in rows], "id long, detector string, ts timestamp, value int")
    got = notices(df.repartition(5), "detector", "ts", "id", "value", 150, width_us)
    assert got.columns == ["detector", "notice_at", "n", "max_value"]
    assert Counter(map(tuple, got.collect())) == plain(rows, 150)


def test_rows_come_in_order_from_sql(spark):
    """Many more rows than a batch holds, dealt out at random."""
    spark.udtf.register("notices", notice_function(1000, "bigint", "bigint"))
    spark.sql("SELECT 1L AS k, timestamp_millis(id) AS ts, id AS v FROM range(30000)").repartition(8).createOrReplaceTempView("alarms")
    rows = spark.sql("SELECT n, max_value FROM notices(TABLE(alarms) PARTITION BY k ORDER BY ts) ORDER BY notice_at").collect()
    assert [tuple(r) for r in rows] == [(1000, 1000 * i + 999) for i in range(30)]
