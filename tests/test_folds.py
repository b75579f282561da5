"""Mergeable aggregates against plain loops, however the rows are ordered and split."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import EPOCH_2024, ms
from tidemark.functions import folds
from tidemark.functions.folds import Fold, fold, quantiles
from tidemark.operators.running import latest_by_source
from tidemark.plans import logs

PAYMENTS = "pay_id long, order_id long, payment double, source string, ts timestamp, latest_note string"


def made_payments(n, orders, span_ms, seed):
    rng = random.Random(seed)
    return [
        (i, rng.choice(orders), rng.choice([None, 1.5, 2.0, float(i)]), rng.choice([None, "client", "platform", "bank"]),
         ms(rng.randrange(span_ms)), "x")
        for i in range(n)
    ]


@pytest.mark.parametrize("width_s,parts", [(3600, 3), (10, 1), (1, 7)])
def test_latest_by_source_across_time_buckets(spark, width_s, parts):
    rows = made_payments(600, [1, 2, 3, None], 100_000, 7)
    df = spark.createDataFrame(rows, PAYMENTS).repartition(parts)
    got = latest_by_source(df, "order_id", "ts", "pay_id", width_us=width_s * 1_000_000)
    assert got.columns == [*df.columns, "latest"]
    found = {r["pay_id"]: (r["latest"], r["ts"], r["payment"]) for r in got.collect()}
    state = defaultdict(dict)
    for pay_id, order, payment, source, ts, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        if source is not None:
            state[order][source] = payment
        assert found.pop(pay_id) == (state[order], ts, payment)
    assert not found


def test_every_split_gives_the_same_aggregate(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", None]), rng.choice([0.0, None, rng.lognormvariate(4, 3)])) for _ in range(3000)]
    kind = "struct<n: bigint, q50: double, q95: double, q99: double>"
    seen = set()
    for parts in (1, 5, 16):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "k string, v double").repartition(parts)
        seen.add(tuple(sorted(fold(df, ["k"], ["v"], quantiles([50, 95, 99]), kind).collect(), key=str)))
    (found,) = seen
    for key, got in found:
        values = sorted(v for k, v in rows if k == key and v is not None)
        assert got["n"] == len(values)
        for p in (50, 95, 99):
            exact = values[-(-p * len(values) // 100) - 1]
            assert abs(got[f"q{p}"] - exact) <= 0.00501 * exact


def test_states_are_handed_on_when_there_are_many(monkeypatch):
    monkeypatch.setattr(folds, "STATES_PER_TASK", 2)
    total = Fold(int, lambda s, row: s + row[0], lambda a, b: a + b, lambda s: s)

    class Rows:
        """Runs the task's function in this process, where the small limit holds."""

        schema = {"k": folds.T.StructField("k", folds.T.LongType())}

        def select(self, *names):
            return self

        def mapInArrow(self, run, schema):
            batch = folds.pa.RecordBatch.from_pydict({"k": [1, 2, 3, 1, 2, 3], "v": [1, 2, 3, 4, 5, 6]})
            return [row for part in run(iter([batch])) for row in part.to_pylist()]

    found = [(r["k"], folds.pickle.loads(r[folds.STATE])) for r in folds._partial_states(Rows(), ["k"], ["v"], total)]
    assert found == [(1, 1), (2, 2), (3, 3), (1, 4), (2, 5), (3, 6)]


def test_one_group_of_all_rows(spark):
    total = Fold(int, lambda s, row: s + row[0], lambda a, b: a + b, lambda s: s)
    df = spark.range(1000).repartition(6)
    assert fold(df, [], ["id"], total, "bigint", "total").collect()[0]["total"] == 499_500
    assert fold(df.limit(0), [], ["id"], total, "bigint", "total").count() == 0


def test_agent_delays(spark, tmp_path):
    rows = [(i, "a", EPOCH_2024 + 10 * i, ms(10 * i + 100 * i)) for i in range(1, 101)] + [
        (200, "b", EPOCH_2024 + 500, ms(0)), (201, None, EPOCH_2024, ms(5)), (202, "b", 1_704_067_200, ms(5)), (203, "b", None, ms(5)),
        (1, "a", EPOCH_2024 + 10, ms(110)),
    ]
    table = spark.createDataFrame(rows, "log_seq long, agent_id string, unified_time long, arrival_ts timestamp")
    table.withColumn("unified_time", F.col("unified_time").cast("decimal(38,0)")).write.parquet(f"{tmp_path}/process_logs.parquet")
    got = {r["agent_id"]: tuple(r)[1:] for r in logs.agent_delay_quantiles(spark, str(tmp_path)).collect()}
    assert got["b"] == (1, 0.0, 0.0, 0.0)
    assert got["a"] == (100, *(pytest.approx(v, rel=0.006) for v in (5000, 9500, 9900))) and len(got) == 2
