"""Odd input that must neither be misread nor lost; all messages and payments are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import asof, columns
from tidemark.functions.scan import first_row_values, running_count, running_max, running_sum
from tidemark.operators import windows as operators
from tidemark.plans import payments
from tidemark.sources import messages
from tidemark.streaming import ingest

MESSAGE = "topic string, kafka_partition int, msg_offset long, msg_key string, value string, msg_ts timestamp"
START = dt.datetime(2024, 3, 1)


def test_only_single_json_objects_are_decoded(spark):
    good = ['{"activity":"x"}', ' {"activity" : "x", "other": [1, {"a": 2}]} ', '{"pguid":null}', "{}"]
    bad = [
        None, "", " ", "null", "1", '"text"', "[]", '[{"activity":"x"}]', "{'activity':'x'}", '{"activity":"x"} trailing',
        '{"activity":"a"}],"x":[1', '{"activity":"a"}]}', '{"activity":"a"}}', '{"activity":"a"},"x":1', '{"activity":"a"},"x"',
        '{"activity":"x"}{"activity":"y"}', '{"activity":"x"},{"activity":"y"}', '{"activity":NaN}', '{"activity":"x"', "plain",
    ]
    rows = spark.createDataFrame([("t", 0, i, None, v, START) for i, v in enumerate(good + bad)], MESSAGE)
    assert [r["activity"] for r in messages.decode_logs(rows).orderBy("msg_offset").collect()] == ["x", "x", None, None]
    assert sorted(r["msg_offset"] for r in messages.rejects(rows).collect()) == list(range(len(good), len(good + bad)))


def test_only_numbers_and_digits_are_times(spark):
    times = {"5": 5, "1.5": 2, "1.7e3": 1700, '"123"': 123, '" 123 "': None, '"1e3"': None, '"x"': None, "null": None, "[1]": None, "true": None}
    values = ['{"unified_time": %s}' % t for t in times]
    rows = spark.createDataFrame([("t", 0, i, None, v, START) for i, v in enumerate(values)], MESSAGE)
    assert [r["unified_time"] for r in messages.decode_logs(rows).orderBy("msg_offset").collect()] == list(times.values())


def test_spaces_numbers_and_times_at_their_limits(spark):
    lines = spark.createDataFrame([("a b \r",), (" a  b  ",), ("a\n",), ("",), ("  ",)], "v string")
    tokens = [r[0] for r in lines.select(columns.java_split_tokens("v")).collect()]
    assert tokens == [["a", "b", "\r"], ["", "a", "", "b"], ["a\n"], [""], []]
    numbers = spark.createDataFrame([("12\n",), ("12",), ("1e2",), (" 1",)], "v string")
    assert [r[0] for r in numbers.select(columns.parse_decimal_number("v")).collect()] == [None, 12.0, 100.0, None]
    times = spark.createDataFrame([(1_700_000_000_000_000_000,), (1_000,), (None,)], "v long")
    got = [r[0] for r in times.select(F.unix_millis(columns.event_time_from_millis("v"))).collect()]
    assert got == [None, 1000, None]


def test_rows_with_null_keys_and_times_stay(spark):
    rows = [(None, 1, 5), (None, 2, 7), ("a", None, 1), ("a", 3, 2), (None, None, 4)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    bucket = F.col("t") % 2
    assert running_count(df, ["k"], ["t"], bucket).count() == len(rows)
    sums = {(r["k"], r["t"]): r["s"] for r in running_sum(df, ["k"], F.col("v"), ["t"], F.floor(F.col("t") / 2), "s").collect()}
    assert sums == {(None, None): 4, (None, 1): 9, (None, 2): 16, ("a", None): 1, ("a", 3): 3}
    assert running_max(df, ["k"], F.col("v"), ["t"], bucket, "m").count() == len(rows)
    first = first_row_values(df, ["k"], ["t"], {"first": "v"})
    assert {(r["k"], r["first"]) for r in first.collect()} == {(None, 4), ("a", 1)}


def drain(stream, write, checkpoint):
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(300)
    assert query.exception() is None


def test_sliding_texts_of_odd_rows(spark):
    """Null keys and texts, repeated rows, a missing time, and windows that begin in the hour before."""
    rows = [(None, 3600, 1, "a"), (None, 3600, 1, "a"), ("k", 3600, 3, "c"), ("k", 3600, 2, "b"), ("k", 3601, 4, None), ("k", None, 5, "d"), ("", -1, 6, "")]
    df = spark.createDataFrame(rows, "k string, s long, seq long, v string").withColumn("ts", F.timestamp_seconds("s"))
    found = operators.window_concat(df, ["k"], "ts", "3 seconds", "1 second", "v", "seq")
    got = {(r["k"], r["start"]): (r["n"], r["activities"]) for r in found.withColumn("start", F.unix_seconds("window_start")).collect()}
    assert got == {
        **{(None, start): (2, "aa") for start in (3598, 3599, 3600)}, **{("", start): (1, "") for start in (-3, -2, -1)},
        ("k", 3598): (2, "bc"), ("k", 3599): (3, "bc"), ("k", 3600): (3, "bc"), ("k", 3601): (1, ""),
    }


def test_a_partition_hours_behind_loses_no_message(spark, tmp_path):
    value = '{"activity":"x"}'
    ahead = [("t", 0, i, None, value, START + dt.timedelta(hours=21)) for i in range(5)]
    behind = [("t", 1, i, None, v, START + dt.timedelta(hours=5)) for i, v in enumerate([value, "no json"])]
    for part in (ahead, [*behind, *ahead[:2], behind[0]]):  # the second delivery repeats three messages
        spark.createDataFrame(part, MESSAGE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(MESSAGE).parquet(f"{tmp_path}/in")
        drain(stream, ingest.ingest_writer(f"{tmp_path}/typed", f"{tmp_path}/rejects"), f"{tmp_path}/checkpoint")
    typed = spark.read.parquet(f"{tmp_path}/typed").select("kafka_partition", "msg_offset").collect()
    assert sorted(map(tuple, typed)) == [(0, i) for i in range(5)] + [(1, 0)]
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1


def test_a_switch_far_from_all_data(spark):
    """Changes in 1970 and 9999 cost no more than others."""
    data = spark.createDataFrame([(i, dt.datetime(2024, 3, 1, i)) for i in range(10)] + [(10, None)], "id long, ts timestamp")
    times = [dt.datetime(1970, 1, 1), dt.datetime(2024, 3, 1, 4, 30), dt.datetime(2024, 3, 1, 7), dt.datetime(9999, 1, 1)]
    changes = spark.createDataFrame([(i, t, i % 2 == 1) for i, t in enumerate(times)], "change_id long, at timestamp, is_open boolean")
    found = asof.asof_state(data, changes, "ts", "at", "is_open", "open", change_order=["change_id"], default=F.lit(True))
    assert found.columns == ["id", "ts", "open"]
    assert [r["open"] for r in found.orderBy("id").collect()] == [False] * 5 + [True] * 2 + [False] * 3 + [True]


def test_the_statement_leaves_the_unmatched_notices(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    totals = payments.payment_daily_statement(spark, folder, f"{tmp_path}/detail").agg(F.sum("unmatched_n")).first()[0]
    unmatched = {r["pay_id"] for r in payments.payment_reconcile(spark, folder).collect()}
    detail = spark.read.parquet(f"{tmp_path}/detail/lacking=true")
    assert {r["pay_id"] for r in detail.collect()} == unmatched and detail.count() == totals > 0
