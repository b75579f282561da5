"""The switch gate over batches, against the gate over whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.rules import switch_gate
from tidemark.streaming import gates

ROWS, CHANGES = "id long, ts timestamp", "ts timestamp, change_id long, is_open boolean"


def day(spark, rows, schema):
    """Rows whose time is given in days since 1970."""
    at = [f.split()[0] for f in schema.split(", ")].index("ts")
    plain = spark.createDataFrame([(*r[:at], None if r[at] is None else float(r[at]), *r[at + 1 :]) for r in rows], schema.replace("timestamp", "double"))
    return plain.withColumn("ts", F.timestamp_seconds(F.col("ts") * 86_400))


def test_late_rows_meet_the_switch_of_their_own_time(spark, tmp_path):
    batches = [
        ([(1, 5.5), (2, 7.2)], []),
        ([(3, 9.5), (4, None)], [(5.6, 1, False), (9.1, 2, True), (None, 3, False), (8.0, 4, None)]),
        ([(5, 5.7), (6, 8.5), (7, 5.1), (8, 30.0)], []),
        ([(9, 30.5), (10, 9.3)], [(30.2, 5, False)]),
    ]
    write = gates.marked_gate_writer(f"{tmp_path}/out", f"{tmp_path}/switches", "ts")
    seen, want = [], set()
    for number, (rows, changes) in enumerate(batches):
        seen += changes
        rows = day(spark, rows, ROWS)
        for _ in range(2):  # a repeated batch changes nothing
            write(gates.marked(rows, day(spark, changes, CHANGES), "ts"), number)
        want |= {r["id"] for r in switch_gate(rows, day(spark, seen, CHANGES), "ts").collect()}
    found = spark.read.parquet(f"{tmp_path}/out").collect()
    passed = [r["id"] for r in found if not r["is_marker"]]
    assert sorted(passed) == sorted(want) and not {5, 6, 9} & want and {1, 2, 3, 7, 8, 10} <= want
    assert sorted(r["change_id"] for r in found if r["is_marker"]) == [1, 2, 3, 4, 5]


def test_only_deciding_days_are_read(spark):
    known = spark.createDataFrame([(d,) for d in (1, 2, 5, 9, 20)], "day long")
    read = gates.messages_for(day(spark, [(1, 5.5), (2, 12.0)], ROWS), known, "ts")
    assert sorted(r["day"] for r in read.collect()) == [2, 5, 9]
