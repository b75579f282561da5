"""Exports in small writes: all rows or none, unchanged."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import bag
from tidemark.sources import parts
from tidemark.sources.tables import read_table


def test_a_broken_export_leaves_nothing_and_a_whole_one_everything(spark, data_dir, tmp_path):
    parts.register(spark)
    target, odd = f"{tmp_path}/target", " Ünï\n\t中文  "
    rows = read_table(spark, f"{data_dir}/sf0.001", "process_logs").limit(1003)
    rows = rows.withColumn("activity", F.when(F.col("log_seq") % 3 == 0, odd).otherwise(F.col("activity"))).repartition(4)
    rows = rows.unionByName(rows.limit(20)).persist()

    def export(df):
        df.write.format("parts").mode("append").save(target)

    def found():
        return spark.read.format("parts").schema(parts.with_write_id(rows.schema)).load(target)

    assert found().count() == 0
    broken = F.when(F.monotonically_increasing_id() % 100 == 99, F.raise_error(F.lit("connection lost"))).otherwise(F.col("activity"))
    with pytest.raises(PySparkException):
        export(rows.withColumn("activity", broken))
    assert found().count() == 0 and not [p for p in (tmp_path / "target").iterdir() if p.is_dir()]
    export(rows)
    assert bag(found().drop("write_id").collect()) == bag(rows.collect())
    writes = Counter(r["write_id"] for r in found().collect())
    assert max(writes.values()) == 10 and None not in writes
    export(rows.limit(5))
    assert found().count() == rows.count() + 5
    export(rows.limit(0))
    assert found().count() == rows.count() + 5


def test_a_repeated_batch_of_a_stream_replaces_its_rows(spark, tmp_path):
    rows = spark.range(0, 95, 1, 3)
    write = parts.stream_writer(f"{tmp_path}/target")
    write(rows, 0)
    write(rows, 0)  # as after a stop
    write(rows.limit(5), 1)
    found = spark.read.format("parts").schema(parts.with_write_id(rows.schema)).load(f"{tmp_path}/target").collect()
    assert Counter(r["id"] for r in found) == Counter([*range(95), *(r["id"] for r in rows.limit(5).collect())])
    assert max(Counter(r["write_id"] for r in found).values()) == 10
    assert len(list((tmp_path / "target").rglob("*.arrow"))) <= 3 + 3 + 1  # a file per task, not per write


def test_exports_run_while_another_session_is_active(spark, tmp_path):
    spark.newSession().createDataFrame([(1,)], "id long").count()  # this makes the new session the active one
    parts.register(spark)
    spark.range(3).write.format("parts").mode("append").save(f"{tmp_path}/target")
    assert spark.read.format("parts").schema("id long, write_id string").load(f"{tmp_path}/target").count() == 3
