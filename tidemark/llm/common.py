"""Helpers shared by the corpus operators: folds, per-text Arrow maps and saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.session import scratch_path

Texts = list[str | None]


def in_fold(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id's text leaves ``part`` modulo ``parts``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads, so that other columns can have any name."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))


def map_texts(
    texts: DataFrame, added: str, start: Callable[[], Callable[[Texts], Sequence]]
) -> DataFrame:
    """Replace the last column, ``text``, by columns computed from each whole text.

    ``start`` runs once per task and returns a function from a batch of texts to one sequence
    per column named in the DDL string ``added``.  The columns before ``text`` pass untouched.
    """
    kept = texts.schema.fields[:-1]
    schema = T.StructType([*kept, *T.StructType.fromDDL(added).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            columns = each(batch.column(len(kept)).to_pylist())
            made = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[len(kept) :])]
            passed = [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*passed, *made], schema=arrow)

    return texts.mapInArrow(run, schema)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to the shared checkpoint folder and read them back, so that later steps
    neither repeat the work nor depend on the executors that did it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Latest:
    """The newest table of a step that is repeated, in the shared checkpoint folder.  Saving one removes
    the one that this object saved before, which nothing reads any more."""

    def __init__(self, label: str) -> None:
        self.label, self.path = label, None

    def save(self, df: DataFrame) -> DataFrame:
        spark, before, self.path = df.sparkSession, self.path, scratch_path(df.sparkSession, self.label)
        df.write.parquet(self.path)
        if before:
            old = spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(old, True)
        return spark.read.schema(df.schema).parquet(self.path)


def with_rank(rows: DataFrame, *order) -> DataFrame:
    """Number all rows from 1 in ``order`` as ``rank``, every task its own share of the sorted rows."""
    place = F.monotonically_increasing_id()  # the partition above 33 bits, the row in it below
    rows = saved(rows.orderBy(*order).withColumn("place", place), "ranked")
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row per task
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return rows.withColumn("part", part).join(starts, "part").withColumn("rank", rank).drop("part", "place", "before")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, fold: tuple[int, int]
) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``max_rows`` labelled documents outside the fold.

    The sample is the rows with the smallest id hashes, so it is the same on every run.  Only
    the chosen ids and labels are broadcast, which the bound keeps small.
    """
    chosen = (
        labels.select(labels["doc_id"].alias("id"), labels[label].cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("id").isNotNull() & ~in_fold(F.col("id"), *fold))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    found = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"])
    return found.select("doc_id", "label", "text")
