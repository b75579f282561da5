"""From raw documents to packed training sequences.

``STAGES`` run in order.  Each takes ``(spark, docs, folder)`` with what its predecessor kept and
returns a DataFrame; all but the last keep the columns of ``docs``.  Every row is judged by its own
text, also where rows share a ``doc_id`` or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, packing, quality_rules, secrets, simhash
from tidemark.llm.common import saved
from tidemark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.accepted(docs, "web-1")


def _with_keys(docs: DataFrame) -> DataFrame:
    """``(row, doc)``: each row of ``docs`` under a key of its own.  They are written, since the keys
    would differ if they were made again."""
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    return keyed.join(dropped, "row", "left_anti").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id."""
    keyed = _with_keys(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    groups = simhash.group_near_duplicates(keyed.select(place.alias("doc_id"), F.col("doc.text").alias("text")))
    return _without(keyed, groups.where("doc_id.row != component_id.row").select("doc_id.row"))


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    keyed = _with_keys(docs)
    texts = keyed.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))
    overlap = decontaminate.find_overlap(texts, read_table(spark, folder, "benchmark"))
    return _without(keyed, overlap.where("n_hit > 0").select(F.col("doc_id").alias("row")))


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets; a character count ``n_chars`` follows the text."""
    safe = docs.withColumn("text", secrets.masked(docs["text"]))
    if "n_chars" in docs.columns:
        safe = safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return safe


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secrets", safe_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, with each result written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
