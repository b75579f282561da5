"""Jobs that apply each corpus operator to the whole tables of a folder.

Each takes ``(spark, folder)`` and returns one row per document or page, except for
``packed_sequences``, which returns one per piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    config_packing, decontaminate, lattice, packing, quality_model, quality_rules, resample, secrets, simhash, toxicity,
    url_filter, warc,
)
from tidemark.llm.common import in_fold
from tidemark.llm.url_filter import Rule
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

DECISION = 0.3  # score from which on a label is predicted
TOXIC_FOLD = (4, 2)  # (parts, part held out of training) by id checksum
QUALITY_FOLD = (5, 0)
LIKELIHOOD_FOLD = (7, 2)
BASE_KINDS = ("assign", "access", "hex")
URL_RULES = (
    Rule(True, "org"),
    Rule(False, "example.org", "/es/"),
    Rule(False, "example.org", "/en/1"),
    Rule(True, "com", "/fr/"),
    Rule(False, "com", "/de/"),
)


def _predictions(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= DECISION).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(F.col("doc_id"), *fold).alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones outside the test fold."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return _predictions(toxicity.score(docs, toxicity.fit(docs, labels, TOXIC_FOLD)), TOXIC_FOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, learned from the labelled ones outside the test fold."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return _predictions(quality_model.score(docs, quality_model.fit(docs, labels, QUALITY_FOLD)), QUALITY_FOLD)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs, items = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontaminate.find_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under the subword lattice and under word counts."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice.score_texts(read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), *LIKELIHOOD_FOLD), model)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id in its group of near duplicates."""
    return simhash.group_near_duplicates(read_table(spark, folder, "documents"))


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archive = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The measurements and failed rules of each document, and whether the web policy keeps it."""
    return quality_rules.ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejected("base-1").alias("base_failed"), (~quality_rules.rejected("web-1")).alias("kept"), "failures",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, as ``kind:start:end``, with counts of the common kinds."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return secrets.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the trust in its host."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents whose words are distributed most like the benchmark's, drawn by weight."""
    docs, items = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return resample.resample(docs, items).select("doc_id", "n_features", "weight", "score", "rank")


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in as few training sequences of 1024 tokens as planning finds."""
    return config_packing.pack(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
