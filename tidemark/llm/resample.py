"""Importance resampling: draw the documents whose words are distributed like those of a target.

Words and runs of words fall into hashed buckets.  A bucket's gain is the scaled logarithm of how
much more frequent it is in the target than in the corpus; a document's weight is the sum of the
gains of its features, and Gumbel noise on the weights turns a top-k into a draw without replacement.

The sums are taken on bit planes.  Plane j of a document holds bit j of each bucket's count, and
plane i of the gains bit i of each gain, positive and negative ones apart.  The population count of
two planes' common bits, times two to the power i + j, adds up to the exact integer weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, map_texts, saved, with_rank
from tidemark.llm.words import NOT_WORD, blocks

SCALE = 1000  # gains and noise are whole thousandths
GAP, WORD = re.compile(NOT_WORD), re.compile(rb"[0-9a-z\x80-\xff]+")


def bucket_counts(text: str | None, buckets: int, sizes: tuple[int, int]) -> tuple[int, np.ndarray]:
    """The number of words, and how many runs of ``sizes[0]`` to ``sizes[1]`` words fall in each bucket."""
    n_words, counts, before = 0, np.zeros(buckets, np.int64), []
    for data in blocks((text or "").encode("utf-8", "replace").lower(), GAP):
        found = WORD.findall(data)
        n_words += len(found)
        words = before + found
        for size in range(sizes[0], sizes[1] + 1):
            first = max(len(before) - size + 1, 0)  # earlier runs were counted with the last block
            runs = map(b" ".join, zip(*(words[first + i :] for i in range(size)))) if size > 1 else words[first:]
            hashes = np.fromiter(map(crc32, runs), np.int64)
            counts += np.bincount(hashes % buckets, minlength=buckets)
        before = words[len(words) - sizes[1] + 1 :] if sizes[1] > 1 else []
    return n_words, counts


def total_counts(texts: DataFrame, buckets: int, sizes: tuple[int, int]) -> np.ndarray:
    """The features of all texts in each bucket.  Each task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts += bucket_counts(text, buckets, sizes)[1]
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": counts[used]})

    sums = texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most one row per bucket
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to corpus, both smoothed by one feature a bucket, rounded down."""
    above = (target + 1.0) * (corpus.sum() + len(corpus))
    below = (corpus + 1.0) * (target.sum() + len(target))
    return np.floor(SCALE * np.log(above / below)).astype(np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row i holds bit i of all values, 64 to a number."""
    bits = (values >> np.arange(int(values.max(initial=0)).bit_length())[:, None] & 1).astype(bool)
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Weigher:
    """The exact sum of gains over a document's features."""

    def __init__(self, gain: np.ndarray):
        up, down = bit_planes(np.maximum(gain, 0)), bit_planes(np.maximum(-gain, 0))
        self.planes = np.concatenate([up, down])
        self.powers = np.concatenate([1 << np.arange(len(up)), -(1 << np.arange(len(down)))])

    def __call__(self, counts: np.ndarray) -> int:
        own = bit_planes(counts)
        common = np.bitwise_count(own[:, None] & self.planes).sum(axis=2, dtype=np.int64)
        return int((1 << np.arange(len(own))) @ common @ self.powers)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    sizes: tuple[int, int] = (1, 1),
    buckets: int = 10_000,
    seed: str = "2024",
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred are drawn: those with
    the highest scores, ties going to the smaller id.  They are ranked from 1; all others have no rank.
    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z counting as a-z, and features
    are runs of ``sizes[0]`` to ``sizes[1]`` words.  The noise depends only on ``seed`` and the id, so
    that a second run draws the same documents.  A null or empty text has no features and weight 0;
    repeated rows are documents of their own, and a null id draws as an empty one.
    """
    docs, target = id_and_text(docs), target.select(target["text"].cast("string").alias("text"))
    gain = gains(total_counts(docs, buckets, sizes), total_counts(target, buckets, sizes))

    def start():
        weigh = Weigher(gain)

        def each(texts):
            rows = []
            for text in texts:
                n_words, counts = bucket_counts(text, buckets, sizes)
                rows.append((n_words, int(counts.sum()), weigh(counts)))
            return list(zip(*rows)) or [[], [], []]

        return each

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    weighed = map_texts(docs, "n_words long, n_features long, weight long", start)
    weighed = saved(weighed.withColumn("score", F.col("weight") + noise), "weighed")

    ranked = with_rank(weighed, F.col("n_words") < min_words, F.desc("score"), "doc_id")
    drawn = ranked.where(F.col("n_words") >= min_words).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
