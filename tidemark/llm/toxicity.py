"""Toxicity scores by FTRL-proximal logistic regression over hashed words.

Features are the presence of a word, its first bytes (which catch inflected forms), each pair
of neighbouring words, and each pair with one word between.  Per-coordinate learning rates and
an L1 penalty leave a few thousand weights, small enough to ship to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, labelled_sample, map_texts
from tidemark.llm.words import gram_hashes, mix, word_hashes

BITS = 22
PREFIXES = (4, 5, 6)
MAX_TRAINING_ROWS = 12_000  # labelled documents used at most; scoring always covers every row


@dataclass(frozen=True)
class Weights:
    index: np.ndarray
    weight: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """Hashed feature numbers of a whole text, repeats included; none for an empty text."""
    hashes = word_hashes(text, PREFIXES)
    words = hashes[:, 0]
    skips = mix(words[:-2] * np.uint64(3) + words[2:] * np.uint64(5))
    prefixes = (hashes[:, 1:] + np.arange(1, 1 + len(PREFIXES), dtype=np.uint64)).ravel()
    found = np.concatenate([words, mix(prefixes), gram_hashes(words, 2), skips])
    return (found >> np.uint64(64 - BITS)).astype(np.int32)


def train(
    examples: list[tuple[np.ndarray, int]],
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.1,
) -> Weights:
    """FTRL-proximal over ``(distinct feature numbers, label)`` examples, in the given order.

    Coordinate 2**BITS is the bias, which is never penalised towards zero."""
    z, n = np.zeros((2, (1 << BITS) + 1))

    def weight(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == 1 << BITS, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in examples:
            w = weight(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weight(np.arange((1 << BITS) + 1))
    kept = np.flatnonzero(w[:-1])
    return Weights(kept, w[kept], float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, fold: tuple[int, int], label: str = "toxic") -> Weights:
    """Learn from labelled documents outside ``fold`` (at most ``MAX_TRAINING_ROWS``).

    The bounded sample is learned from in one task, in the order of its id hashes.  That task gets the
    distinct feature numbers of each text, at most ``2**BITS``, and never a text.  Without any labelled
    row every score is one half.
    """
    sample = labelled_sample(id_and_text(docs), labels, label, MAX_TRAINING_ROWS, fold)

    def learn(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, [("order", "ascending"), ("doc_id", "ascending")]).to_pylist()
        found, wanted = table.column("found"), table.column("label").to_pylist()
        w = train([(found[i].values.to_numpy(), wanted[i]) for i in order])
        return pa.table({"at": np.append(w.index, 1 << BITS), "weight": np.append(w.weight, w.bias)})

    def distinct(texts: list[str | None]) -> list:
        return [[np.append(np.unique(features(t)), np.int32(1 << BITS)) for t in texts]]

    order = F.xxhash64(F.col("doc_id").cast("string"))
    rows = (
        map_texts(sample.select("doc_id", "label", order.alias("order"), "text"), "found array<int>", lambda: distinct)
        .groupBy(F.lit(0).alias("model"))
        .applyInArrow(learn, "at long, weight double")
        .collect()  # by rising coordinate, as learned
    )
    at = np.array([r["at"] for r in rows], np.int64)
    weight = np.array([r["weight"] for r in rows])
    return Weights(at[:-1], weight[:-1], float(weight[-1]) if rows else 0.0)


def score(docs: DataFrame, weights: Weights) -> DataFrame:
    """``(doc_id, score)`` for every row: the probability that the whole text is toxic.

    A null or empty text has only the bias; repeated rows are scored alike."""

    def start():
        table = np.zeros(1 << BITS, np.float32)
        table[weights.index] = weights.weight

        def one(text: str | None) -> float:
            at = features(text)
            total = table[np.unique(at[table[at] != 0])].sum(dtype=np.float64) + weights.bias
            return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))

        return lambda texts: [[one(t) for t in texts]]

    return map_texts(id_and_text(docs), "score double", start)
