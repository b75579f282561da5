"""Document quality by a generalised additive model with pairwise interactions.

The score is a sum of lookup tables, one per feature and one per chosen pair of features.  They
are learned by cyclic boosting: each round visits every table in turn and adds a shallow tree
fitted to the current errors.  Scoring cuts features into bins and adds up table entries.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.common import id_and_text, labelled_sample, map_texts
from tidemark.llm.words import word_hashes

MAX_TRAINING_ROWS = 20_000  # labelled documents used at most; scoring always covers every row
BINS = 32
PAIRS = 6
ROUNDS = 60
RATE = 0.2
L2 = 1.0

FEATURES = (
    "words", "word_length", "symbols", "capitals", "digits", "exclamations", "punctuation",
    "distinct_words", "same_as_previous", "distinct_lines", "words_per_line", "repeated_pairs",
)
BYTES = {
    "symbols": b"#*$%&|<>{}[]\\^~=+_@",
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "exclamations": b"!?",
    "punctuation": b".,;:'\"()-",
}


def features(text: str | None) -> list[float]:
    """The ``FEATURES`` of a whole text; all zero for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words = word_hashes(text)[:, 0]
    if not data:
        return [0.0] * len(FEATURES)
    n, lines = max(len(words), 1), [x for x in data.split(b"\n") if x.strip()]
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = {name: counts[list(chars)].sum() / len(data) for name, chars in BYTES.items()}
    pairs = words[1:] * np.uint64(3) + words[:-1]
    return [
        np.log1p(len(words)),
        len(data) / n,
        *(float(share[name]) for name in BYTES),
        len(np.unique(words)) / n,
        float((words[1:] == words[:-1]).sum()) / n,
        len(set(lines)) / max(len(lines), 1),
        np.log1p(n / max(len(lines), 1)),
        1 - len(np.unique(pairs)) / max(len(pairs), 1),
    ]


@dataclass(frozen=True)
class Model:
    """``edges[f]`` cuts feature f into bins; ``tables[f]`` and ``grids[i, j]`` hold log-odds."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    grids: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        at = _bins(x, self.edges)
        total = self.base + self.tables[np.arange(x.shape[1]), at].sum(axis=1)
        for (i, j), grid in self.grids.items():
            total += grid[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)], axis=1)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of ordered bins with gradient sums g and Hessian sums h."""
    left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
    value = lambda g, h: g * g / (h + L2)
    gain = value(left_g, left_h) + value(g.sum() - left_g, h.sum() - left_h) - value(g.sum(), h.sum())
    cut = int(gain.argmax())
    return float(gain[cut]), cut + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Steps per bin from a tree of the given depth."""
    if depth and len(g) > 1:
        gain, cut = _split(g, h)
        if gain > 1e-6:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), -g.sum() / (h.sum() + L2))


def _grid_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree that cuts the first feature once and then each side by the second."""
    best = (-np.inf, 1)
    for cut in range(1, len(g)):
        sides = [(g[:cut].sum(0), h[:cut].sum(0)), (g[cut:].sum(0), h[cut:].sum(0))]
        gain = sum(_split(*s)[0] + s[0].sum() ** 2 / (s[1].sum() + L2) for s in sides)
        best = max(best, (gain, cut))
    cut = best[1]
    parts = [_tree(g[s].sum(0), h[s].sum(0), 1) for s in (slice(cut), slice(cut, None))]
    return best[0], np.repeat(np.stack(parts), [cut, len(g) - cut], axis=0)


def train(x: np.ndarray, y: np.ndarray) -> Model:
    """Boost the tables of single features, then those of the pairs that explain most of the rest."""
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    at, base = _bins(x, edges), float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)))
    tables, total = np.zeros((width, BINS)), np.full(n, base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - y, p * (1 - p)

    for _, f in itertools.product(range(ROUNDS), range(width)):
        step = RATE * _tree(*(np.bincount(at[:, f], s, BINS) for s in slopes()), 2)
        tables[f] += step
        total += step[at[:, f]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        place = at[:, i] * BINS + at[:, j]
        return _grid_tree(*(np.bincount(place, s, BINS * BINS).reshape(BINS, BINS) for s in slopes()))

    pairs = sorted(itertools.combinations(range(width), 2), key=lambda p: -grid(*p)[0])[:PAIRS]
    grids = {p: np.zeros((BINS, BINS)) for p in pairs}
    for _, (i, j) in itertools.product(range(ROUNDS // 3), pairs):
        step = RATE * grid(i, j)[1]
        grids[i, j] += step
        total += step[at[:, i], at[:, j]]
    return Model(base, edges, tables, grids)


def _measured(texts: DataFrame) -> DataFrame:
    return map_texts(texts, "x array<double>", lambda: lambda texts: [[features(t) for t in texts]])


def fit(docs: DataFrame, labels: DataFrame, fold: tuple[int, int], label: str = "quality") -> Model | None:
    """Learn from the features of labelled documents outside ``fold`` (at most
    ``MAX_TRAINING_ROWS``); None without any."""
    sample = labelled_sample(id_and_text(docs), labels, label, MAX_TRAINING_ROWS, fold)
    rows = _measured(sample).orderBy("doc_id", "label").collect()
    if not rows:
        return None
    return train(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows], float))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, score)`` for every row: the probability that the whole text is of good quality.

    Null and empty texts are scored by their features, which are all zero; without a model every
    score is one half."""

    def batch(texts: list[str | None]) -> list:
        x = np.array([features(t) for t in texts]).reshape(len(texts), len(FEATURES))
        return [model.score(x) if model else np.full(len(texts), 0.5)]

    return map_texts(id_and_text(docs), "score double", lambda: batch)
