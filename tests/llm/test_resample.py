"""Importance resampling against a plain version, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tidemark.llm import words
from tidemark.llm.resample import bucket_counts, resample


def plain(docs, target, percent, min_words, sizes, buckets):
    def parts(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[i : i + n]) for n in range(sizes[0], sizes[1] + 1) for i in range(len(found) - n + 1)]
        return len(found), Counter(zlib.crc32(r.encode()) % buckets for r in runs)

    corpus, wanted = (sum((parts(t)[1] for t in texts), Counter()) for texts in ([t for _, t in docs], target))
    s_all, t_all = corpus.total(), wanted.total()
    rows = {}
    for doc_id, text in docs:
        n_words, counts = parts(text)
        weight = 0
        for b, n in counts.items():
            ratio = (wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))
            weight += n * math.floor(1000 * math.log(ratio))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[doc_id] = [n_words, counts.total(), weight, score, None]
    long_enough = sorted((-r[3], i) for i, r in rows.items() if r[0] >= min_words)
    for rank, (_, i) in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        rows[i][4] = rank
    return {i: tuple(r) for i, r in rows.items()}


def test_runs_of_words_cross_the_blocks_of_a_long_text(monkeypatch):
    text = "one Two, three four five - six seven " * 30
    whole = bucket_counts(text, 97, (1, 3))
    monkeypatch.setattr(words, "BLOCK", 10)
    cut = bucket_counts(text, 97, (1, 3))
    assert cut[0] == whole[0] and (cut[1] == whole[1]).all()


@pytest.mark.parametrize("sizes,buckets", [((1, 1), 10_000), ((1, 3), 97)])
def test_draw_equals_plain_version(spark, sizes, buckets):
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "GAMMA", "été", "ÉTÉ", "中文", "x1", "42", "end.", "a-b", " ", "tail\n"]
    texts = [None, "", " \n", "one", "word " * 5000] + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)]
    docs = list(enumerate(texts + texts[5:9]))
    target = [" ".join(rng.choices(vocabulary[:4], k=30)) for _ in range(20)] + [None]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string").repartition(5)
    items = spark.createDataFrame([(t, 1) for t in target], "text string, n long")
    got = resample(table, items, percent=30, min_words=10, sizes=sizes, buckets=buckets).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == plain(docs, target, 30, 10, sizes, buckets)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    drawn = resample(docs, docs.limit(0), min_words=1, percent=100).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2]
