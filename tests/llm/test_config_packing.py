"""Planned packing: every piece has one place, sequences are few, and the ids come back."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.config_packing import Places, best_fit, pack, plan


@pytest.mark.parametrize("seed,scale", [(1, 1), (2, 1000), (3, 10**9)])
def test_plans_hold_all_pieces_in_few_sequences(seed, scale):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 101, 3000), minlength=101) * scale
    groups = plan(counts)
    held = np.zeros_like(counts)
    for pieces, n in groups:
        assert n > 0 and sum(length * copies for length, copies in pieces) <= 100
        for length, copies in pieces:
            held[length] += copies * n
    assert (held == counts).all()
    assert sum(n for _, n in groups) <= 1.01 * sum(n for _, n in best_fit([], counts)) + 1


def test_the_fewest_sequences_for_small_sets():
    for pieces, fewest in (([6, 6, 4, 4], 2), ([5, 5, 5, 3, 3, 3, 2, 2, 2], 3), ([10, 1], 2), ([7, 7, 7], 3), ([1] * 10, 1), ([], 0)):
        assert sum(n for _, n in plan(np.bincount(pieces, minlength=11))) == fewest


def test_places_are_distinct_and_without_gaps():
    counts = np.bincount([3] * 7 + [4] * 5 + [2] * 9 + [10] * 2 + [1], minlength=11)
    places, taken = Places(plan(counts)), defaultdict(set)
    for length in np.flatnonzero(counts):
        for sequence, offset in zip(*places(np.full(counts[length], length), np.arange(counts[length]))):
            span = set(range(offset, offset + length))
            assert not span & taken[sequence]
            taken[sequence] |= span
    assert all(span == set(range(len(span))) and len(span) <= 10 for span in taken.values())


def test_packed_ids_are_those_of_the_texts(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "Ünï 中文 <|endoftext|>", "word " * 9000] + ["some text " * rng.randint(1, 300) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + texts[3:6])], "doc_id long, text string, length int").repartition(4)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 1024
        documents[r["doc_id"]].append((r["piece"], r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    for i, text in enumerate(texts + texts[3:6]):
        found = sorted(documents[i])
        assert [p for p, _, _ in found] == list(range(len(found)))
        assert [len(ids) for _, _, ids in found[1:]] == [1024] * (len(found) - 1)
        assert [s for _, s, _ in found] == np.cumsum([0, *(len(ids) for _, _, ids in found[:-1])]).tolist()
        assert sum((ids for _, _, ids in found), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == np.cumsum([0, *(n for _, n in spans[:-1])]).tolist() and sum(n for _, n in spans) <= 1024
    assert pack(docs.limit(0)).count() == 0
