"""Sums over segmentations against a list of all of them, for short and long words."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import lattice
from tidemark.llm.lattice import Lattice, Pieces, load_pieces

PIECES = [b"\n", b" ", b" a", b"a", b"b", b"ab", b"aba", b"bb", b" ab", b"\xc3", b"\xa9", b"\xc3\xa9"]


def spellings(word: bytes):
    if not word:
        yield []
    for i, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([i, *rest] for rest in spellings(word[len(piece) :]))


@pytest.mark.parametrize("long,block,stride", [(400, 1 << 16, 16), (0, 1 << 16, 16), (0, 3, 2), (0, 5, 1)])
def test_sums_over_all_spellings(monkeypatch, long, block, stride):
    rng = random.Random(6)
    weights = np.array([rng.random() for _ in PIECES])
    logp = np.log(weights / weights.sum())
    words = ["".join(rng.choices(["a", "b", "é"], k=rng.randint(1, 9))) for _ in range(40)] + ["a", "ab" * 5]
    for name, value in (("LONG", long), ("BLOCK", block), ("STRIDE", stride)):
        monkeypatch.setattr(lattice, name, value)
    sums, uses = [], Counter()
    for word in words:
        ways = [(way, math.exp(sum(logp[i] for i in way))) for way in spellings(b" " + word.encode())]
        sums.append(math.log(sum(p for _, p in ways)))
        for way, p in ways:
            for i in way:
                uses[i] += p / math.exp(sums[-1])
    found = Lattice(Pieces(PIECES, logp))
    assert found.score(words) == pytest.approx(sums)
    if block > 100:  # shorter blocks cut the words that the weights are fitted to
        assert found.expected(words) == pytest.approx([uses[i] for i in range(len(PIECES))])


def test_text_without_spaces():
    """A megabyte without a space takes seconds, and the sum is that of the vectorised way."""
    found = Lattice(load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    rng = random.Random(7)
    text = "".join(chr(rng.choice([rng.randint(0x4E00, 0x9FFF), rng.randint(0x3040, 0x30FF), 0x3002])) for _ in range(350_000))
    began = time.monotonic()
    assert np.isfinite(found.score([text])[0]) and found.expected([text]).sum() > 300_000
    print("seconds", time.monotonic() - began)
    assert time.monotonic() - began < 60
    few = [text[:130], text[130:260]]  # just short enough for the vectorised way
    assert found.score(few) == pytest.approx([found._long_score(np.frombuffer(b" " + t.encode(), np.uint8)) for t in few])
