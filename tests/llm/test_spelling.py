"""Spelling variants against a comparison of all words, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm.spelling import group_variants


#: Words around and far beyond the length from which on rotations are digests.
LONG_WORDS = ["x" * n for n in (98, 99, 100, 101, 102, 20_000, 20_001)] + ["x" * 50 + "y" + "x" * n for n in (48, 49, 50, 20_000)]


def edits(word, letters):
    """All words one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return a != b and len(long) - len(short) < 2 and short[same + len(short) + 1 - len(long) :] == long[same + 1 :]


def plain(texts, min_length, ratio):
    found = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    words = {w: n for w, n in found.items() if len(w) >= min_length and n >= 2}
    letters = {c for w in words for c in w}
    rows = {}
    for w, n in words.items():
        near = [x for x in (edits(w, letters) if len(w) < 30 else words) if x in words and one_edit(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        rows[w] = (best if best and words[best] >= ratio * n else None, n, len(near))
    result = set()
    for w, (form, n, n_near) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        result.add((w, form, root, n, n_near, words.get(form)))
    return result


@pytest.mark.parametrize("min_length,ratio", [(3, 2), (7, 10)])
def test_variants_equal_plain_version(spark, min_length, ratio):
    rng = random.Random(3)
    base = ["letters", "lettters", "mississippi", "missisippi", "été", "aaaaaaa", "aaaaaaaa", "aaaaaaab", "Größere", "abc"]
    texts = [None, "", "123 $$ \n", "letters$letters", *LONG_WORDS * 2]
    for word in base:
        made = [word, word.upper(), *rng.sample(sorted(edits(word, "abeñ")), 12)]
        texts += [" ".join([w] * rng.choice([1, 2, 3, 20, 60, 400])) for w in made]
    texts += texts[-3:]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = group_variants(docs, min_length=min_length, ratio=ratio).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(texts, min_length, ratio)


def test_forms_are_followed_to_the_end(spark):
    chain = {"wordsss": 2, "wordssa": 8, "wordsba": 32, "wordcba": 128, "wordxxx": 2}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in chain.items()], "text string")
    roots = {r["word"]: r["root"] for r in group_variants(docs, ratio=4).collect()}
    assert roots == {w: "wordcba" for w in chain} | {"wordxxx": "wordxxx"}
    assert group_variants(docs.limit(0)).count() == 0
