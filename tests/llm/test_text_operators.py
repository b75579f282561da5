"""Operators on single texts, compared with plain versions of what they compute.

All texts, credentials and labels here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, packing, quality_model, quality_rules, secrets, toxicity

ODD = [None, "", " \n\t ", "a", "É ê", "a b", "a b c a b c", "x " * 3000, "\n\nA a\nA a\n", "ab cd e f", "a\x1cb !\x1c"]


def frame(spark, texts, **more):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, row string").repartition(3)


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def made_up(rng, n, words="abcde"):
    return [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_quality_measures_equal_a_plain_version(spark):
    rng = random.Random(1)
    texts = ODD + made_up(rng, 60) + [t.replace(" ", "\n", 9) + "#$ <b>" for t in made_up(rng, 20)]
    rows = by_id(quality_rules.ledger(frame(spark, texts)))
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {p + k for p, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        want = (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))
        got = tuple(rows[i][c] for c in ("n_words", "word_chars", "n_repeat_words", "n_dup_lines", "n_symbols"))
        assert got == want, text
        assert bool(rows[i]["failures"] & 3) == (want[0] < 50 or 2 * want[2] > want[0])


def test_policies_and_ablation_read_the_same_bits(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = frame(spark, [good, good + " #" * 30, "# # #", None])
    rows = quality_rules.ledger(docs)
    assert [r["doc_id"] for r in quality_rules.accepted(docs, "web-1").collect()] == [0]
    assert quality_rules.accepted(docs, "base-1").count() == 2
    effect = {r["rule"]: (r["failed"], r["rejected_alone"]) for r in quality_rules.ablation(rows, "web-1").collect()}
    assert effect["few_words"] == (2, 1)
    assert effect["symbols"] == (2, 1)
    assert quality_rules.ablation(rows.limit(0), "web-1").count() == 0


def benchmark_windows(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        for window in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else ():
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def test_benchmark_overlap_equals_a_plain_version(spark):
    rng = random.Random(2)
    items = [(i, t) for i, t in enumerate(made_up(rng, 12, "abc"))] + [(100, "Q r"), (11, None), (12, ""), (13, "É"), (100, "Q r")]
    texts = ODD + made_up(rng, 80, "abc") + [f"x {t}. y! q, R" for _, t in items if t]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = by_id(decontaminate.find_overlap(frame(spark, texts), table))
    for i, text in enumerate(texts):
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == benchmark_windows(text, items), text
    assert decontaminate.find_overlap(frame(spark, texts), table.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_overlap(frame(spark, texts).limit(0), table).count() == 0
    assert decontaminate.find_overlap(frame(spark, ["a"]).union(frame(spark, ["a"])), table).count() == 2


PLAIN = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def test_secrets_equal_plain_pattern_searches(spark):
    rng = random.Random(3)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", "'", '"', " ", "é", "İ", "ſ", "AKIA", "AKIAAKIA0123456789", "0f" * 16, "deadbeef", "abc123XYZ=", "AB12", "\n"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(40)) for _ in range(200)]
    rows = by_id(secrets.find_secrets(frame(spark, texts)))
    for i, text in enumerate(texts):
        want = sorted(
            (m.start(), kind, m.end())
            for kind, (pattern, group, least) in PLAIN.items()
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        )
        got = sorted((s["start"], s["kind"], s["end"]) for s in rows[i]["spans"] if s["kind"] in PLAIN)
        assert got == want, text


def test_checksums_decide_on_tokens_and_cards():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secrets.BASE62[digit] + check
    scan = secrets.scanner()
    assert scan(f"é ghp_{body}{check}.") == [("host_token", 2, 42)]
    assert scan(f"ghp_{body}zzzzzz") == []
    assert scan("pay 4111 1111 1111 1111 now") == [("card", 4, 23)]
    assert scan("pay 4111 1111 1111 1112 now") == []


def test_masked_text_holds_no_secret(spark):
    text = "é password=abcdefgh12 and " + "0f" * 20
    masked = frame(spark, [text, "clean", None]).select("doc_id", secrets.masked(F.col("text")).alias("text"))
    assert [r["text"] for r in sorted(masked.collect())] == ["é [SECRET] and [SECRET]", "clean", None]


def test_packed_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = ODD + made_up(rng, 30, ["don't", "l'été", "123", "  ", "\n", "\t x", "日本語", "word"]) + ["wé " * 5000]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, places = defaultdict(dict), defaultdict(dict)
    for r in packing.pack(frame(spark, texts)).collect():
        ids = [int.from_bytes(r["ids"][i : i + 4], "little") for i in range(0, len(r["ids"]), 4)]
        assert len(ids) == r["length"] > 0
        docs[r["doc_id"]][r["start"]] = ids
        places[r["sequence_id"]][r["offset"]] = len(ids)
    for i, text in enumerate(texts):
        assert sum((docs[i][s] for s in sorted(docs[i])), []) == plain.encode(text or "", add_special_tokens=False).ids + [0]
    for pieces in places.values():
        end = 0
        for offset in sorted(pieces):
            assert offset == end
            end += pieces[offset]
        assert end <= packing.CAPACITY


def test_packing_leaves_little_room():
    rng = random.Random(5)
    docs = [(i, bytes(4 * int(rng.lognormvariate(6, 1.2) + 1))) for i in range(3000)]
    pieces = list(packing.fill(iter(docs)))
    tokens, sequences = sum(len(d) // 4 for _, d in docs), len({p[4] for p in pieces})
    assert sum(len(p[2]) // 4 for p in pieces) == tokens
    assert 1 - tokens / (sequences * packing.CAPACITY) < 0.01


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = []
    for i in range(1200):
        words = [rng.choice("alpha beta gamma delta omega sigma".split()) + rng.choice("xyz") for _ in range(rng.randint(5, 80))]
        toxic, good = rng.random() < 0.2, rng.random() < 0.7
        words[rng.randrange(len(words))] = rng.choice(["vileword", "badterm"]) if toxic else "kindword"
        rows.append((i, " ".join(words if good else [w + "%%" for w in words]), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


@pytest.mark.parametrize("model, label", [(toxicity, "toxic"), (quality_model, "quality")])
def test_classifiers_are_right_on_held_out_rows(labelled, model, label):
    docs, labels = labelled
    odd = docs.limit(1).select(F.lit(-1).cast("long"), F.lit(None).cast("string")).union(docs.limit(1).select(F.lit(-2).cast("long"), F.lit("")))
    rows = by_id(model.score(docs.union(odd), model.fit(docs, labels, (4, 2))))
    truth = {r["doc_id"]: r[label] for r in labels.collect() if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2}
    right = sum((rows[i]["score"] >= 0.3) == bool(y) for i, y in truth.items())
    assert right >= 0.97 * len(truth)
    assert 0 <= rows[-1]["score"] == rows[-2]["score"] <= 1
    assert model.score(docs.limit(3), model.fit(docs, labels.limit(0), (4, 2))).select("score").distinct().first()[0] == 0.5
