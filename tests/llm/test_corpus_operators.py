"""Operators that compare or gather documents, against plain versions on small made-up tables."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import lattice, simhash, url_filter, warc
from tidemark.llm.components import components
from tidemark.llm.url_filter import Rule


def groups(nodes, linked):
    """The smallest member reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    table = spark.createDataFrame(links, "a long, b long")
    want = groups({n for x in links for n in x}, links)
    got = {r["node"]: r["root"] for r in components(table).collect()}
    assert got == {n: r for n, r in want.items() if n != r}
    assert components(table.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [10_000, 5])
def test_fingerprints_within_three_bits_are_linked(spark, crowded):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(150)]
    for value in values[:100]:
        for _ in range(2):
            values.append(value ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "bits long")
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = [(r["a"], r["b"]) for r in simhash.links(prints, crowded).collect()]
    assert {tuple(sorted(x)) for x in found} <= set(near)
    assert groups(values, found) == groups(values, near)
    if crowded > len(values):
        assert sorted(found) == sorted(near)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_and_repeated_texts(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base + " end", base, base.upper(), None, "", " \n", "a", "a", "a b", "É ü x y", base.replace("word7 ", "other ")]
    docs = spark.createDataFrame([(50 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    rows = {r["doc_id"]: r for r in simhash.group_near_duplicates(docs).collect()}
    prints = {50 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r["component_id"] for i, r in rows.items()} == groups(prints, near)
    assert simhash.group_near_duplicates(docs.limit(0)).count() == 0


def test_a_shingle_hash_is_the_one_spark_has(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b é"))).first()[0] % (1 << 64) == xxhash.xxh64_intdigest("a b é".encode(), 42)


def spellings(word, pieces):
    """The probability of a word, one segmentation at a time."""
    return 1.0 if not word else sum(p * spellings(word[len(t) :], pieces) for t, p in pieces.items() if word.startswith(t))


@pytest.mark.parametrize("long", [400, 3])
def test_lattice_sums_over_all_segmentations(monkeypatch, long):
    monkeypatch.setattr(lattice, "LONG", long)
    rng = random.Random(3)
    texts = [b" ", b" a", b"a", b"b", b"ab", b"ba", b"aba", b"\n", b"\xc3", b"\xa9"]
    weight = np.array([rng.random() for _ in texts])
    pieces = lattice.Pieces(texts, np.log(weight / weight.sum()))
    plain = dict(zip(texts, weight / weight.sum()))
    words = ["a", "ab", "abab", "bbaba", "é", "\n", "ababababa"]
    got = lattice.Lattice(pieces).score(words)
    for word, value in zip(words, got):
        assert value == pytest.approx(math.log(spellings(word.encode() if word == "\n" else b" " + word.encode(), plain)))
    uses = lattice.Lattice(pieces).expected(words)
    letters = sum(n * len(t) for n, t in zip(uses, texts))
    assert letters == pytest.approx(sum(len(w.encode()) + (w != "\n") for w in words))


def test_likelihoods_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lattice, "FREQUENT", 0.02)  # so that the small table has rare words too
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "The", "of", f"w{rng.randint(0, 80)}", "É"]) for _ in range(rng.randint(0, 30))) for _ in range(60)] + [None, "", "unheard"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = {r["doc_id"]: r for r in lattice.score_texts(docs, F.col("doc_id") % 5 == 2, model).collect()}
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 2 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i % 5 == 2, len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
        assert math.isfinite(r["score"]) and r["score"] < 0


PAGES = [(1, "http://a.org/x", "same"), (2, None, "same"), (3, "http://b/\r\ny", "é"), (4, "u", None), (5, "u", ""), (6, "u", "WARC/1.1\r\n\r\n"), (7, "u", "same"), (7, "u", "same")]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    files = {}
    for run in ("one", "two"):
        manifest = warc.write_archives(pages, f"{tmp_path}/{run}", roll_bytes=600).collect()
        files[run] = {r["name"]: (tmp_path / run / r["name"]).read_bytes() for r in manifest}
        assert {p.name for p in (tmp_path / run).glob("*.gz")} == set(files[run])
        assert not list((tmp_path / run).glob("_staging*"))
    assert files["one"] == files["two"] and len(files["one"]) > 1
    rows = sorted(warc.read_archives(spark, f"{tmp_path}/one").collect(), key=lambda r: (r["page_id"], r["record_type"]))
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in rows] == [
        (1, "revisit", 7), (2, "revisit", 7), (3, "response", None), (4, "revisit", 5), (5, "response", None),
        (6, "response", None), (7, "response", None), (7, "revisit", 7),
    ]
    for row, (_, _, html) in zip(rows, PAGES):
        payload = (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        assert row["payload"] == (payload if row["record_type"] == "response" else None)
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0 if warc.write_archives(pages.limit(0), f"{tmp_path}/none") else False


def test_longest_rule_decides_and_trust_the_rest(spark):
    rules = (Rule(True, "org"), Rule(False, "bad.org", "/x/"), Rule(False, "spam.com"))
    link = '<a class="l" href="https://{}/p">'
    pages = [
        (1, "http://A.org/x?q#f", link.format("friend.net"), "org/", "allow"),
        (2, "https://www.bad.org/x/y", None, "bad.org/x/", "block"),
        (3, "http://notbad.orgs/x/", "", None, "allow"),
        (4, "http://spam.com/", "", "spam.com/", "block"),
        (5, "http://farm.net/1", link.format("Spam.com") * 3, None, "block"),
        (6, "http://friend.net", "<a href='/own'>", None, "allow"),
        (7, None, link.format("spam.com"), None, "allow"),
        (8, "no address", "", None, "allow"),
        (9, "http://org", "", None, "allow"),
    ]
    table = spark.createDataFrame([(*p[:3], "x") for p in pages], "page_id long, url string, html string, verdict string")
    rows = {r["page_id"]: r for r in url_filter.judge(table, rules, rounds=3).collect()}
    assert {i: (r["rule"], r["verdict"]) for i, r in rows.items()} == {p[0]: p[3:] for p in pages}
    assert (rows[1]["host"], rows[1]["path"], rows[7]["host"], rows[6]["path"]) == ("a.org", "/x", "", "")
    assert url_filter.judge(table.limit(0), rules).count() == 0


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    hosts = ["spam.com", *(f"h{i}.net" for i in range(1, 13))]
    pages = [(i, f"http://{h}/", f'<a href="http://{hosts[i - 1]}/">' if i else "") for i, h in enumerate(hosts)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = url_filter.judge(table, (Rule(False, "spam.com"),)).collect()
    assert len(rows) == len(hosts) and {r["verdict"] for r in rows} == {"block"}


def test_ranks_of_hosts_that_link_to_each_other_settle(spark):
    links = spark.createDataFrame([("a", "b", 2), ("b", "a", 1)], "source string, target string, n long")
    ranks = url_filter.spread(links, spark.createDataFrame([("a", 1.0)], "host string, seed double")).collect()
    first = (1 - url_filter.DAMPING) / (1 - url_filter.DAMPING**2)
    assert {r["host"]: r["rank"] for r in ranks} == pytest.approx({"a": first, "b": first * url_filter.DAMPING}, rel=1e-5)


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(5)
    text = lambda: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(200))
    clean, leaked, item = text(), text(), " ".join(f"quiz{i}" for i in range(20))
    docs = [(1, clean), (2, clean), (3, f"{leaked} {item}"), (4, "few words"), (5, text() + " password=abcdefgh12"), (6, None)]
    table = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in docs], "doc_id long, text string, n_chars long, length string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == table.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert rows.keys() == {1, 5} and "[SECRET]" in rows[5]["text"] and rows[5]["n_chars"] == len(rows[5]["text"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 5}


def test_pipeline_judges_rows_with_repeated_or_missing_ids_by_their_text(spark, tmp_path):
    rng = random.Random(6)
    item = " ".join(f"quiz{i}" for i in range(20))
    twice, named, unnamed, clean, leaked = (" ".join(f"w{rng.randint(0, 9999)}" for _ in range(200)) for _ in range(5))
    docs = [
        (1, twice), (1, twice), (None, named), (2, named), (None, unnamed), (None, unnamed),
        (3, clean), (3, f"{leaked} {item}"), (None, f"{item} {leaked[::-1]}"),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.distinct_documents(spark, table, str(tmp_path))
    kept = corpus_pipeline.clean_documents(spark, single, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, twice), (2, named), (None, unnamed), (3, clean)])
