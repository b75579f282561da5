"""Spelling variants: words one edit apart, each led to the form that most texts use.

A word gets an end mark and is turned into all its rotations, as in a permuterm index.  A rotation
that ends with the edited character leaves, without that character, a prefix that two words share
exactly if they differ by replacing it; it equals a whole rotation of the word that lacks the
character.  Rotations are therefore sorted by these prefixes, and each range is scanned by itself.
A range holds one word per character at most, so that no range grows with the corpus, and it passes
on what each word needs, the number and the best of its neighbours, instead of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved, with_rank

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"A-Za-zÀ-ÿ"
END = "$"  # stands for the end of a word and is no letter
LONG = 100  # letters from which on rotations are digests
RANGE = {"range": "binary", "letter": "string", "again": "boolean"}  # again: equal to the letter before it


def word_counts(docs: DataFrame, min_length: int, min_count: int, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word of enough letters occurs in all texts."""
    found = F.regexp_extract_all(docs[text_col].cast("string"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(found).alias("word")).groupBy("word").count()
    folded = words.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("n"))
    return folded.where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """``RANGE`` rows for each place of the word: the rotation that starts there, with no letter, and
    the one that starts behind it, without the letter at that place."""

    def at(i: Column) -> Column:
        before, rest = F.substring(word, F.lit(1), i), F.substring(word, i + 1, F.length(word))
        letter, behind = F.substring(rest, 1, 1), F.substring(rest, F.lit(2), F.length(word))

        def row(start: Column, letter: Column, again: Column) -> Column:
            whole = F.concat(start, F.lit(END), before).cast("binary")
            return F.struct(whole.alias("range"), letter.alias("letter"), again.alias("again"))

        return F.array(row(rest, F.lit(""), F.lit(False)), row(behind, letter, letter == F.substring(before, -1, 1)))

    places = F.flatten(F.transform(F.sequence(F.lit(0), F.length(word)), at))
    return F.slice(places, 1, F.size(places) - 1)  # no letter stands at the end


def _digests(letters: Iterator[str]) -> Iterator[bytes]:
    """The digest of the first 0, 1, 2, ... letters."""
    seen = hashlib.md5(usedforsecurity=False)
    yield seen.digest()
    for letter in letters:
        seen.update(letter.encode())
        yield seen.digest()


def _long_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``_rotations`` for long words, with digests of both parts of a rotation instead of
    their text, so that they grow with the word and not with its square."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for rank, n, word in zip(*(c.to_pylist() for c in batch.columns)):
                ends = b"".join(_digests(reversed(word)))
                for i, before in enumerate(_digests(word)):
                    at = 16 * (len(word) - i)
                    yield rank, n, before + ends[at : at + 16], "", False
                    if len(word) > LONG and i < len(word):  # short words meet each other in the other table
                        yield rank, n, before + ends[at - 16 : at], word[i], i > 0 and word[i] == word[i - 1]

    found = rows()
    while some := list(islice(found, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names=["rank", "n", *RANGE])


def neighbours(words: DataFrame) -> DataFrame:
    """``rank, n_near, best`` for the words of ``words(rank, word, n)`` with others one edit apart.

    ``best`` is the most frequent neighbour as ``(less, rank)``, ``less`` being minus its count; the
    smaller rank wins a tie.
    """
    length = F.length("word")
    turned = words.where(length <= LONG).select("rank", "n", F.inline(_rotations(F.col("word"))))
    kinds = ", ".join(f"{name} {kind}" for name, kind in RANGE.items())
    long_words = words.where(length >= LONG).select("rank", "n", "word")
    turned = turned.unionByName(long_words.mapInArrow(_long_rotations, f"rank long, n long, {kinds}"))

    word = F.struct((-F.col("n")).alias("less"), "rank", "letter", "again")
    # Dealt out first, since a partial aggregation before the shuffle would find hardly any range twice.
    ranges = turned.repartition("range").groupBy("range").agg(F.collect_list(word).alias("found")).where(F.size("found") > 1)

    # A letter can be dropped from a double letter in two places; only the first of them counts.
    def others(x: Column) -> Column:
        return F.filter(
            "found",
            lambda y: (y["letter"] != x["letter"])
            & ~((x["letter"] == "") & y["again"]) & ~((y["letter"] == "") & x["again"]),
        )

    seen = ranges.select(F.inline(F.transform("found", lambda x: F.struct(x["rank"].alias("rank"), others(x).alias("near")))))
    best = F.array_min(F.transform("near", lambda y: F.struct(y["less"].alias("less"), y["rank"].alias("rank"))))
    return seen.where(F.size("near") > 0).groupBy("rank").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: where following the forms ends.  Each round doubles
    the steps taken, and a form is always more frequent than its word, so that rounds are few."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of all texts.

    Words are runs of Latin letters, A-Z counting as a-z, with ``min_length`` letters and ``min_count``
    occurrences or more.  Two are near if one inserted, deleted or replaced letter makes them equal.
    A word's ``form`` is its most frequent near word if that is ``ratio`` times as frequent or more,
    else null; ``root`` is where following the forms ends, the word itself if it has none.  Null and
    empty texts have no words; repeated rows count as often as they occur.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its word")
    words = with_rank(saved(word_counts(docs, min_length, min_count), "words"), "word")
    forms = words.select(F.col("rank").alias("form_rank"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    best = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.rank"))
    near = words.join(neighbours(words), "rank", "left").withColumn("form_rank", best).join(forms, "form_rank", "left")
    near = saved(near.select("word", "form", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"), "variants")
    roots = last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
