"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit per
failed rule, so that a policy (a named, versioned choice of rules) is a bitwise test and the
effect of leaving a rule out can be read from the same table without looking at any text again.
All of it is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text

SPACE = r"[\x20\x09-\x0D]"
PHRASE = 3  # words in the windows whose repetition is measured

#: Name, and when a document fails, in its measurements.  A rule's place is its bit: append only.
RULES = (
    ("few_words", lambda m: m["n_words"] < 50),
    ("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    ("shouting", lambda m: 10 * m["n_capitals"] > 3 * m["word_chars"]),
    ("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
)
BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}

#: The rules under which each policy rejects a document.  Published versions never change.
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "web-1": tuple(BITS),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``PHRASE`` words that occur at least twice.

    Windows are compared by 64-bit hashes, sorted so that equal ones are neighbours."""
    here = F.slice(words, 1, F.greatest(F.size(words) - (PHRASE - 1), F.lit(0)))

    def window(word: Column, at: Column) -> Column:
        rest = [F.get(words, at + i) for i in range(1, PHRASE)]
        return F.struct(F.xxhash64(word, *rest).alias("hash"), at.alias("at"))

    def repeated(windows: Column) -> Column:
        def twice(window: Column, i: Column) -> Column:
            near = (F.get(windows, i + step)["hash"] == window["hash"] for step in (-1, 1))
            return F.coalesce(next(near), F.lit(False)) | F.coalesce(next(near), F.lit(False))

        return F.filter(windows, twice)

    found = _let(F.sort_array(F.transform(here, window)), repeated)
    return F.aggregate(
        F.sort_array(F.transform(found, lambda w: w["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, at: F.struct(
            (at + PHRASE).alias("end"), (seen["n"] + PHRASE - F.greatest(seen["end"] - at, F.lit(0))).alias("n")
        ),
        lambda seen: seen["n"],
    )


def measure(text: Column) -> Column:
    """All measurements of a text as one struct of longs; a null text measures as an empty one."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    words = _let(F.array_remove(F.split(text, f"{SPACE}+"), ""), of_words)
    lines = _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), of_lines)
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols")
    capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals")
    names = (("n_words", "word_chars", "n_repeat_words"), ("n_lines", "n_dup_lines"))

    def flat(parts: Column) -> Column:
        fields = (parts[side][n].alias(n) for side, group in zip(("words", "lines"), names) for n in group)
        return F.struct(*fields, parts["n_symbols"].alias("n_symbols"), parts["n_capitals"].alias("n_capitals"))

    return _let(F.struct(words.alias("words"), lines.alias("lines"), symbols, capitals), flat)


def failure_bits(measured: Column) -> Column:
    """The bits of all failed rules, from the struct of ``measure``."""
    bits = F.lit(0).cast("long")
    for name, fails in RULES:
        bits = bits.bitwiseOR(F.when(fails(measured), BITS[name]).otherwise(0).cast("long"))
    return bits


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, the bits of the failed rules, for every row.

    A null or empty text has no words and fails ``few_words``."""
    both = _let(measure(F.col("text")), lambda m: F.struct(m.alias("m"), failure_bits(m).alias("failures")))
    return id_and_text(docs).select("doc_id", both.alias("row")).select("doc_id", "row.m.*", "row.failures")


def rejected(policy: str, failures: Column | None = None) -> Column:
    """Whether a policy rejects a row of the ledger, or a document with the given failure bits."""
    failures = F.col("failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(sum(BITS[r] for r in POLICIES[policy]))) != 0


def accepted(docs: DataFrame, policy: str) -> DataFrame:
    """The documents that a policy accepts, with all their columns."""
    return docs.where(~rejected(policy, _let(measure(docs["text"]), failure_bits)))


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many it alone rejects.

    Documents are first counted by their failure bits, so only those few counts are shuffled."""
    mask = F.lit(sum(BITS[r] for r in POLICIES[policy]))
    counts = rows.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).alias("bit")) for r in POLICIES[policy])))
    each = counts.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
    )
