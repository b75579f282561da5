"""Secrets in text: keyword prefilter, anchored patterns near its hits, checksum validation.

One Aho-Corasick automaton finds all keywords in a single pass.  A pattern runs only where one
of its keywords begins, and a candidate whose format carries a checksum must pass it.
"""

from __future__ import annotations

import itertools
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, map_texts

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
SPAN = "array<struct<kind: string, start: int, end: int>>"


def token_checksum(found: re.Match) -> bool:
    """Whether a token's last six characters are the base-62 CRC-32 of those before them."""
    value = 0
    for c in found[2]:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(found[1].encode())


def card_checksum(found: re.Match) -> bool:
    """The Luhn check of payment card numbers."""
    digits = [int(c) for c in reversed(found[0]) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


@dataclass(frozen=True)
class Kind:
    """A kind of secret: lower-case keywords with which it begins, its pattern, and a check.

    A match that fails the check is dropped, but the search goes on behind it."""

    name: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[re.Match], bool]
    flags: int = 0


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
        re.IGNORECASE | re.ASCII,
    ),
    Kind("access", ("akia",), r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    Kind(
        "hex",
        tuple(map("".join, itertools.product("0123456789abcdef", repeat=4))),
        r"(?<![0-9a-f])[0-9a-f]+",
        lambda m: len(m[0]) >= 32,
    ),
    Kind(
        "host_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?<![A-Za-z0-9_])(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])",
        token_checksum,
    ),
    Kind(
        "card",
        tuple(map("".join, itertools.product("3456", string.digits, string.digits, string.digits))),
        r"(?<![0-9A-Za-z])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9A-Za-z])",
        card_checksum,
    ),
    Kind(
        "private_key",
        ("-----begin ",),
        # The body ends at the next five dashes, so that a text full of headers is read once.
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\sA-Za-z0-9+/=:,]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----",
        lambda m: True,
    ),
)


def scanner() -> Callable[[str | None], list[tuple[str, int, int]]]:
    """A function from a text to its ``(kind, start, end)`` spans, in code points, end exclusive.

    Per kind the spans are the leftmost matches that do not overlap; kinds may overlap."""
    keywords = ahocorasick.Automaton()
    wanted: dict[str, list[int]] = {}
    for i, kind in enumerate(KINDS):
        for word in kind.keywords:
            wanted.setdefault(word, []).append(i)
    for word, kinds in wanted.items():
        keywords.add_word(word, (len(word) - 1, tuple(kinds)))
    keywords.make_automaton()
    patterns = [re.compile(k.pattern, k.flags) for k in KINDS]

    def scan(text: str | None) -> list[tuple[str, int, int]]:
        if not text:
            return []
        # Lower-casing the UTF-8 bytes changes only A-Z, so that positions stay the same.
        lowered = text.lower() if text.isascii() else text.encode("utf-8", "replace").lower().decode()
        done, found = [0] * len(KINDS), []
        for last, (back, kinds) in keywords.iter(lowered):
            start = last - back
            for i in kinds:
                if start >= done[i] and (match := patterns[i].match(text, start)):
                    done[i] = match.end()
                    if KINDS[i].check(match):
                        found.append((start, i, match.end()))
        return [(KINDS[i].name, start, end) for start, i, end in sorted(found)]

    return scan


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row; a null or empty text has no spans."""

    def start():
        scan = scanner()
        return lambda texts: [
            [[{"kind": k, "start": s, "end": e} for k, s, e in scan(t)] for t in texts]
        ]

    return map_texts(id_and_text(docs), f"spans {SPAN}", start)


def masked(text: Column, mask: str = "[SECRET]") -> Column:
    """The text with each secret replaced by ``mask``, overlapping ones by a single mask."""

    def replace(scan: Callable, text: str | None) -> str | None:
        parts, done = [], 0
        for _, start, end in sorted(scan(text), key=lambda span: span[1:]):
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scan = scanner()
        for texts in batches:
            yield pd.Series([replace(scan, t) for t in texts], dtype=object)

    return run(text)
