"""Near-duplicate groups by SimHash, found with Golay codes.

The binary Golay code maps every 23-bit value to one of 4096 codewords at most three bits away.
Values that differ in one bit often share their codeword, and always one of the few codewords
that a single flip can reach.  Fingerprints are cut into three segments; three differing bits
leave, by the pigeonhole principle, one of these cases:

* one segment agrees and another differs in at most one bit;
* each segment differs in exactly one bit, so that half of the third one agrees.

Each case is a join key made of exact bits and codeword numbers.  Candidates are verified by
their bit distance.  Fingerprints that share a key with very many others are linked without
pairs, through the points of the bit space near them.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, map_texts, saved
from tidemark.llm.components import components

SHINGLE = 3
DISTANCE = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
HALVES = ((43, 10), (53, 11))  # of the last segment
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
CROWDED = 2000  # fingerprints with one key, from which on they are linked without pairs


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text's word shingles; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ones, count = np.zeros(64, np.int64), max(len(words) - SHINGLE + 1, 1)
    for first in range(0, count, 1 << 15):  # blocks bound the memory of long texts
        part = words[first : first + (1 << 15) + SHINGLE - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(SHINGLE)))) if count > 1 else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, bits)``, the fingerprint as a signed long, for every row."""
    return map_texts(
        id_and_text(docs),
        "bits long",
        lambda: lambda texts: [np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)],
    )


@lru_cache(maxsize=1)
def golay_decoder() -> np.ndarray:
    """The codeword number of each 23-bit value, from the code's generator polynomial."""
    words = np.zeros(1, np.int64)
    for i in range(12):
        words = np.concatenate([words, words ^ (GENERATOR << i)])
    decoder = np.zeros(1 << 23, np.int16)
    for flips in range(4):
        for bits in itertools.combinations(range(23), flips):
            decoder[words ^ sum(1 << b for b in bits)] = np.arange(4096)
    return decoder


def _cut(bits: np.ndarray, segment: tuple[int, int]) -> np.ndarray:
    return (bits >> np.uint64(segment[0])) & np.uint64((1 << segment[1]) - 1)


def join_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, side, key)`` of all join keys of the fingerprints.

    Two fingerprints within ``DISTANCE`` have a common key, one of them on side 0 and the other on
    side 1, whichever of them is on which side.
    """
    decoder, rows = golay_decoder(), np.arange(len(bits))
    exact = [_cut(bits, s) for s in SEGMENTS]
    own = [decoder[s].astype(np.uint64) for s in exact]
    near = []  # (row, codeword) for all codewords of a segment with up to one flipped bit
    for segment, (_, width) in zip(exact, SEGMENTS):
        flips = np.array([0, *(1 << b for b in range(width))], np.uint64)
        codes = np.sort(decoder[segment[:, None] ^ flips], axis=1)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        near.append((np.nonzero(new)[0], codes[new].astype(np.uint64)))
    made = []

    def add(side: int, case: int, row: np.ndarray, exact_bits: np.ndarray, code: np.ndarray) -> None:
        key = (exact_bits << np.uint64(12) | code) << np.uint64(3) | np.uint64(case)
        made.append((row, np.full(len(row), side, np.int8), key.view(np.int64)))

    for case, (i, j) in enumerate(itertools.permutations(range(3), 2)):
        add(0, case, near[j][0], exact[i][near[j][0]], near[j][1])
        add(1, case, rows, exact[i], own[j])
    for case, half in enumerate(HALVES, 6):
        part = _cut(bits, half) << np.uint64(12)
        add(0, case, near[0][0], (part | own[1])[near[0][0]], near[0][1])
        add(1, case, near[1][0], part[near[1][0]] | near[1][1], own[0][near[1][0]])
    return tuple(np.concatenate(c) for c in zip(*made))


def _keyed(prints: DataFrame) -> DataFrame:
    schema = pa.schema([("bits", pa.int64()), ("side", pa.int8()), ("key", pa.int64())])

    def run(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            row, side, key = join_keys(bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(bits[row]), pa.array(side), pa.array(key)], schema=schema)

    return prints.select("bits").mapInArrow(run, "bits long, side tinyint, key long")


def _crowd_links(crowd: DataFrame) -> DataFrame:
    """Connect fingerprints within three bits of each other, with work linear in their number.

    Two such fingerprints have a point at most one bit from the one and two bits from the other.
    All fingerprints within two bits of a point are linked to the smallest one within one bit."""
    masks = [sum(1 << b for b in bits) for n in range(3) for bits in itertools.combinations(range(64), n)]
    masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    points = crowd.select("bits", F.posexplode(masks).alias("at", "mask")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("point"), (F.col("at") <= 64).alias("close")
    )
    centres = points.where("close").groupBy("point").agg(F.min("bits").alias("a"))
    return points.join(centres, "point").where("a != bits").select("a", F.col("bits").alias("b")).distinct()


def links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(a, b)`` links that connect exactly the distinct fingerprints within ``DISTANCE``."""
    keyed = saved(_keyed(prints), "simhash-keys")
    heavy = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("key")
    heavy = saved(heavy, "simhash-crowded")
    if heavy.isEmpty():
        usual, extra = keyed, None
    else:
        usual = keyed.join(heavy, "key", "left_anti")
        extra = _crowd_links(keyed.join(heavy, "key", "left_semi").select("bits").distinct())
    one, two = (usual.where(F.col("side") == s).select("key", F.col("bits").alias(n)) for s, n in enumerate("ab"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE
    found = one.join(two, "key").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
    return found.unionByName(extra) if extra is not None else found


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest id reachable over fingerprints at most ``DISTANCE`` bits
    apart.  Texts without words have fingerprint zero and are linked like others.  Repeated rows
    get equal results; a null id names no group unless all ids of its group are null.
    """
    prints = saved(fingerprints(docs), "simhash")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    group = components(links(distinct))
    named = distinct.join(group, distinct["bits"] == group["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    named = saved(named, "simhash-groups")
    # Only fingerprints in groups of several need the smallest id of other fingerprints.
    roots = named.groupBy("root").agg(F.min("first").alias("component_id"))
    result = named.join(roots, "root").select("bits", "component_id")
    return prints.join(result, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
