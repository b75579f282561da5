"""Text likelihood over all ways to spell words with the pieces of a subword vocabulary.

The vocabulary's scores weight its pieces at first; rounds of expectation maximisation over all
distinct training words then fit the weights to the corpus.  A forward recursion in log space sums
the probability of a word over all its segmentations.  Words seen in training add their own
frequency, with the lattice as the share of new words (Witten-Bell smoothing), so that

    P(word) = (count + V * lattice(word)) / (N + V)

for N training tokens of V kinds.  A text is its words and one end, and its probability their product.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_and_text, map_texts, saved
from tidemark.llm.words import WHITE_SPACE, word_hashes

END = "\n"  # no word contains it
ROUNDS = 1
FREQUENT = 1e-6  # share of all tokens from which on a word's scores are sent to all tasks
TABLE_BITS = 22
LONG = 400  # bytes from which on a word is summed by itself
BLOCK = 1 << 16  # bytes of a long word that are held at once
STRIDE = 16  # places between two scalings
RADIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """Byte strings with log probabilities; words start with a space, which is the first piece's."""

    text: list[bytes]
    logp: np.ndarray


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a vocabulary for lower-case text, all single bytes, and the end of a text.

    Scores of merge vocabularies only rank the pieces, so weights fall with the rank as word
    frequencies do."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("\u2581", " ").encode()
            if piece == piece.lower() and b" " not in piece[1:]:
                scores[piece] = max(scores.get(piece, -np.inf), model.get_score(i))
    ranked = sorted(scores, key=lambda p: (-scores[p], p))
    ranked = [END.encode(), *ranked, *(bytes([b]) for b in range(256) if b != 10 and bytes([b]) not in scores)]
    weight = 1 / np.arange(3.0, 3.0 + len(ranked))
    return Pieces(ranked, np.log(weight / weight.sum()))


class Lattice:
    """Finds the pieces inside many words at once and sums over their segmentations."""

    def __init__(self, pieces: Pieces):
        hashes = np.zeros(len(pieces.text), np.uint64)
        for i, piece in enumerate(pieces.text):
            value = 0
            for b in piece:
                value = (value * int(RADIX) + b + 1) % (1 << 64)
            hashes[i] = value
        self.order = np.argsort(hashes)
        self.hashes, self.logp = hashes[self.order], pieces.logp
        self.longest = max(map(len, pieces.text))
        self.shift = np.uint64(64 - TABLE_BITS)
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[hashes >> self.shift] = True

    def arcs(self, chars: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(start, end, rows, pieces)`` of words of one length, by rising start."""
        length = chars.shape[1]
        for start in range(length):
            h = np.zeros(len(chars), np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                h = h * RADIX + chars[:, end - 1] + np.uint64(1)
                rows = np.flatnonzero(self.seen[h >> self.shift])
                if len(rows):
                    real, piece = self._known(h[rows])
                    yield start, end, rows[real], piece

    def _known(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of pieces, and of which."""
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        real = self.hashes[at] == h
        return real, self.order[at[real]]

    def _flat_arcs(self, chars: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(start, end, piece)`` of one long word that begin at its first ``starts`` places."""
        h, found = np.zeros(min(starts, len(chars)), np.uint64), []
        for size in range(1, min(self.longest, len(chars)) + 1):
            h = h[: len(chars) - size + 1]
            h = h * RADIX + chars[size - 1 : size - 1 + len(h)] + np.uint64(1)
            at = np.flatnonzero(self.seen[h >> self.shift])
            real, piece = self._known(h[at])
            found.append(np.stack([at[real], at[real] + size, piece]))
        start, end, piece = np.concatenate(found, axis=1)
        return start, end, piece

    def _sums(self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, begin: np.ndarray, starts: int, length: int) -> np.ndarray:
        """The log weight of all ways to each of ``length`` + 1 places, given those of the first ones, by
        pieces that begin at the first ``starts`` places.

        The sums are plain products of numbers that are scaled anew every few places, which takes far
        less time for one word than logarithms do."""
        order = np.argsort(start, kind="stable")
        weights = np.exp(self.logp[piece[order]]).tolist()
        begins, ends = start[order].tolist(), end[order].tolist()
        cuts = np.searchsorted(start[order], np.arange(0, starts + STRIDE, STRIDE)).tolist()
        total = float(begin.max())
        ways = np.exp(begin - total).tolist() + [0.0] * (length + 1 - len(begin))
        scales = []
        for i, low in enumerate(range(0, starts, STRIDE)):
            high = min(low + max(self.longest, len(begin)), length) + 1
            top = max(ways[low:high])
            total += math.log(top)
            scales.append(total)
            ways[low:high] = [w / top for w in ways[low:high]]
            for a, b, p in zip(begins[cuts[i] : cuts[i + 1]], ends[cuts[i] : cuts[i + 1]], weights[cuts[i] : cuts[i + 1]]):
                ways[b] += ways[a] * p
        with np.errstate(divide="ignore"):
            return np.log(ways) + np.take(scales, np.arange(length + 1) // STRIDE, mode="clip")

    def _long_score(self, chars: np.ndarray) -> float:
        """The log probability of one long word, a block at a time."""
        reached = np.zeros(1)
        for at in range(0, len(chars), BLOCK):
            block = min(BLOCK, len(chars) - at)
            rest = chars[at : at + block + self.longest]
            reached = self._sums(*self._flat_arcs(rest, block), reached, block, len(rest))[block:]
        return float(reached[0])

    def _long_uses(self, chars: np.ndarray) -> np.ndarray:
        """The expected uses of pieces in one long word; blocks count as words of their own."""
        uses = np.zeros(len(self.logp))
        for at in range(0, len(chars), BLOCK):
            block = chars[at : at + BLOCK]
            start, end, piece = self._flat_arcs(block, len(block))
            before = self._sums(start, end, piece, np.zeros(1), len(block), len(block))
            behind = self._sums(len(block) - end, len(block) - start, piece, np.zeros(1), len(block), len(block))[::-1]
            uses += np.bincount(piece, np.exp(before[start] + self.logp[piece] + behind[end] - before[-1]), len(uses))
        return uses

    def forward(self, chars: np.ndarray, arcs) -> np.ndarray:
        alpha = np.full((chars.shape[1] + 1, len(chars)), -np.inf)
        alpha[0] = 0
        for start, end, rows, piece in arcs:
            alpha[end, rows] = np.logaddexp(alpha[end, rows], alpha[start, rows] + self.logp[piece])
        return alpha

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word, summed over all its segmentations."""
        result = np.zeros(len(words))
        for at, chars in _by_length(words):
            if chars.shape[1] > LONG:
                result[at] = [self._long_score(word) for word in chars]
            else:
                result[at] = self.forward(chars, self.arcs(chars))[-1]
        return result

    def expected(self, words: list[str]) -> np.ndarray:
        """How often each piece is used in the words, weighted by the segmentations' probability."""
        uses = np.zeros(len(self.logp))
        for _, chars in _by_length(words):
            if chars.shape[1] > LONG:
                uses += sum(map(self._long_uses, chars))
                continue
            arcs = list(self.arcs(chars))
            alpha = self.forward(chars, arcs)
            beta = np.full(alpha.shape, -np.inf)
            beta[-1] = 0
            for start, end, rows, piece in reversed(arcs):
                through = beta[end, rows] + self.logp[piece]
                beta[start, rows] = np.logaddexp(beta[start, rows], through)
                share = np.exp(alpha[start, rows] + through - alpha[-1, rows])
                uses += np.bincount(piece, share, len(uses)) if len(piece) > 1000 else 0
                if len(piece) <= 1000:
                    np.add.at(uses, piece, share)
        return uses


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    groups: dict[int, tuple[list[int], list[bytes]]] = defaultdict(lambda: ([], []))
    for i, word in enumerate(words):
        data = word.encode() if word == END else b" " + word.encode()
        at, texts = groups[len(data)]
        at.append(i)
        texts.append(data)
    for length, (at, texts) in groups.items():
        yield np.array(at), np.frombuffer(b"".join(texts), np.uint8).reshape(-1, length)


def count_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """``(word, count)`` of all words of all texts; only texts that aren't held out are counted, so
    that words of held-out texts alone have count 0.  Every text ends in one ``END``."""
    source = docs.select(F.coalesce(~held_out, F.lit(True)).alias("used"), F.col("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for used, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen[used].update((text or "").encode("utf-8", "replace").lower().split())
                seen[used][END.encode()] += 1
            counts = dict.fromkeys(seen[False], 0) | seen[True]
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "count"])

    return source.mapInArrow(run, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Refit the weights so that the training words become likelier; each distinct word counts once,
    since the lattice stands for words not seen before."""
    for _ in range(rounds):
        now = pieces

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(now)
            uses = np.zeros(len(now.text))
            for batch in batches:
                uses += lattice.expected(batch.column(0).to_pylist())
            at = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(uses[at])], names=["piece", "uses"])

        rows = words.where("count > 0").select("word").mapInArrow(run, "piece long, uses double")
        uses = np.full(len(pieces.text), 0.1)
        for r in rows.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():  # one row a piece
            uses[r["piece"]] += r["uses"]
        pieces = Pieces(pieces.text, np.log(uses / uses.sum()))
    return pieces


def score_texts(docs: DataFrame, held_out: Column, model_file: str, rounds: int = ROUNDS) -> DataFrame:
    """Likelihoods of every text, learned from those for which ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies with one added to each count) and ``score``, both as log10.  A
    null or empty text is one end.  ``held_out`` is an expression over ``doc_id``.
    """
    texts = id_and_text(docs)
    words = saved(count_words(texts, held_out), "lattice-words")
    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    fitted = fit_pieces(words, load_pieces(model_file), rounds)

    def logs(count: np.ndarray, logp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = np.log10((count + 1) / (tokens + kinds + 1))
        if not tokens:  # nothing learned: the lattice alone
            return base, logp / np.log(10)
        with np.errstate(divide="ignore"):
            seen = np.where(count > 0, np.log(np.maximum(count, 1)), -np.inf)
        return base, (np.logaddexp(seen, np.log(kinds) + logp) - np.log(tokens + kinds)) / np.log(10)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(fitted)
        for batch in batches:
            text, count = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            base, score = logs(count, lattice.score(text))
            hashes = np.array([0 if w == END else -1 for w in text])
            hashes[hashes < 0] = word_hashes(" ".join(w for w in text if w != END), between=WHITE_SPACE)[:, 0].view(np.int64)
            columns = [pa.array(hashes), batch.column(1), pa.array(base), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "count", "base", "score"])

    scored = saved(words.mapInArrow(each, "word long, count long, base double, score double"), "lattice-scores")
    # At most 1 / FREQUENT words can be this frequent, however large the corpus is.
    often = (F.col("count") >= FREQUENT * tokens) & (F.col("count") > 0) | (F.col("word") == 0)
    table = scored.where(often).orderBy("word").toArrow()
    known = {n: table.column(n).to_numpy() for n in ("word", "count", "base", "score")}

    def start():
        end = np.searchsorted(known["word"], 0)

        def one(text: str | None) -> tuple:
            found = word_hashes(text, between=WHITE_SPACE)[:, 0].view(np.int64)
            at = np.minimum(np.searchsorted(known["word"], found), len(known["word"]) - 1)
            hit = known["word"][at] == found
            at = np.append(at[hit], end)
            return (
                len(found) + 1,
                int((known["count"][at] > 0).sum()),
                float(known["base"][at].sum()),
                float(known["score"][at].sum()),
                found[~hit],
            )

        return lambda texts: zip(*map(one, texts))

    added = "n_tokens long, n_known long, base double, score double, rare array<long>"
    source = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    part = map_texts(source, added, start)
    # A text's own figures travel with its first rare word only.  Texts without rare words get a key
    # of their own, which spreads them over the join.
    own = ("doc_id", "n_tokens", "n_known", "base", "score")
    rare = part.select("row", *own, F.posexplode_outer("rare").alias("at", "word")).select(
        "row", F.coalesce("word", "row").alias("word"), *(F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)).alias(c) for c in own)
    )
    rest = scored.where(~often).select("word", *(F.col(c).alias(f"rare_{c}") for c in ("count", "base", "score")))
    total = rare.join(rest, "word", "left").groupBy("row").agg(
        *(F.max(c).alias(c) for c in own),
        F.count_if(F.col("rare_count") > 0).alias("rare_known"),
        F.coalesce(F.sum("rare_base"), F.lit(0.0)).alias("rare_base"),
        F.coalesce(F.sum("rare_score"), F.lit(0.0)).alias("rare_score"),
    )
    return total.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_base")).alias("base_score"), (F.col("score") + F.col("rare_score")).alias("score"),
    )
