"""Token sequences of a fixed length, filled by harmonic packing.

Documents are cut into full sequences and a remainder.  Class k takes pieces of a k-th of the
capacity, and exactly k of them fill a sequence, so that classes are filled independently and
every worker packs its own documents without a shuffle.  A remainder is cut into the largest
pieces that fit a class; one that is nearly as long as its class allows stays whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.common import id_and_text

CAPACITY = 1024
SLACK = 0.02  # padding of a class piece, as a share of its length, that is better than a cut
WIDTH = 4  # bytes of an id: unsigned, little-endian
CACHE = 300_000

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space and what follows it up to the next white space.  The vocabulary never joins bytes
#: across such a border.  Python counts U+001C to U+001F as space, the vocabulary's split doesn't.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class TokenBytes(dict):
    """From a chunk of text to the bytes of its ids; encodes each frequent chunk once."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        ids = b"".join(i.to_bytes(WIDTH, "little") for i in self.encoding.encode_ordinary(chunk))
        if len(chunk) < 64:
            if len(self) >= CACHE:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, CHUNK.findall(text or "")))


def cut(length: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """``(k, piece length)`` for a document of the given length, in order."""
    while length:
        k = max(capacity // length, 1)  # as many whole ones fit a sequence
        if length < capacity // k * (1 - SLACK):
            k += 1
            while capacity // k > length:
                k += 1
        piece = min(length, capacity // k)
        yield k, piece
        length -= piece


def fill(documents: Iterator[tuple[object, bytes]], capacity: int = CAPACITY) -> Iterator[tuple]:
    """``(document, start, ids, document length, sequence, offset)`` of all pieces.

    Open sequences hold fewer than k pieces for each class k.  What is left in them at the end is
    packed again, longest piece first, into the first sequence with room.
    """
    sequence, waiting = 0, {}
    for name, data in documents:
        start, total = 0, len(data) // WIDTH
        for k, length in cut(total, capacity):
            pieces = waiting.setdefault(k, [])
            pieces.append((name, start, data[start * WIDTH : (start + length) * WIDTH], total))
            start += length
            if len(pieces) == k:
                yield from _placed(waiting.pop(k), sequence)
                sequence += 1
    last: list[list] = []
    room: list[int] = []
    for piece in sorted((p for ps in waiting.values() for p in ps), key=lambda p: -len(p[2])):
        length = len(piece[2]) // WIDTH
        at = next((i for i, free in enumerate(room) if free >= length), len(last))
        if at == len(last):
            last.append([])
            room.append(capacity)
        last[at].append(piece)
        room[at] -= length
    for pieces in last:
        yield from _placed(pieces, sequence)
        sequence += 1


def _placed(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield *piece, sequence, offset
        offset += len(piece[2]) // WIDTH


def pack(docs: DataFrame, ranks_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Pieces of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as unsigned little-endian 32-bit numbers.  Every document
    ends in ``end_id``, which is all there is of a null or empty text.  Repeated rows are packed as
    often as they occur.  ``ranks_file`` is the byte-level vocabulary, by default
    ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = id_and_text(docs)
    added = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    schema = T.StructType([texts.schema["doc_id"], *T.StructType.fromDDL(added).fields])
    arrow = to_arrow_schema(schema)
    end = end_id.to_bytes(WIDTH, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = TokenBytes(ranks_file), TaskContext.get().partitionId() << 40

        def documents() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                    yield doc_id, tokens.encode(text) + end

        def table(rows: list[tuple]) -> pa.RecordBatch:
            ids, starts, data, totals, sequences, offsets = zip(*rows)
            lengths = [len(d) // WIDTH for d in data]
            columns = [ids, starts, lengths, data, totals, [first + s for s in sequences], offsets]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        rows = []
        for row in fill(documents()):
            rows.append(row)
            if len(rows) == 5000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return texts.mapInArrow(run, schema)
