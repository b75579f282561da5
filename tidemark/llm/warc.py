"""Web archives written by all workers, the same on every run.

Pages are sorted by id over shards with fixed bounds.  Each shard rolls its files by compressed
size.  Files are written under temporary names; a manifest lists those of the tasks that
succeeded, and only these get their final names.  Equal payloads are stored once: the page with
the largest id keeps the response, the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import saved

SHARD_BYTES = 512 << 20  # payload of a shard, at most about this much
SHARDS = 64  # so many shards also for less, as far as there are pages
ROLL_BYTES = 256 << 20
IDS_PER_SHARD = 25  # sampled to place the bounds of the shards
CAPTURED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "name string, temporary string, records long, bytes long"
RECORDS = "url string, record_type string, payload_bytes long, payload_digest string, payload binary"


def record_id(page_id: object, digest: str, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}:{copy}')}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: object, url: str | None, payload: bytes, refers_to: object, copy: int, date: str) -> bytes:
    """One compressed record; ``refers_to`` is the page whose response has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block, digest = http.encode() + (payload if refers_to is None else b""), payload_digest(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest, copy),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to, digest),
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline().strip()) != b"":
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def _bounds(pages: DataFrame) -> np.ndarray:
    """Ids that divide the pages into shards of similar size.

    They come from the ids whose hashes lie below a limit, about ``IDS_PER_SHARD`` for each shard, so that
    they depend on the pages alone."""
    count, size = pages.agg(F.count("page_id"), F.sum(F.octet_length("html"))).first()
    shards = max(min(SHARDS, count // 50), (size or 0) // SHARD_BYTES, 1)
    share = min(IDS_PER_SHARD * shards / max(count, 1), 1)
    limit = min(int(share * 2**64), 2**64 - 1) - 2**63
    sample = pages.select("page_id").where(F.col("page_id").isNotNull() & (F.xxhash64("page_id") <= F.lit(limit)))
    ids = np.sort(sample.distinct().toArrow().column("page_id").to_numpy())
    step = max(len(ids) // shards, 1)
    return ids[step::step][: shards - 1]


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, date: str = CAPTURED) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)`` to the new ``folder``.

    Returns the manifest ``(name, temporary, records, bytes)``, which is also kept in the folder.
    A null html has an empty payload.  Of repeated rows of a page the first is the response and the
    others revisit it.  A page without an id can revisit others, but none can refer to it: if no page
    with an id has its payload, it keeps a response of its own.  ``folder`` is any address that both Spark and Arrow can open.
    """
    spark, folder = pages.sparkSession, folder.rstrip("/")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    bounds = _bounds(pages)
    ids = pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    keepers = ids.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    # A revisit travels as a small row of its own that sorts before its page, so that pages are
    # shuffled once only.
    revisits = (
        ids.join(keepers, "digest")
        .where("keeper IS DISTINCT FROM page_id")
        .select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "keeper")
        .distinct()
    )
    rows = pages.withColumns({
        "digest": F.sha1(F.col("html").cast("binary")), "keeper": F.lit(None).cast(ids.schema["page_id"].dataType),
    }).unionByName(revisits)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_id.to_numpy(), side="right").astype(np.int32))

    shard = F.when(F.col("page_id").isNull(), 0).otherwise(shard_of("page_id")) if len(bounds) else F.lit(0)
    ordered = (
        rows.withColumn("shard", shard)
        .repartitionByRange(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url")
        .select("shard", F.col("page_id").cast("string").alias("page_id"), "url", "html", "digest", F.col("keeper").cast("string").alias("keeper"))
    )
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"

    def write(batches: Iterator) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(staging)
        store.create_dir(base, recursive=True)
        out, name, now, number, records, seen, keeper, copy = None, "", None, 0, 0, None, None, 0

        def close() -> pd.DataFrame:
            size = out.tell()
            out.close()
            return pd.DataFrame([[name.partition("-")[2], name, records, size]], columns=["name", "temporary", "records", "bytes"])

        for batch in batches:
            for shard, page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if html is None:
                    seen, keeper, copy = (page_id, digest), refers_to, 0
                    continue
                if (page_id, digest) != seen:
                    seen, keeper, copy = (page_id, digest), None, 0
                if out and (shard != now or out.tell() >= roll_bytes):
                    number = number + 1 if shard == now else 0
                    yield close()
                    out = None
                if out is None:
                    now, records = shard, 0
                    name = f"{uuid.uuid4().hex}-pages-{shard:06d}-{number:05d}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                target = keeper if keeper is not None or not copy else page_id
                out.write(make_record(page_id, url, html.encode("utf-8", "replace"), target, copy, date))
                records, copy = records + 1, copy + 1
        if out:
            yield close()

    def write_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in write(batches):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    def publish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, temporary in zip(frame["name"], frame["temporary"]):
                source = f"{base}/{staging.rpartition('/')[2]}/{temporary}"
                # A task that runs again finds its files moved already.
                if store.get_file_info(source).type != fs.FileType.NotFound:
                    store.move(source, f"{base}/{name}")
            yield frame

    written = saved(ordered.mapInArrow(write_arrow, FILES), "warc-written")
    written.mapInPandas(publish, FILES).write.parquet(f"{folder}/manifest.parquet")
    store, base = fs.FileSystem.from_uri(folder)
    made_here = f"{base}/{staging.rpartition('/')[2]}"
    if store.get_file_info(made_here).type == fs.FileType.Directory:
        store.delete_dir(made_here)  # what is left there comes from tasks that were repeated
    return spark.read.parquet(f"{folder}/manifest.parquet")


def read_archives(spark: SparkSession, folder: str, id_type: str = "long", payloads: bool = True) -> DataFrame:
    """``page_id, url, record_type, payload_bytes, payload_digest, payload, refers_to`` of every record
    in the files of the manifest.

    Digests of responses are computed anew and must match their headers.  Revisits have the size
    and digest of the payload they refer to; theirs is null, as all are without ``payloads``."""
    folder = folder.rstrip("/")
    manifest = spark.read.parquet(f"{folder}/manifest.parquet").select("name")
    schema = f"page_id string, refers_to string, {RECORDS}"

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        columns = [c.split()[0] for c in schema.split(", ")]
        for name in (n for frame in frames for n in frame["name"]):
            rows = []
            with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for fields, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                    kept = payload if payloads and kind == "response" else None
                    rows.append((fields.get("Page-ID"), fields.get("Refers-To-Page-ID"), fields.get("WARC-Target-URI"), kind, size, digest, kept))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)

    records = manifest.repartition(max(manifest.count(), 1)).mapInPandas(read, schema)
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
