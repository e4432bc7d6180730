"""Sharded WARC archives, written and read by Spark tasks.

Records are range-partitioned by URL into shards, sorted, and written as one
gzip member each into files that roll at a compressed size. Headers and digests
are made anew from the payload. A file appears under its final name only when
complete, and counts only once the manifest, written last, lists it. Shard
bounds, order, record ids and headers follow from the records alone, so a
repeated task or run writes the same files.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import re
import sys
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ship_by_value
from ledgerline.sources.sinks import checkpoint_root, cut_lineage
from ledgerline.sources.tables import table_path

MANIFEST = "file string, shard int, records long, bytes long"
RECORD = "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string"
BOUNDS_PER_SHARD = 64


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return pafs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record: a whole HTTP response, or its headers only when another record has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or record_id)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        head.insert(3, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.insert(4, f"WARC-Refers-To: <{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class RollingWriter:
    """Writes the records of one shard into files of about ``roll_bytes``, each complete before it gets its name."""

    def __init__(self, folder: str, shard: int, roll_bytes: int):
        self.fs, self.path = open_folder(folder)
        self.shard, self.roll_bytes, self.done, self.sink = shard, roll_bytes, [], None

    def add(self, record: bytes) -> None:
        if self.sink is None:
            self.name = f"shard-{self.shard:06d}-{len(self.done):04d}.warc.gz"
            self.draft = f"{self.path}/{self.name}.{uuid.uuid4().hex}.tmp"
            self.sink, self.records, self.size = self.fs.open_output_stream(self.draft, compression=None), 0, 0
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = pack.compress(record) + pack.flush()
        self.sink.write(packed)
        self.records += 1
        self.size += len(packed)
        if self.size >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.sink is not None:
            self.sink.close()
            self.fs.move(self.draft, f"{self.path}/{self.name}")
            self.done.append((self.name, self.shard, self.records, self.size))
            self.sink = None


def shard_bounds(records: DataFrame, shards: int) -> list[tuple[str, str]]:
    """Evenly spaced (url, id) keys between shards.

    They come from the records with the least hashed ids, about
    ``BOUNDS_PER_SHARD`` for each shard, so the same records always give the
    same bounds and what reaches the driver depends on ``shards`` alone.
    """
    key = F.struct(F.coalesce("url", F.lit("")).alias("url"), "record_id")
    picked = (
        records.select(key.alias("key"), F.xxhash64("record_id").alias("h"))
        .orderBy("h", "key")
        .limit(shards * BOUNDS_PER_SHARD)
        .collect()
    )
    keys = sorted((r["key"]["url"], r["key"]["record_id"]) for r in picked)
    return [keys[len(keys) * k // shards] for k in range(1, shards)] if keys else []


def write_warc(
    records: DataFrame,
    folder: str,
    shard_bytes: int = 1 << 30,
    roll_bytes: int = 1 << 30,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive ``record_id, url, payload`` rows in a new folder and return its manifest.

    Payloads are text, stored in UTF-8; NULL is empty. Ids are unique URIs.
    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the greatest ``rank`` (a column of the records) keeps the payload and
    the others refer to it. ``shard_bytes`` of payload make a shard and
    ``roll_bytes`` of compressed records a file; a record is never split. A
    NULL URL becomes the record's id. An empty table gives an empty manifest.
    """
    spark = records.sparkSession
    ship_by_value(sys.modules[__name__])
    payload = F.coalesce(F.col("payload"), F.lit(""))
    keys = cut_lineage(
        records.select(
            "record_id", "url", "rank", F.octet_length(payload).alias("size"), F.unhex(F.sha1(payload)).alias("digest")
        ),
        "warc-keys",
    )
    shards = max(1, -(-(keys.agg(F.sum("size")).first()[0] or 0) // shard_bytes))
    bounds = shard_bounds(keys, shards)
    owners = keys.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.max_by("record_id", "rank").alias("owner"), F.count("*").alias("copies")
    )
    copies = (
        keys.join(owners.where("copies > 1"), "digest")
        .where((F.col("record_id") != F.col("owner")) & (F.col("size") >= min_revisit_bytes))
        .select("record_id", "url", F.lit(None).cast("string").alias("payload"), F.col("owner").alias("refers_to"))
    )

    @F.pandas_udf("int")
    def shard_of(url: pd.Series, record_id: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(bounds, key) for key in zip(url, record_id)], dtype="int32")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = refers_to = None
        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.refers_to:  # of the record that comes next
                    refers_to = r.refers_to
                    continue
                writer = writer or RollingWriter(folder, r.shard, roll_bytes)
                writer.add(record_bytes(r.record_id, r.url, r.payload.encode(), refers_to, date))
                refers_to = None
        if writer:
            writer.close()
            yield pd.DataFrame(writer.done, columns=["file", "shard", "records", "bytes"])

    fs, path = open_folder(folder)
    fs.create_dir(path, recursive=True)
    # Payloads are moved once, to their shard. What a copy refers to goes there on its own and sorts before it.
    (
        records.select("record_id", "url", payload.alias("payload"), F.lit(None).cast("string").alias("refers_to"))
        .union(copies)
        .withColumn("shard", shard_of(F.coalesce("url", F.lit("")), F.col("record_id")))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions(F.coalesce("url", F.lit("")), "record_id", F.col("refers_to").isNull())
        .mapInPandas(write, MANIFEST)
        .write.mode("overwrite")
        .parquet(f"{folder}/manifest")
    )
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records_of(stream) -> Iterator[bytes]:
    """The gzip members of an archive file, one at a time."""
    unpack, parts = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 16):
        while chunk:
            parts.append(unpack.decompress(chunk))
            chunk = b""
            if unpack.eof:
                chunk = unpack.unused_data
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive file ends inside a record")


def parse_record(record: bytes) -> tuple[str, str, int, str, str | None]:
    """Id, type, payload size and digest of a record, and the id it refers to.

    A response's digest is computed from its payload and must equal its header.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    return fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], size, digest, refers_to and refers_to.strip("<>")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the files that a folder's manifest lists, without their payloads."""
    ship_by_value(sys.modules[__name__])
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = open_folder(folder)
        for batch in batches:
            for name in batch["file"]:
                with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    rows = []
                    for record in records_of(stream):
                        rows.append(parse_record(record))
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=COLUMNS)
                            rows = []
                    yield pd.DataFrame(rows, columns=COLUMNS)

    files = max(1, manifest.count())
    tasks = min(files, 8 * spark.sparkContext.defaultParallelism)
    return manifest.select("file").repartition(tasks).mapInPandas(read, RECORD)


COLUMNS = ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC and report what the archive holds, one row per page.

    Pages with equal payloads are stored once, under the largest page id;
    ``refers_to`` names it in the others.
    """
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    prefix = "urn:page:"
    records = pages.select(
        F.concat(F.lit(prefix), "page_id").alias("record_id"),
        "url",
        F.col("html").alias("payload"),
        F.col("page_id").alias("rank"),
    )
    write_warc(records, folder, shard_bytes=32 << 20, roll_bytes=256 << 20)
    page = F.substring_index
    return read_warc(spark, folder).select(
        page("record_id", ":", -1).cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to", ":", -1).cast("bigint").alias("refers_to"),
    )
