"""Web archives: write records as WARC files, and read them back in parallel.

Each record is a gzip member of its own, so archives can be cut anywhere.  The writer stores one full
copy of every larger payload; repeats are revisit records that name it.  The reader gives each task a
byte range of a file.  A task looks for gzip magic numbers in its range, keeps those whose decoded
start is a WARC header, and reads every record that starts in the range to its end.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
HEADER = b"WARC/"
GZIP = 31  # zlib's window bits for a gzip wrapper
CHUNK = 1 << 18
#: Bytes of payload that a reading task hands over at once.
BATCH_BYTES = 8 << 20
RECORD_SCHEMA = ("record_id string, record_type string, url string, refers_to string, "
                 "payload_digest string, payload_bytes bigint, payload binary, truncated boolean")


def with_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 in hex) and ``refers_to``.

    Of records with equal payloads of at least ``min_bytes``, the one with the largest id is stored in
    full; ``refers_to`` of the others is its id.  Repeats are counted per task before the shuffle, and
    the join only needs one row for each repeated payload, so a payload that fills a third of the
    table stays spread over many tasks.
    """
    hashed = records.withColumn("digest", F.sha1("payload"))
    repeated = (hashed.where(F.length("payload") >= min_bytes)
                .groupBy("digest").agg(F.max("id").alias("newest"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").select("digest", "newest"))
    return (hashed.join(repeated, "digest", "left")
            .withColumn("refers_to", F.when(F.col("id") < F.col("newest"), F.col("newest"))).drop("newest"))


def record_bytes(id_: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str,
                 level: int) -> bytes:
    """One record as a gzip member whose last byte is zero.

    A member ends with its size, lowest byte first.  From 16 MB on the last byte may not be zero;
    an empty member, which readers skip, then follows.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    safe_url = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", None if id_ is None else f"<urn:record:{id_}>"),
              ("WARC-Date", date), ("WARC-Target-URI", safe_url or None),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
              ("WARC-Refers-To", None if refers_to is None else f"<urn:record:{refers_to}>"),
              ("WARC-Profile", None if refers_to is None else
               "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    member = packer.compress(head.encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()
    if member[-1]:
        empty = zlib.compressobj(level, zlib.DEFLATED, GZIP)
        member += empty.compress(b"") + empty.flush()
    return member


def write_archives(records: DataFrame, path: str, date: str, min_bytes: int = 1000, level: int = 4) -> None:
    """Write ``id``, ``url`` and ``payload`` (binary) rows as archive files under ``path``.

    Spark's text writer stores the files, so any file system that Spark writes to will do and a task
    that is run again leaves no second copy.  It ends each row with a separator; the record's own
    last byte, always zero, is that separator.  A null payload is an empty one; a null id or url is
    left out of the record.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                rows = batch.slice(row, 64).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([record_bytes(
                    r["id"], r["url"], r["payload"], r["digest"], r["refers_to"], date, level)[:-1]
                    for r in rows], pa.binary())], names=["record"])

    full = records.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    (with_revisits(full, min_bytes).select("id", "url", "payload", "digest", "refers_to")
     .mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").text(path))


def read_member(file: pa.NativeFile, start: int) -> tuple[bytes, int, bool] | None:
    """The decoded gzip member at ``start``, where it ends, and whether the file breaks off inside it.

    None if no WARC record begins there: the magic number was part of compressed data.
    """
    unpacker, parts, at, seen = zlib.decompressobj(GZIP), [], start, b""
    while not unpacker.eof:
        data = file.read_at(CHUNK, at)
        if not data:
            break
        at += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if len(seen) < len(HEADER):
            seen += parts[-1][:len(HEADER)]
            if not HEADER.startswith(seen[:len(HEADER)]):
                return None
    if not seen.startswith(HEADER):
        return None
    return b"".join(parts), at - len(unpacker.unused_data), not unpacker.eof


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[bytes, bool]]:
    """Every record that starts in the range, decoded, and whether it is truncated."""
    while start < end:
        window = file.read_at(min(CHUNK, end - start) + len(MAGIC) - 1, start)
        at = window.find(MAGIC)
        if at < 0:
            start += max(1, len(window) - len(MAGIC) + 1)
            continue
        start += at
        member = read_member(file, start)
        if member is None:
            start += 1
        else:
            yield member[0], member[2]
            start = member[1]


def parse_record(data: bytes, truncated: bool) -> tuple:
    """A decoded record as the values of ``RECORD_SCHEMA``."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[:int(fields.get("content-length") or 0)]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        sizes = [line[15:] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
        size = int(sizes[0]) if sizes else None
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "")
    urn = [fields[k][1:-1].removeprefix("urn:record:") if k in fields else None
           for k in ("warc-record-id", "warc-refers-to")]
    return (urn[0], kind, fields.get("warc-target-uri"), urn[1],
            base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None,
            len(block) if size is None else size, None if kind == "revisit" else block, truncated)


def read_archives(spark: SparkSession, path: str, split_bytes: int = 64 << 20) -> DataFrame:
    """All records under ``path``: ``RECORD_SCHEMA``, one row for each record.

    ``payload_digest`` and ``payload_bytes`` describe the full payload, also for revisits, which have
    no ``payload`` of their own.  A record that the file breaks off in is returned as far as it goes
    and marked ``truncated``.  Executors must reach the file system by the same address as Spark.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.bool_()]

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        rows, size = [], 0
        for part in (p for batch in batches for p in batch.to_pylist()):
            store, name = open_store(part["path"])
            with store.open_input_file(name) as file:
                for data, truncated in records_in_range(file, part["start"], part["end"]):
                    rows.append(parse_record(data, truncated))
                    size += len(data)
                    if size > BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
        if rows:
            yield as_batch(rows)

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .where("length > 0").select("path", "length"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes).cast("bigint")))
    ranges = (files.select("path", "length", starts.alias("start"))
              .select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")))
    # a set number of partitions, as the few bytes of this list would otherwise all go to one task
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(read, RECORD_SCHEMA)


def open_store(path: str):
    """The file system of a path as Spark writes it (``file:/x``, ``hdfs://host/x``), and the path in it."""
    from pyarrow.fs import FileSystem

    scheme, _, rest = path.partition(":/")
    return FileSystem.from_uri(path if rest.startswith("/") else f"{scheme}:///{rest}")
