"""WARC archives as a Spark data source, and the archiving of fetched pages.

``spark.read.format("warc")`` plans one partition per archive file, takes over
filters on the record type and other header fields, reads each record's
headers first and skips the payload of records that the filters rule out.
Archives written here state the compressed length of each record, so skipped
payloads aren't even decompressed; archives from elsewhere are read through.
``df.write.format("warc")`` writes one archive per task; files appear under
their final names only when the whole job has succeeded.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from voltaframe.session import work_dir

#: What the reader returns; the writer takes the same columns, of which those it can derive may be missing.
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": b"WARC-Record-ID", "record_type": b"WARC-Type", "target_uri": b"WARC-Target-URI",
           "refers_to": b"WARC-Refers-To", "payload_digest": b"WARC-Payload-Digest"}
SAME_PAYLOAD = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 3
#: A batch ends after so many records or bytes of payload.
ROWS_PER_BATCH, BYTES_PER_BATCH = 64, 16_000_000
#: Names that Spark and the archive reader have for the same stores.
STORES = {"s3a://": "s3://", "s3n://": "s3://", "wasb://": "abfs://", "wasbs://": "abfss://", "dbfs:/": "file:///dbfs/"}
#: How digests are stated, as name: value, with the value in base32 or hexadecimal.
DIGESTS = ("sha1", "sha256", "sha512", "md5")


def opened_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path in any form that Spark takes, and the path there."""
    for name, same in STORES.items():
        if path.startswith(name):
            path = same + path.removeprefix(name).lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """The digest of a payload as archives state it: upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def has_digest(payload: bytes, stated: str) -> bool:
    """Whether a payload has a digest such as ``sha256:...``, SHA-1 if no kind is named; unknown kinds pass."""
    kind, _, value = stated.rpartition(":")
    if (kind.lower().replace("-", "") or "sha1") not in DIGESTS:
        return True
    digest = hashlib.new(kind.lower().replace("-", "") or "sha1", payload).digest()
    return value.upper().rstrip("=") in (base64.b32encode(digest).decode().rstrip("="), digest.hex().upper())


def header_value(value: str) -> bytes:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value).encode()


def record_bytes(row: dict, date: bytes) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP headers alone."""
    revisit = row["record_type"] == "revisit"
    payload = b"" if revisit else row["payload"] or b""
    size = row["payload_bytes"] if revisit else len(payload)
    digest = row["payload_digest"] if revisit else payload_digest(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    head = [b"WARC/1.1", b"WARC-Date: " + date, b"WARC-Payload-Digest: sha1:" + digest.encode(),
            b"Content-Type: application/http;msgtype=response", b"Content-Length: %d" % len(block)]
    for column in ("record_id", "refers_to"):
        if row[column] is not None:
            head.append(HEADERS[column] + b": <" + header_value(row[column]) + b">")
    for column in ("record_type", "target_uri"):
        if row[column] is not None:
            head.append(HEADERS[column] + b": " + header_value(row[column]))
    if revisit:
        head.append(b"WARC-Profile: " + SAME_PAYLOAD)
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def compressed(record: bytes) -> bytes:
    """A gzip member of its own for a record; an extra field holds the lengths of the member and of the record."""
    deflate = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    length = 24 + len(body) + 8
    if max(length, len(record)) >= 2**32:
        return gzip.compress(record, GZIP_LEVEL, mtime=0)
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(record)) + body
            + struct.pack("<II", zlib.crc32(record), len(record)))


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ").encode()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = opened_store(self.path)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/_{name}", compression=None)
                out.write(compressed(record_bytes(batch.slice(i, 1).to_pylist()[0], self.date)))
        if out is None:
            return WrittenFile(None)
        out.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, root = opened_store(self.path)
        store.create_dir(root)
        for m in messages:
            if m and m.name:
                store.move(f"{root}/_{m.name}", f"{root}/{m.name}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, root = opened_store(self.path)
        for m in messages:
            if m and m.name:
                store.delete_file(f"{root}/_{m.name}")


@dataclass
class ArchiveFile(InputPartition):
    path: str


def read_headers(stream: io.BufferedIOBase) -> dict[bytes, bytes] | None:
    """The next record's headers by lower-case name; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers = {}
    while (line := stream.readline().strip()):
        name, _, value = line.partition(b":")
        headers[name.strip().lower()] = value.strip()
    return headers


def member_length(archive: pa.NativeFile, start: int) -> int:
    """The stated length of the gzip member at ``start``; 0 at the end of the archive or if none is stated."""
    archive.seek(start)
    head = archive.read(24)
    stated = len(head) == 24 and head[:4] == b"\x1f\x8b\x08\x04" and head[10:16] == struct.pack("<H2sH", 12, b"sl", 8)
    return struct.unpack("<I", head[16:20])[0] if stated else 0


def records(archive: pa.NativeFile, zipped: bool) -> Iterator[tuple[dict[bytes, bytes], Callable[[], bytes]]]:
    """The headers of each record, and a function that reads its block; a block that isn't asked for is skipped."""
    start = 0
    while zipped and (length := member_length(archive, start)):
        archive.seek(start)
        stream, head, left = zlib.decompressobj(16 + zlib.MAX_WBITS), b"", length
        while b"\r\n\r\n" not in head:
            part = stream.unconsumed_tail or archive.read(min(left, 8_192))
            left -= 0 if stream.unconsumed_tail else len(part)
            if not part:
                raise ValueError("a record ends within its headers")
            head += stream.decompress(part, 4_096)

        def block(start: int = start, length: int = length, at: int = head.index(b"\r\n\r\n") + 4) -> bytes:
            archive.seek(start)
            return gzip.decompress(archive.read(length))[at:-4]

        yield read_headers(io.BytesIO(head)), block
        start += length
    archive.seek(start)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=archive) if zipped else archive, 1 << 20)
    while (headers := read_headers(stream)) is not None:
        size, asked = int(headers[b"content-length"]), []

        def next_block(size: int = size, asked: list = asked) -> bytes:
            asked.append(True)
            return stream.read(size)

        yield headers, next_block
        if not asked:
            stream.seek(size, io.SEEK_CUR)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = opened_store(self.path)
        found = store.get_file_info(fs.FileSelector(root)) if store.get_file_info(root).type == fs.FileType.Directory \
            else [store.get_file_info(root)]
        files = sorted((-f.size, f.path) for f in found if f.is_file and f.base_name[0] not in "._")
        return [ArchiveFile(path) for _, path in files]  # the largest first

    def wanted(self, row: dict) -> bool:
        def holds(f: Filter) -> bool:
            value = row[f.attribute[0]]
            if value is None:
                return False
            return (value.startswith(f.value) if isinstance(f, StringStartsWith)
                    else value in (f.value if isinstance(f, In) else [f.value]))

        return all(map(holds, self.filters))

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty archive folder has no partitions
            return
        store, _ = opened_store(self.path)
        schema = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]])
                            for x in RECORD.split(", ")])
        rows: list[dict] = []
        held = 0
        with store.open_input_file(partition.path) as archive:
            for headers, block in records(archive, partition.path.endswith(".gz")):
                row = {c: v.decode("utf-8", "replace").strip("<>") if (v := headers.get(h.lower())) is not None else None
                       for c, h in HEADERS.items()}
                if row["payload_digest"]:
                    row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
                if not self.wanted(row):
                    continue
                rows.append(row | self.payload(row, block(), headers.get(b"content-type", b"").lower()))
                held += len(rows[-1]["payload"] or b"")
                if len(rows) == ROWS_PER_BATCH or held >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def payload(self, row: dict, block: bytes, content_type: bytes) -> dict:
        """Length and bytes of a record's payload; a stored payload must have the stated digest.

        A block of HTTP traffic begins with its headers; any other is all payload.
        """
        head, payload = b"", block
        if content_type.startswith(b"application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        if row["record_type"] == "revisit":
            stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
            return {"payload_bytes": int(stated[1]) if stated else None, "payload": None}
        if row["payload_digest"] and not has_digest(payload, row["payload_digest"]):
            raise ValueError(f"damaged payload in record {row['record_id']}")
        return {"payload_bytes": len(payload), "payload": payload if self.with_payload else None}


class WarcSource(DataSource):
    """Options: the path, and ``payload=false`` to check payloads but not return them."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added: use mode append")
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Make the format known to a session, with filters handed to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_archives(spark: SparkSession, path: str, where: str = "true", payload: bool = True) -> DataFrame:
    """The records of an archive or a folder of archives that satisfy a SQL condition.

    Every condition needs a frame of its own, as here: Spark keeps the first
    filters that it pushes into a loaded frame of a Python source for all later
    queries on that frame.
    """
    use_warc(spark)
    return spark.read.format("warc").option("payload", str(payload)).load(path).where(where)


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """One record per row of ``pages(page_id, url, html)``.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest
    id is the response; the others become revisits that refer to it and carry
    no payload.  A null html is an empty payload, a null url no header.  Repeated
    rows of the responding page are responses each.  Other columns are not read.
    """
    records = pages.select(
        F.col("page_id").cast("string").alias("record_id"), "page_id", F.col("url").alias("target_uri"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    records = records.withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    newest = records.groupBy("sha1").agg(F.max("page_id").alias("newest"))
    revisit = F.expr(f"payload_bytes >= {min_bytes} and not page_id <=> newest")
    return records.join(newest, "sha1").select(
        "record_id", F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, F.col("newest").cast("string")).alias("refers_to"),
        base32(F.col("sha1")).alias("payload_digest"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def base32(hexadecimal):
    """The base32 text of a SHA-1 in hexadecimal: eight groups of 20 bits, four letters each."""
    bits = [F.conv(F.substring(hexadecimal, 1 + 5 * i, 5), 16, 10).cast("int") for i in range(8)]
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.concat(*[F.substring(letters, F.shiftright(b, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                      for b in bits for shift in (15, 10, 5, 0)])


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, read them back, and describe each record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    ``path`` is a new folder; by default one under the shared checkpoint folder.
    """
    spark = pages.sparkSession
    use_warc(spark)
    path = path or work_dir(spark, "archives")
    page_records(pages).write.format("warc").mode("append").save(path)
    return read_archives(spark, path, payload=False).select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                       "record_type", F.col("refers_to").cast("long").alias("refers_to"))
