"""Archives: exact round trips, revisits, and filters that skip payloads."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest

from voltaframe.llm.warc import archive_pages, compressed, opened_store, page_records, payload_digest, read_archives, records, use_warc

SCHEMA = "url string, html string, page_id long, payload string"
ROWS = [("http://a/", "<p>é</p>", 1, "x"), ("http://b/\r\nWARC-Type: x", "<p>é</p>", 9, "x"), (None, None, 3, None),
        ("http://c/", "", 4, "x"), ("http://d/", "WARC/1.1\r\n\r\n" * 50_000, 5, "x"), ("https://e/", "one", 6, "x")]
ROWS += [("http://copy/", "the same page", 100 + i, "x") for i in range(80)]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_every_page_comes_back(pages):
    got = {r["page_id"]: tuple(r)[1:] for r in archive_pages(pages).collect()}
    newest = {}
    for _, html, page_id, _ in ROWS:
        newest[html or ""] = max(page_id, newest.get(html or "", 0))
    for _, html, page_id, _ in ROWS:
        data, last = (html or "").encode(), newest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[page_id] == (len(data), digest, *(("response", None) if last == page_id else ("revisit", last)))
    assert len(got) == len(ROWS)


def test_empty_table(pages):
    assert archive_pages(pages.limit(0)).count() == 0


def test_payloads_and_pushed_filters(spark, pages, tmp_path, capsys):
    use_warc(spark)
    path = f"file://{tmp_path}/archives"
    page_records(pages, min_bytes=5).repartition(3).write.format("warc").mode("append").save(path)
    assert read_archives(spark, path).rdd.getNumPartitions() == 3
    responses = {r["record_id"]: r for r in read_archives(spark, path, "record_type = 'response'").collect()}
    assert bytes(responses["5"]["payload"]).decode() == ROWS[4][1] and "3" in responses and "4" in responses
    assert responses["9"]["target_uri"] == "http://b/%0D%0AWARC-Type: x"
    found = read_archives(spark, path, "target_uri like 'http://copy/%' and record_type in ('revisit', 'other') and payload is null")
    assert found.count() == 79
    found.explain("formatted")
    pushed = capsys.readouterr().out.split("PushedFilters")[1].split("\n")[0]
    assert "record_type" in pushed and "target_uri" in pushed


def test_damaged_payload_is_noticed(spark, tmp_path):
    # made up: a record whose payload was altered after it was written
    block = b"HTTP/1.1 200 OK\r\n\r\nchanged"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:{payload_digest(b'written')}\r\n"
    (tmp_path / "x.warc").write_bytes(head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")
    path = f"file://{tmp_path}"
    assert read_archives(spark, path, "record_type = 'revisit'").count() == 0
    with pytest.raises(Exception, match="damaged payload"):
        read_archives(spark, path).collect()


def made_up_record(kind: bytes, block: bytes, *headers: bytes) -> bytes:
    return b"\r\n".join([b"WARC/1.0", b"WARC-Type: " + kind, *headers, b"Content-Length: %d" % len(block), b"", block, b"", b""])


@pytest.mark.parametrize("zipped", [False, True])
def test_archives_from_elsewhere(spark, tmp_path, zipped):
    text = b"first part\r\n\r\nsecond part"
    sha256 = b"WARC-Payload-Digest: sha256:" + hashlib.sha256(text).hexdigest().encode()
    made = [made_up_record(b"resource", text, b"Content-Type: text/plain", sha256), made_up_record(b"metadata", b"via: x", b"WARC-Payload-Digest: blake9:zz"),
            made_up_record(b"warcinfo", b"software: x"), made_up_record(b"response", b"HTTP/1.1 200 OK\r\n\r\n" + text, b"Content-Type: application/http; msgtype=response", sha256),
            made_up_record(b"resource", b"", b"WARC-Target-URI: http://caf\xe9/")]
    (tmp_path / ("x.warc.gz" if zipped else "x.warc")).write_bytes(b"".join(map(gzip.compress, made)) if zipped else b"".join(made))
    got = [(r["record_type"], bytes(r["payload"])) for r in read_archives(spark, f"file://{tmp_path}").collect()]
    assert got == [("resource", text), ("metadata", b"via: x"), ("warcinfo", b"software: x"), ("response", text), ("resource", b"")]
    assert read_archives(spark, f"file://{tmp_path}", "record_type = 'resource' and target_uri like 'http://caf%'").count() == 1


def test_skipped_payloads_are_not_read():
    class Archive(io.BytesIO):
        n_read = 0

        def read(self, size=-1):
            out = super().read(size)
            self.n_read += len(out)
            return out

    noise = np.random.default_rng(0).bytes(1_000_000)
    made = [made_up_record(b"response", noise), made_up_record(b"resource", b"wanted"), made_up_record(b"response", noise)]
    archive = Archive(b"".join(map(compressed, made)))
    assert gzip.decompress(archive.getvalue()) == b"".join(made)  # other readers see ordinary members
    assert [block() for headers, block in records(archive, True) if headers[b"warc-type"] == b"resource"] == [b"wanted"]
    assert archive.n_read < 30_000


def test_names_of_stores():
    assert opened_store("dbfs:/a/b")[1] == "/dbfs/a/b" and opened_store("file:///a/b")[1] == "/a/b"
    assert opened_store("s3a://bucket/a?region=us-east-1")[1] == "bucket/a"
