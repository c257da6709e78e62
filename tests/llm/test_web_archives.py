"""Archives come back as written, and single pages are found in them."""

import datetime as dt
import hashlib
import io
import os

import pytest
import zstandard

from cardinal.llm import web_archives as W
from cardinal.session import new_run_dir

SCHEMA = "page_id long, url string, html string, digest string, part int"


@pytest.fixture(scope="module")
def rows():
    common, exact = "<p>" + "ü" * 600, "x" * 1000
    made = [(i, f"https://example.org/{i}", common if i % 3 == 0 else f"<h1>page {i}</h1>" * (i % 90)) for i in range(300)]
    made += [(400, None, exact), (401, "https://example.org/a b\r\nWARC-Type: x", exact), (402, "", exact[1:]), (403, "", exact[1:]),
             (404, "u", None), (405, "u", ""), (406, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 2), (407, "u", "long " * 200_000), (None, "u", common)]
    return [(*row, None, 7) for row in made]


@pytest.fixture(scope="module")
def path(spark, rows):
    out = new_run_dir(spark, "archives_test")
    W.write_web_archives(spark.createDataFrame(rows, SCHEMA), out, dt.datetime(2025, 1, 2, 3, 4, 5))
    return out


def test_records_come_back(spark, rows, path):
    payloads = {page_id: (html or "").encode() for page_id, _, html, *_ in rows}
    last = {}
    for page_id, payload in payloads.items():
        if len(payload) >= 1000 and page_id is not None:
            last[payload] = max(page_id, last.get(payload, page_id))
    want = {}
    for page_id, payload in payloads.items():
        holder = last.get(payload, page_id)
        kind = ("response", None) if page_id is None or holder == page_id else ("revisit", holder)
        want[page_id] = (*kind, len(payload), hashlib.sha1(payload).hexdigest())
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in W.read_web_archives(spark, path).collect()}
    assert got == want
    urls = {r.page_id: r.url for r in W.read_web_archives(spark, path).collect()}
    assert urls[400] is None and urls[401] == "https://example.org/a%20b%0D%0AWARC-Type:%20x" and urls[7] == "https://example.org/7"


def test_any_zstandard_reader_unpacks_whole_archives(rows, path):
    folder = f"{path}/archives".removeprefix("file:")
    text = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(open(f"{folder}/{name}", "rb").read()), read_across_frames=True)
                    .read() for name in os.listdir(folder) if name.endswith(".zst"))
    assert text.count(b"WARC-Date: 2025-01-02T03:04:05Z\r\n") == len(rows)


def test_single_pages_are_found(spark, rows, path):
    wanted = [0, 1, 3, 297, 401, 404, 406, 407, 999]
    got = W.fetch_pages(spark, path, spark.createDataFrame([(i,) for i in wanted * 2], "page_id long")).collect()
    assert sorted(map(tuple, got)) == [(i, html or "") for i, _, html, *_ in rows if i in wanted]


def test_damage_is_noticed():
    page = {"page_id": 1, "url": None, "html": "text", "size": 4, "digest": hashlib.sha1(b"text").hexdigest(), "refers_to": None}
    record = W.format_record(page, "2025-01-02T03:04:05Z")
    assert next(W.parse_records(record))["payload"] == b"text"
    with pytest.raises(ValueError, match="damaged"):
        next(W.parse_records(record.replace(b"text", b"test").replace(b"test/html", b"text/html")))


def test_repeated_rows_and_empty_tables(spark):
    page = (9, "u", "y" * 1000, None, 7)
    path = new_run_dir(spark, "archives_test")
    W.write_web_archives(spark.createDataFrame([page, page, (3, *page[1:]), (3, *page[1:])], SCHEMA), path)
    assert sorted((r.page_id, r.refers_to) for r in W.read_web_archives(spark, path).collect() if r.refers_to) == [(3, 9), (3, 9)]
    empty = new_run_dir(spark, "archives_test")
    W.write_web_archives(spark.createDataFrame([], SCHEMA), empty)
    assert W.read_web_archives(spark, empty).count() == 0
