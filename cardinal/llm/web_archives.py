"""Web pages as WARC archives in seekable Zstandard files.

Records are grouped into frames of a few hundred kilobytes that are compressed on their own, and each
file ends in a seek table with the sizes of its frames, inside a frame that other readers skip. So any
Zstandard tool unpacks a whole file, while a reader that looks for one page decompresses one frame: the
index beside the archives maps a page to its file, its frame and its place within that frame.

A payload of at least ``SHARED_BYTES`` is stored once. The page with the largest id holds it as a response,
all others are revisits that refer to that page.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardinal.operators.files import create, locate
from cardinal.session import list_files, materialize, new_run_dir, remove_own_output
from cardinal.sources.tables import read_table

SHARED_BYTES = 1_000
FRAME_BYTES = 256 << 10
ARCHIVE_BYTES = 256 << 20
FRAMES_READ = 64  # by one task at a time
SPREAD = 256  # parts of a group of equal payloads

# The seekable format: a skippable frame of sizes, closed by the number of frames, a descriptor and a mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, record_type string, refers_to long, archive string, frame int, offset long, length long"


class ArchiveWriter:
    def __init__(self, path: str):
        self.out, self.packer = create(path), zstandard.ZstdCompressor()
        self.sizes: list[tuple[int, int]] = []
        self.held, self.packed = bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and where it begins in it."""
        if self.held and len(self.held) + len(record) > FRAME_BYTES:
            self._close_frame()
        place = len(self.sizes), len(self.held)
        self.held += record
        return place

    def _close_frame(self) -> None:
        frame = self.packer.compress(bytes(self.held))
        self.out.write(frame)
        self.sizes.append((len(frame), len(self.held)))
        self.packed += len(frame)
        self.held = bytearray()

    def close(self) -> None:
        if self.held:
            self._close_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + FOOTER.pack(len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class ArchiveReader:
    """Single frames of a file, found through its seek table."""

    def __init__(self, path: str):
        fs, inner = locate(path)
        self.file = fs.open_input_file(inner)
        size = self.file.size()
        count, _, mark = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if mark != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - FOOTER.size - 8 * count)
        self.starts = [0]
        for packed, _ in struct.iter_unpack("<II", table):
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        begin, end = self.starts[number:number + 2]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(end - begin, begin))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    digits = (name or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def format_record(page: dict, written_at: str) -> bytes:
    """A response with its payload, or a revisit with only the HTTP headers of one."""
    payload = (page["html"] or "").encode() if page["refers_to"] is None else b""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n").encode() + payload
    fields = [("WARC-Type", "response" if page["refers_to"] is None else "revisit"), ("WARC-Record-ID", _name(page["page_id"])),
              ("WARC-Date", written_at)]
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])))
    if page["refers_to"] is not None:
        fields += [("WARC-Refers-To", _name(page["refers_to"])), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[dict]:
    """The records of a frame; a response's payload is checked against its digest."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in frame[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        start = frame.index(b"\r\n\r\n", body) + 4
        size = int(re.search(rb"Content-Length: (\d+)", frame[body:start])[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        payload = frame[start:end] if fields["WARC-Type"] == "response" else None
        if payload is not None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        yield {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
               "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To")),
               "payload_bytes": size, "payload_digest": digest, "payload": payload}
        at = end + 4


def _written(batches: Iterator[pa.RecordBatch], folder: str, written_at: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages into archives and return their index."""
    partition, archive, name = TaskContext.get().partitionId(), None, ""
    for batch in batches:
        rows = []
        for page in (row for part in range(0, batch.num_rows, 500) for row in batch.slice(part, 500).to_pylist()):
            if archive is None:
                name = f"pages-{partition:05d}-{uuid.uuid4().hex}.warc.zst"
                archive = ArchiveWriter(f"{folder}/{name}")
            record = format_record(page, written_at)
            frame, offset = archive.add(record)
            rows.append((page["page_id"], "response" if page["refers_to"] is None else "revisit", page["refers_to"], name,
                         frame, offset, len(record)))
            if archive.packed >= ARCHIVE_BYTES:
                archive.close()
                archive = None
        columns = list(zip(*rows)) if rows else [()] * 7
        types = pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["page_id", "record_type", "refers_to", "archive", "frame", "offset", "length"])
    if archive is not None:
        archive.close()


def _revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload another page holds.

    A group of equal payloads is dealt into parts, so a very common one is not gathered anywhere.
    """
    payloads = materialize(pages.where(F.col("size") >= SHARED_BYTES).select(
        "page_id", "digest", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).alias("part")), "web_archives")
    group = Window.partitionBy("digest")
    holders = payloads.groupBy("digest", "part").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("pages")) \
        .select("digest", "part", F.max("last").over(group).alias("refers_to"), F.sum("pages").over(group).alias("pages")) \
        .where("pages > 1").drop("pages")
    return payloads.join(holders, ["digest", "part"]).where("page_id != refers_to") \
        .select("page_id", "digest", "refers_to").distinct()


def write_web_archives(pages: DataFrame, path: str, written_at: dt.datetime | None = None) -> None:
    """Write every row of ``pages(page_id, url, html)`` as a record: archives to ``path/archives``, the index to
    ``path/index``.

    A null ``html`` is an empty payload, a null ``url`` leaves its header out, and white space in a URL is escaped.
    Rows without ``page_id`` are responses. If several rows share the largest id of a group of equal payloads, each of
    them is a response. Other columns are ignored; an empty table gives an empty index and no archive. Archives
    that an interrupted task left behind are not in the index and are removed.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    shared = materialize(_revisits(pages), "web_archives")
    placed = pages.join(shared, ["page_id", "digest"], "left") \
        .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = f"{path}/archives"
    placed.mapInArrow(lambda b: _written(b, folder, date), INDEX).write.parquet(f"{path}/index")
    known = {r.archive for r in spark.read.schema(INDEX).parquet(f"{path}/index").select("archive").distinct().collect()}
    for name in list_files(spark, folder):
        if name.endswith(".warc.zst") and name not in known:
            remove_own_output(spark, f"{folder}/{name}")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            archive = ArchiveReader(f"{folder}/{part['archive']}")
            for frame in range(part["first"], part["last"] + 1):
                rows = [{k: v for k, v in record.items() if k != "payload"} for record in parse_records(archive.frame(frame))]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))


def read_web_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest`` of every record, read from the archives."""
    folder, index = f"{path}/archives", spark.read.schema(INDEX).parquet(f"{path}/index")
    parts = index.groupBy("archive", F.floor(F.col("frame") / FRAMES_READ)).agg(
        F.min("frame").alias("first"), F.max("frame").alias("last")).select("archive", "first", "last")
    return parts.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(
        lambda b: _read(b, folder), "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                    "payload_digest string")


def _fetched(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    archive = frame = None
    opened = held = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["archive"] != opened:
                opened, held, archive = row["archive"], None, ArchiveReader(f"{folder}/{row['archive']}")
            if row["frame"] != held:
                held, frame = row["frame"], archive.frame(row["frame"])
            record = next(parse_records(frame[row["offset"]:row["offset"] + row["length"]]))
            yield pa.RecordBatch.from_pydict({"page_id": [row["page_id"]], "html": [record["payload"].decode()]})


def fetch_pages(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``page_id, html`` of the pages whose ``page_id`` is in ``wanted``; only the frames that hold them are read.

    A revisit gives the payload of the page that it refers to. Ids that no page has give no row.
    """
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    asked = index.join(wanted.select("page_id").distinct(), "page_id").select(
        "page_id", F.coalesce("refers_to", "page_id").alias("holder"))
    held = index.where("record_type = 'response'").select(F.col("page_id").alias("holder"), "archive", "frame", "offset", "length")
    places = asked.join(held, "holder").repartition("archive", "frame").sortWithinPartitions("archive", "frame", "offset")
    return places.mapInArrow(lambda b: _fetched(b, f"{path}/archives"), "page_id long, html string")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the records back."""
    path = new_run_dir(spark, "web_archives")
    write_web_archives(read_table(spark, root, "pages"), path)
    return read_web_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
