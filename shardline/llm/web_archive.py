"""Web archives (WARC) with a two-level capture index.

Records are written one gzip member each, so any of them can be read on its own. The index
sorts captures by URL with the host reversed (``com,example)/path``), packs them into
compressed blocks, and keeps a sparse directory with the first and last key of each block:
a lookup finds its block, searches it by halving and reads just the record.
"""

from __future__ import annotations

import base64
import bisect
import datetime
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.files import locate
from shardline.llm.text import staged
from shardline.session import work_folder
from shardline.sources.tables import read_table

BLOCK = 3000
"""Captures in a block of the index."""

FILE_BYTES = 1 << 30
"""A task starts another archive once one has this size."""

READ_BYTES = 8 << 20
"""Neighbouring records are read together, up to this size."""

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
"""The profile that the format gives revisits of an equal payload."""

CAPTURE = "key string, page_id bigint, file string, offset bigint, length bigint"
DIRECTORY = "first_key string, last_key string, file string, offset bigint, length bigint"
RECORD = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that pages of a domain sort together; '' for none."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").split(".")
    except ValueError:
        return url
    return f"{','.join(reversed(host))}){parts.path}{'?' + parts.query if parts.query else ''}" if url else ""


def record(page: dict, date: str) -> bytes:
    """One gzipped WARC record; a response holds an HTTP response, a revisit names the response and has no body."""
    response = page["keeper"] is None
    body = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode() + page["payload"]
            if response else b"")
    header = {"WARC-Type": "response" if response else "revisit", "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
              "WARC-Target-URI": " ".join((page["url"] or "").split()), "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode(),
              "X-Payload-Length": len(page["payload"]), "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if not response:
        header |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{page['keeper']}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 5, mtime=0)


def parse(member: bytes) -> dict:
    head, _, rest = member.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: None if header.get(name, "None").strip("<>").endswith("None") else int(header[name].strip("<>").rpartition(":")[2])
    return {"page_id": number("WARC-Record-ID"), "url": header["WARC-Target-URI"], "payload": rest[:int(header["Content-Length"])].partition(b"\r\n\r\n")[2],
            "payload_bytes": int(header["X-Payload-Length"]), "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": header["WARC-Type"], "refers_to": number("WARC-Refers-To")}


def new_file(folder: str, kind: str):
    """A file of this task alone: a repeated task writes another, and only the finished one's rows are used."""
    files, name = locate(folder)
    files.create_dir(name)
    own = f"{kind}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
    return f"{folder}/{own}", files.open_output_stream(f"{name}/{own}")


def write_records(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    path, out = None, None
    for batch in batches:
        rows = []
        for start in range(len(batch)):
            page = batch.slice(start, 1).to_pylist()[0]
            if out is None or out.tell() > FILE_BYTES:
                if out is not None:
                    out.close()
                path, out = new_file(folder, "archive")
            member, at = record(page, date), out.tell()
            out.write(member)
            rows.append((url_key(page["url"]), page["page_id"], path, at, len(member)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 5, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["key", "page_id", "file", "offset", "length"])
    if out is not None:
        out.close()


def write_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Compress sorted captures in blocks and yield their directory."""
    waiting, entries, path, out = [], [], None, None

    def close(block):
        data, at = gzip.compress("\n".join(json.dumps(c) for c in block).encode(), mtime=0), out.tell()
        out.write(data)
        entries.append((block[0][0], block[-1][0], path, at, len(data)))
    for batch in batches:
        waiting += zip(*(batch.column(n).to_pylist() for n in ("key", "page_id", "file", "offset", "length")))
        if waiting and out is None:
            path, out = new_file(folder, "index")
        while len(waiting) >= BLOCK:
            close(waiting[:BLOCK])
            waiting = waiting[BLOCK:]
    if waiting:
        close(waiting)
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], ["first_key", "last_key", "file", "offset", "length"])


def archive_pages(pages: DataFrame, folder: str, date: datetime.datetime | None = None) -> DataFrame:
    """Write (page_id, url, html) as archives and index in ``folder``; return the index's directory.

    Of pages with equal html, that with the largest page_id is stored; the others become
    revisits that refer to it. Null html is empty. Pages repeating that id are stored too.
    ``folder`` must be on a file system that all executors share. ``date`` is when the pages
    were captured, by default now.
    """
    captured = (date or datetime.datetime.now()).astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = staged(rows.groupBy("sha1").agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "archive-shared")
    keeper = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    captures = staged(rows.join(shared, "sha1", "left").select("page_id", "url", "payload", keeper.alias("keeper"))
                      .mapInArrow(lambda b: write_records(b, folder, captured), CAPTURE), "archive-captures")
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staged(captures.repartitionByRange(tasks, "key", "page_id").sortWithinPartitions("key", "page_id")
                  .mapInArrow(lambda b: write_blocks(b, folder), DIRECTORY), "archive-directory")


def find_captures(directory: DataFrame, urls: list[str] | None) -> DataFrame:
    """Where the captures lie, from the index: all, or those of some URLs, found by halving in the few blocks that may hold them."""
    wanted = None if urls is None else sorted({url_key(u) for u in urls})
    if wanted is not None:
        directory = directory.where(F.exists(F.array(*map(F.lit, wanted)), lambda k: k.between(F.col("first_key"), F.col("last_key"))) if wanted else F.lit(False))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (e for batch in batches for e in batch.to_pylist()):
            files, name = locate(entry["file"])
            with files.open_input_file(name) as index:
                block = [json.loads(line) for line in gzip.decompress(index.read_at(entry["length"], entry["offset"])).split(b"\n")]
            if wanted is not None:
                keys = [c[0] for c in block]
                block = [c for k in wanted for c in block[bisect.bisect_left(keys, k):bisect.bisect_right(keys, k)]]
            if block:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in list(zip(*block))[2:]], ["file", "offset", "length"])
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # by number: the directory is small, its blocks are not
    return directory.repartition(tasks).mapInArrow(find, "file string, offset bigint, length bigint")


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted captures, going through each archive once; neighbours are read together."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    path, archive, run = None, None, []

    def records() -> Iterator[pa.RecordBatch]:
        data, start = archive.read_at(run[-1][0] + run[-1][1] - run[0][0], run[0][0]), run[0][0]
        found = [parse(gzip.decompress(data[at - start:at - start + n])) for at, n in run]
        yield from pa.Table.from_pylist(found, schema).to_batches()
    for batch in batches:
        for file, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
            if run and (file != path or offset != sum(run[-1]) or offset + length - run[0][0] > READ_BYTES):
                yield from records()
                run = []
            if file != path:
                if archive:
                    archive.close()
                files, name = locate(file)
                path, archive = file, files.open_input_file(name)
            run.append((offset, length))
    if run:
        yield from records()
        archive.close()


def read_captures(directory: DataFrame, urls: list[str] | None = None) -> DataFrame:
    """Records through the index: all of them, or those of a few URLs. Archives are read in their own order."""
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (find_captures(directory, urls).repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read_records, RECORD))


def archive_report(spark, folder: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    directory = archive_pages(read_table(spark, folder, "pages"), work_folder(spark, "web-archive"))
    return read_captures(directory).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
