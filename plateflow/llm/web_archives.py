"""Web archives (WARC): pages written as compressed records with an index, and read back by
byte ranges.

Each task writes one archive under a name of its own and returns the index rows of its
records: file, offset, length, URL and payload digest. The index is a Parquet table that
Spark commits, so archives that a lost or repeated task left behind are in no index and are
never read. A page whose payload another page also has is written as a ``revisit`` record
that refers to it and holds no payload.

Reading starts from index rows, whichever a caller selects. They are gathered by file and
block of a few MB, sorted by offset, and neighbouring records are fetched by one read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import tables
from plateflow.session import state_dir
from plateflow.sources.tables import read_table

INDEX_SCHEMA = ("page_id long, file string, offset long, length long, url string, "
                "payload_digest string")
RECORD_SCHEMA = ("page_id long, url string, payload string, payload_bytes long, "
                 "payload_digest string, record_type string, refers_to long")
#: Index rows are gathered by blocks of this many bytes of an archive.
BLOCK_BYTES = 4 << 20
#: Unselected bytes between two records that one read may span.
GAP_BYTES = 64 << 10


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url: str, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record as a gzip member of its own."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of every page whose payload a page of larger id also has."""
    hashed = tables.keep_table(pages.select("page_id", "digest"), "archives")
    shared = (hashed.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("refers_to"))
              .where("n > 1").drop("n"))
    shared = tables.keep_table(shared, "archives")
    return hashed.join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``) below ``folder``
    and return the index, which is kept there too.

    The payload is the html in UTF-8 (null: empty). Line breaks in URLs are percent-encoded; a
    page without URL or id gets a name instead. Pages that share an id each have a record, and only
    one whose own payload a page of larger id repeats is a revisit.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = (html or "").encode()
                    digest = payload_digest(payload)
                    url = (url or f"urn:page:{page_id}").replace("\r", "%0D").replace("\n", "%0A")
                    record = _record("" if page_id is None else page_id, url, payload, digest, refers_to, date)
                    out.write(record)
                    rows.append((page_id, name, offset, len(record), url, digest))
                    offset += len(record)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(),
                                                                 pa.string(), pa.string()))],
                    ["page_id", "file", "offset", "length", "url", "payload_digest"])

    named = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    rows = named.join(revisits(named), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _parse(record: bytes) -> tuple:
    """The row of one compressed record; a damaged payload raises ``ValueError``."""
    head, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"payload of page {page('WARC-Record-ID')} does not match its digest")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"],
            payload.decode() if fields["WARC-Type"] == "response" else None, size, digest,
            fields["WARC-Type"], page("WARC-Refers-To"))


def _ranges(records: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted ``(offset, length)`` records into reads of ``(start, end, records)``."""
    held: list[tuple[int, int]] = []
    for offset, length in records:
        if held and offset - sum(held[-1]) > GAP_BYTES:
            yield held[0][0], sum(held[-1]), held
            held = []
        held.append((offset, length))
    if held:
        yield held[0][0], sum(held[-1]), held


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name: ``page_id, url, payload, payload_bytes,
    payload_digest, record_type, refers_to``. A revisit has no payload of its own, but the
    size and digest of the payload it refers to."""
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, offsets, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{path}/{name}") as archive:
                    for start, end, records in _ranges(list(zip(offsets, lengths))):
                        data = memoryview(archive.read_at(end - start, start))
                        rows = [_parse(data[o - start:o - start + n]) for o, n in records]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # A block holds a bounded number of bytes, and so of records, however many are selected.
    # Its row is tiny but stands for a large read, so blocks are dealt to a set number of
    # tasks: by the size of the rows alone, adaptive execution would put them all into one.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.floor(F.col("offset") / BLOCK_BYTES).alias("block")
    blocks = (index.select("file", block, "offset", "length").repartition(tasks, "file", "block")
              .groupBy("file", "block")
              .agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))
              .select("file", "records.offset", "records.length"))
    return blocks.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    folder = state_dir(spark, "archives")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
