"""Archives read back as written, whole or in part."""

from __future__ import annotations

import base64
import hashlib
import zlib

from pyarrow import fs
from pyspark.sql import functions as F

from plateflow.llm.web_archives import read_records, write_archives
from plateflow.session import state_dir

#: Made-up pages: equal payloads, empty ones, an odd URL and a long text.
PAGES = [(1, "http://a.example/1", "<p>same</p>"), (2, "http://a.example/2", "<p>same</p>"),
         (3, "http://a.example/3", "<p>same</p>"), (4, None, None), (5, "http://a.example/\r\nX: 1", ""),
         (6, "http://a.example/é", "\r\n\r\nContent-Length: 5\r\n\r\n世"), (7, "u", "long " * 300_000)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("offset", F.lit("x"))


def test_round_trip(spark):
    folder = state_dir(spark, "archives")
    index = write_archives(pages(spark), folder)
    got = {r.page_id: r for r in read_records(index, folder).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "") == (html or "")]
        r = got[page_id]
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (r.record_type, r.refers_to) == (
            ("response", None) if page_id == max(same) else ("revisit", max(same)))
        assert r.payload == (body.decode() if page_id == max(same) else None)


def test_selected_records_only(spark):
    folder = state_dir(spark, "archives")
    index = write_archives(pages(spark).repartition(2), folder)
    some = read_records(index.where("page_id in (3, 6)"), folder)
    assert sorted(r.page_id for r in some.collect()) == [3, 6]


def test_archives_are_plain_gzip(spark):
    folder = state_dir(spark, "archives")
    index = write_archives(pages(spark).coalesce(1), folder)
    store, path = fs.FileSystem.from_uri(folder)
    for (name,) in index.select("file").distinct().collect():
        data, records = store.open_input_file(f"{path}/{name}").read(), 0
        while data:
            member = zlib.decompressobj(31)
            assert member.decompress(data).startswith(b"WARC/1.1\r\n")
            data, records = member.unused_data, records + 1
        assert records == index.where(F.col("file") == name).count()


def test_a_repeated_id_keeps_both_payloads(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "own"), (2, "u", "same"), (None, "u", "same")],
                                  "page_id long, url string, html string")
    folder = state_dir(spark, "test_archives")
    got = read_records(write_archives(pages, folder), folder).collect()
    assert sorted((r.page_id or 0, r.payload or "", r.refers_to or 0) for r in got) == [
        (0, "same", 0), (1, "", 2), (1, "own", 0), (2, "same", 0)]


def test_no_pages(spark):
    folder = state_dir(spark, "archives")
    assert read_records(write_archives(pages(spark, []), folder), folder).count() == 0
