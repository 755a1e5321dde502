"""Web archives: round trips, records that are not sound, and archives written by other means."""

import struct

import zstandard

from queuecast.llm import warc
from queuecast.storage import TableStore

DATE = "2024-05-06T07:08:09Z"
SCHEMA = "page_id bigint, url string, html string, digest string, first int"


def test_pages_come_back_whole(spark, tmp_path):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\n日本 " * 50_000, "<p>one</p>", "x", "x"]
    rows = [(i if i < 6 else 7, f"http://a.example/{i} é\n" if i else None, h, "d", 0) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    warc.write_archives(pages, str(tmp_path / "archives"), TableStore(spark))
    got = sorted(warc.scan_archives(spark, str(tmp_path / "archives")).collect(), key=lambda r: r.record_id)
    assert [r.problem for r in got] == [None] * 8
    assert [r.record_type for r in got] == ["response", "response", "revisit", "revisit", "response", "revisit", "response", "response"]
    assert [r.refers_to for r in got[:6]] == [None, None, "urn:page:1", "urn:page:0", None, "urn:page:0"]
    for r, h in zip(got, html):
        payload = (h or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert r.payload == (payload if r.record_type == "response" else None)
    assert got[0].uri == "urn:page:0" and got[1].uri == "http://a.example/1%20%C3%A9%0A"


def test_ids_and_types_as_columns(spark):
    pages = spark.createDataFrame([(5, "u", "same"), (-3, "u", "same"), (None, "u", "own"), (9, None, None)], "page_id bigint, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(pages).collect()}
    assert {k: (v[0], v[2], v[3], v[4]) for k, v in got.items()} == {
        5: (4, "revisit", -3, None), -3: (4, "response", None, None), None: (3, "response", None, None), 9: (0, "response", None, None)}
    assert warc.archive_pages(pages.limit(0)).collect() == []


def test_records_that_are_not_sound():
    good = warc.format_record("urn:page:1", "u", b"text", DATE)
    assert warc.read_record(good)["problem"] is None
    for bad, problem in [
        (b"", "not a WARC record"), (good.replace(b"WARC/1.1", b"WARC/9"), "not a WARC record"),
        (good.replace(b"WARC-Date", b"Date"), "no warc-date"), (good[:-1], "the block's length differs from content-length"),
        (good.replace(b"text\r\n", b"tent\r\n"), "the payload differs from its digest"),
        (good.replace(b"Content-Length: 4\r", b"Content-Length: 5\r"), "the payload's length differs from its content-length"),
    ]:
        assert warc.read_record(bad)["problem"].startswith(problem[:30]), problem


def test_archives_with_plain_packed_or_no_dictionary():
    records = [warc.format_record(f"urn:page:{i}", "u", b"some text %d" % i, DATE) for i in range(5)]
    words = b"".join(records[:2])
    for stored in (None, words, zstandard.compress(words)):
        encoder = zstandard.ZstdCompressor(dict_data=stored and zstandard.ZstdCompressionDict(words))
        head = struct.pack("<II", 0x184D2A5D, len(stored)) + stored if stored else b""
        archive = head + b"".join(map(encoder.compress, records))
        assert [r["payload"] for r in warc.read_archive(archive)] == [b"some text %d" % i for i in range(5)]
        cut = list(warc.read_archive(archive[:-3]))
        assert len(cut) == 5 and cut[-1]["problem"] and not cut[-2]["problem"]
