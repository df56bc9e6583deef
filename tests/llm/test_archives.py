"""Archives written, read back, and damaged."""

import glob
import hashlib
import base64

import pytest
import zstandard

from wheelyard.llm.archives import parse_record, read_archives, record_bytes, write_archives


def test_round_trip(spark, tmp_path):
    long = "<p>long page é</p>" * 60_000
    rows = [(i, f"http://a.example/{i}", f"<html>page {i} {'text ' * i}</html>", "x") for i in range(300)]
    rows += [(400, None, None, ""), (401, "http://b.example/\r\nWARC-Type: fake", "", ""), (402, "", long, ""), (399, "u", long, ""),
             (403, "u", long, ""), (404, "u", "WARC/1.1\r\n\r\nbody\r\n\r\n", ""), (None, "u", "no name", ""), (5, rows[5][1], rows[5][2], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages, f"{tmp_path}/all")
    found = read_archives(spark, f"{tmp_path}/all").collect()
    named = [r for r in rows if r[0] is not None]
    assert len(found) == len(named)
    first = {}
    for i, _, html, _ in sorted(named, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    html = {i: h or "" for i, _, h, _ in named}
    for r in found:
        body = html[r["page_id"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        if first[html[r["page_id"]]] == r["page_id"]:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, body)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", first[html[r["page_id"]]], None)


def test_files_are_plain_zstandard_and_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_path}/a", least_bytes=5)
    assert {r["record_type"] for r in read_archives(spark, f"{tmp_path}/a").collect()} == {"response"}
    text = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read()
                    for f in glob.glob(f"{tmp_path}/a/part-*"))
    assert text.count(b"WARC/1.1\r\n") == 2
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").collect() == []


def test_damaged_records_are_refused():
    record = record_bytes(7, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"payload"
    for bad in (record[:-1], record.replace(b"WARC/1.1", b"WARC/9"), record.replace(b"payload", b"pAyload"), record.replace(b"WARC-Date", b"X")):
        with pytest.raises(ValueError):
            parse_record(bad)
