"""Web archives: exact round trips, and archives damaged on purpose. All pages are made up for these tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from matchlens.llm import queries, warc

PAGES = [
    (1, "http://a.test/x y", "<p>café</p>"),
    (2, "http://a.test/2", "<p>café</p>"),
    (3, None, None),
    (4, "http://a.test/4", ""),
    (5, "http://a.test/5", "\r\n\r\n<p>" + "long " * 500_000),
    (None, "http://a.test/6", "<p>café</p>"),
    (7, "http://a.test/7", "a page of its own\r\n\r\n"),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id bigint, url string, html string, digest string").repartition(3)


@pytest.mark.parametrize("groups", [warc.BROADCAST_GROUPS, 0])
def test_pages_come_back_whole(pages, scratch, monkeypatch, groups):
    monkeypatch.setattr(warc, "BROADCAST_GROUPS", groups or 1)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 400)
    archives = warc.write_archives(pages, scratch)
    assert sum(r["records"] for r in archives.collect()) == len(PAGES)
    got = {r["url"]: r for r in warc.read_archives(archives).collect()}
    copied = {"http://a.test/x%20y": 2, "http://a.test/6": 2, None: 4}
    for key, url, html in PAGES:
        r, payload = got[url and url.replace(" ", "%20")], (html or "").encode()
        assert r["record_id"] == (f"urn:page:{key}" if key else "urn:page:") and r["problem"] is None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        if r["url"] in copied:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"urn:page:{copied[r['url']]}", None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, payload)


def test_small_pages_may_repeat_and_empty_tables_give_nothing(pages, scratch):
    kinds = [r["record_type"] for r in warc.read_archives(warc.write_archives(pages, scratch, min_bytes=5), payloads=False).collect()]
    assert kinds.count("revisit") == 2
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch)).count() == 0


def _archive(payloads):
    pages = [{"page_id": i, "url": None, "payload": p, "size": len(p), "digest": hashlib.sha1(p).digest(), "response": None} for i, p in enumerate(payloads)]
    return [warc._record(p, "2020-01-01T00:00:00Z") for p in pages]


def test_damage_is_reported_and_reading_goes_on():
    import random

    rng = random.Random(1)
    records = _archive([rng.randbytes(5000) for _ in range(5)])
    records[1] = records[1][:2000] + b"\0" * 100 + records[1][2100:]
    other = gzip.decompress(records[2]).replace(b"Content-Length: 50", b"Content-Length: 60")
    records[2], records[4] = gzip.compress(other), records[4][:-700]
    got = list(warc.read_records(io.BytesIO(b"".join(records)).read))
    intact = {r["record_id"]: r["offset"] for r in got if not r["problem"]}
    assert intact == {"urn:page:0": 0, "urn:page:3": sum(map(len, records[:3]))}
    starts = [sum(map(len, records[:i])) for i in range(5)]
    assert {r["offset"]: r["problem"] for r in got if r["problem"]} == {starts[1]: "damaged", starts[2]: "length", starts[4]: "truncated"}


def test_changed_content_fails_its_digest():
    whole = gzip.decompress(_archive([b"some text"])[0])
    (row,) = warc.read_records(io.BytesIO(gzip.compress(whole.replace(b"some text", b"same text"))).read)
    assert row["problem"] == "payload digest"


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])
def test_archive_query_lists_every_page(spark, request, tables):
    folder = request.getfixturevalue(tables)
    html = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {}
    for key, payload in html.items():
        last[payload] = max(key, last.get(payload, key))
    got = {r["page_id"]: r for r in queries.web_archive(spark, folder).collect()}
    assert got.keys() == html.keys()
    for key, payload in html.items():
        repeated = None if last[payload] == key else last[payload]
        assert (got[key]["payload_bytes"], got[key]["refers_to"], got[key]["record_type"]) == (len(payload), repeated, "revisit" if repeated is not None else "response")
