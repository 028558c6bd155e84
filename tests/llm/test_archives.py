"""Archives written and read back, against the pages themselves.  All pages are made up, some deliberately broken."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import random
import uuid
from pathlib import Path

import pytest

from keyledger.llm import archives

PAGES = "id long, url string, payload string, captured timestamp, digest string, first long"
DAY = dt.datetime(2026, 3, 2)


def made_up_pages() -> list[tuple]:
    header = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    copy, short = "<p>ça va 😀</p>" * 20, "<p>short</p>"
    payloads = [copy, None, "", short, short, header * 9, "\r\n\r\n" * 40, "x" * 200_000, copy, "\n", copy, header * 9, "a\x00b" * 50]
    urls = ["http://b.example.com/x?y#z", None, "", "no scheme", "https://A.example.com/", "http://a.example.com/\r\nWARC-Type: x",
            "http://b.example.com/x?y#z"]
    rows = [(50 - i, urls[i % len(urls)], p, DAY + dt.timedelta(seconds=i * 7 % 5)) for i, p in enumerate(payloads)]
    rows += [(60, urls[0], "z" * 100, None), (60, urls[0], "z" * 100, None), (61, urls[0], "z" * 100, DAY), (None, urls[0], copy, DAY)]
    return rows


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    folder, name = str(tmp_path_factory.mktemp("crawl") / "archives"), str(uuid.uuid4())
    pages = spark.createDataFrame([(*r, "clash", 0) for r in made_up_pages()], PAGES).repartition(4)
    archives.write_archives(pages, folder, name)
    return folder, name


def test_records_hold_every_payload_or_name_the_first_with_it(spark, crawl):
    rows = made_up_pages()
    first: dict[str, int] = {}
    for id, _, payload, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(payload or "", id)
    expected = []
    for id, url, payload, captured in rows:
        payload, size = payload or "", len((payload or "").encode())
        revisit = size >= 100 and first[payload] != id
        expected.append((id, (url or "").replace("\r", "%0D").replace("\n", "%0A") or None, captured, "revisit" if revisit else "response",
                         size, hashlib.sha256(payload.encode()).hexdigest(), first[payload] if revisit else None,
                         None if revisit else payload))
    found = [tuple(r) for r in archives.read_archives(spark, *crawl).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_files_are_well_formed(crawl):
    """Follow the stated lengths from record to record, as any reader of the format does."""
    kinds = []
    for file in Path(crawl[0]).glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            version, *fields = head.decode().split("\r\n")
            named = dict(f.split(": ", 1) for f in fields)
            size = int(named["Content-Length"])
            assert version == "WARC/1.1" and data[size:size + 4] == b"\r\n\r\n"
            kinds.append(named["WARC-Type"])
            data = data[size + 4:]
    assert sorted(set(kinds)) == ["response", "revisit", "warcinfo"] and len(kinds) == len(made_up_pages()) + 1


def test_captures_come_in_global_order(spark, crawl):
    records = archives.read_archives(spark, *crawl)
    found = archives.capture_histories(records, shard_rows=4).collect()
    order = [(r["url_key"], r["captured"] or dt.datetime.min, -2**63 if r["id"] is None else r["id"]) for r in found]
    assert order == sorted(order) and len(found) == len(made_up_pages())
    assert {r["url_key"] for r in found} >= {"", "no scheme", "com,example,b)/x?y#z", "com,example,a)/"}
    columns = ["id", "url", "captured", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    assert sorted(map(repr, (tuple(r[c] for c in columns) for r in found))) == sorted(map(repr, map(tuple, records.select(columns).collect())))


def test_a_damaged_record_stops_the_reading(spark, crawl, tmp_path):
    text = "".join(gzip.decompress(f.read_bytes()).decode() for f in Path(crawl[0]).glob("*.gz"))
    (tmp_path / "cut.txt").write_bytes(text.replace("z" * 100, "z" * 99).encode())
    with pytest.raises(Exception, match="damaged record"):
        archives.read_archives(spark, str(tmp_path), crawl[1]).collect()


def test_merge_of_any_number_of_runs():
    own = random.Random(9)
    for count in range(12):
        runs = [sorted(own.choices(range(20), k=own.randint(0, 9))) for _ in range(count)]
        keys = [k for run in runs for k in run]
        ends = [sum(map(len, runs[:i])) for i in range(count + 1)]
        order = list(archives.merged(keys, [range(a, b) for a, b in zip(ends[:-1], ends[1:])]))
        assert order == sorted(range(len(keys)), key=lambda i: keys[i])


def test_no_pages(spark, tmp_path):
    name = str(uuid.uuid4())
    archives.write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/none", name)
    assert archives.capture_histories(archives.read_archives(spark, f"{tmp_path}/none", name)).collect() == []
