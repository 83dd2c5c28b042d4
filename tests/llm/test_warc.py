"""WARC archives: exact round trip, revisits, foreign readers and deliberately damaged files."""

import gzip
import hashlib
import random
import zlib

from contractflow.llm import warc


def records(n=30):
    return [warc.build_record("response", str(i), f"http://a/{i}", f"<p>{i} é</p>".encode() * i * 9, None, None) for i in range(n)]


def names(data):
    return [r.headers["warc-record-id"] for r in warc.salvage(data) if r.headers]


def test_damage_costs_only_the_records_it_touches():
    rng = random.Random(8)
    for packed in (False, True):
        parts = [gzip.compress(r) if packed else r for r in records()]
        starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
        whole = b"".join(parts)
        assert len(names(whole)) == 30 and all(r.headers for r in warc.salvage(whole))
        for _ in range(60):
            at, size = rng.randrange(len(whole)), rng.randrange(1, 3000)
            damaged = whole[:at] + rng.randbytes(size) + whole[at + size :]
            intact = {f"<urn:page:{i}>" for i in range(30) if starts[i + 1] <= at or starts[i] >= at + size}
            found = list(warc.salvage(damaged))
            assert intact <= {r.headers["warc-record-id"] for r in found if r.headers}
            covered = sorted((r.offset, r.offset + r.length) for r in found)
            assert all(a[1] <= b[0] for a, b in zip(covered, covered[1:], strict=False))
        assert len(names(whole[100:])) == 29 and len(names(whole[:-5])) == 29
    assert list(warc.salvage(b"")) == [] and [r.headers for r in warc.salvage(b"junk")] == [None]


def test_a_payload_that_holds_a_version_line():
    inner = records(3)[2]
    outer = warc.build_record("response", "9", None, inner + b"\x1f\x8b\x08", None, None)
    assert names(outer + inner) == ["<urn:page:9>", "<urn:page:2>"]


def members(data):
    """Contents of gzip members that follow each other without a byte between them."""
    while data:
        reader = zlib.decompressobj(31)
        yield reader.decompress(data)
        assert reader.eof
        data = reader.unused_data


def test_archives_are_plain_gzip_members(spark, tmp_path):
    html = ["", "short", "a" * 5000, "b" * (17 << 20), None]
    rows = [*enumerate(html), (None, "no id")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "out"))
    found = [m for p in (tmp_path / "out").glob("part*") for m in members(p.read_bytes())]
    assert sorted(len(m) for m in found)[0] == 0 and sum(not m for m in found) == 1
    assert sum(m.startswith(b"WARC/1.1\r\n") for m in found) == len(rows)
    lengths = {r.name: r.payload_bytes for r in warc.read_archives(spark, str(tmp_path / "out")).where("valid").collect()}
    assert lengths == {str(i): len(h or "") for i, h in rows}


def test_round_trip(spark, tmp_path):
    long = "<p>ü</p>" * 300
    html = [None, "", "short", "short", long, long, long, "\r\n\r\nWARC/1.1\r\n\r\n", "x" * 1000, "x" * 1000, "y" * 500_000]
    rows = [(i, f"http://a b/{i}\n", h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(pages, str(tmp_path / "out"), records_per_file=3)
    files = [p for p in (tmp_path / "out").iterdir() if p.name.startswith("part")]
    assert len(files) > 2 and all(gzip.decompress(p.read_bytes()).startswith(b"WARC/1.1") for p in files if p.stat().st_size)
    found = {int(r.name): r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        payload, row = (h or "").encode(), found[i]
        same = [k for k, other in enumerate(html) if (other or "").encode() == payload]
        again = len(payload) >= 1000 and i != max(same)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.type, row.refers_to) == (("revisit", str(max(same))) if again else ("response", None))
        assert bytes(row.payload) == (b"" if again else payload)
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
