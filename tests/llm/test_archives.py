import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

from effectlab.llm import archives


def _digest(html):
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


PAGES = [(5, "http://a.example/\r\nX: y", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "u", "<p>é</p>"), (1, "u", None), (2, "u", ""),
         (4, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", "<p>é</p>"), (None, "u", "alone"), (8, "u", "twice"), (8, "u", "twice"), (7, "v", "x" * 300_000)]


def _pages(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)


def test_records_come_back_whole(spark, scratch):
    index = archives.write_archives(_pages(spark), scratch)
    got = archives.read_records(index, scratch).collect()
    first = {"<p>é</p>": 3, "": 1}
    expected = [(i, len((h or "").encode()), _digest(h), "response" if first.get(h or "", i) == i else "revisit",
                 None if first.get(h or "", i) == i else first[h or ""]) for i, _, h in PAGES]
    assert sorted(map(str, ((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got))) == sorted(map(str, expected))
    assert sorted(r.html for r in got if r.record_type == "response") == sorted(h or "" for i, _, h in PAGES if first.get(h or "", i) == i)
    assert {r.url for r in got if r.page_id == 5} == {"http://a.example/%0D%0AX:%20y"}


def test_a_selection_and_small_payloads(spark, scratch):
    index = archives.write_archives(_pages(spark), scratch, least_revisit_bytes=9)
    got = archives.read_records(index.filter("page_id in (1, 2, 9)"), scratch).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in got} == {(1, "response", None), (2, "response", None), (9, "revisit", 3)}


def test_archives_are_plain_gzip_and_reads_are_joined(spark, scratch):
    archives.write_archives(_pages(spark), scratch)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in Path(scratch).glob("*.warc.gz"))
    assert data.count(b"WARC/1.1\r\nWARC-Type") == len(PAGES)
    near, far = [("a", 0, 10), ("a", 10, 5), ("a", 100, 5)], [("a", 10 << 20, 5), ("b", 0, 5)]
    assert list(archives._spans(near + far)) == [near, far[:1], far[1:]]


def test_empty_table(spark):
    assert archives.archive_round_trip(_pages(spark).limit(0)).count() == 0
