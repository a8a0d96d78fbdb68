"""WARC files hold every page, and their audit finds exactly the damaged bytes."""

from __future__ import annotations

import glob
import os
import re

from skirmish.llm.fixity import audit_archives
from skirmish.llm.warc import record_index, write_archives

SCHEMA = "page_id bigint, url string, html string"
DATE = "2026-01-01T00:00:00Z"
# Made-up pages: null and empty texts, a repeated row, line breaks, and a quoted version line.
PAGES = [(i, f"http://a.example/{i}", f"<p>page {i}</p>\r\n\r\n" * (i % 50)) for i in range(400)] + [
    (1000, None, None), (1001, "http://b.example/x y\n", ""), (1002, "u", "é" * 70_000), (1002, "u", "é" * 70_000),
    (1003, "v", "before WARC/1.0\r\nafter"), (None, "w", "no id")]


def _files(folder) -> dict[str, tuple[str, bytes]]:
    paths = glob.glob(f"{folder}/part-*")
    return {re.sub(r"(part-\d+)-.*(-c\d+)", r"\1\2", os.path.basename(p)): (p, open(p, "rb").read()) for p in paths}


def _records(data: bytes) -> list[tuple[int, bytes, bytes]]:
    """Offset, header and content of each record, read by the stated lengths."""
    at, out = 0, []
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        size = int(re.search(rb"Content-Length: (\d+)", data[at:head])[1])
        assert data[at:at + 10] == b"WARC/1.0\r\n" and data[head + 4 + size:head + 8 + size] == b"\r\n\r\n"
        out.append((at, data[at:head], data[head + 4:head + 4 + size]))
        at = head + 8 + size
    return out


def _audit(spark, folder):
    return audit_archives(*(record_index(spark, f"{folder}/{name}") for name in "ab"))


def test_files_hold_all_pages_at_the_indexed_offsets(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3, "page_id"), f"{tmp_path}/a", DATE)
    files = _files(f"{tmp_path}/a")
    records = {(n, at): content for n, (_, data) in files.items() for at, _, content in _records(data)}
    assert sorted(records.values()) == sorted((html or "").encode() for _, _, html in PAGES)
    # Small splits: a file is then read by many tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        index = {(r.archive, r.offset): r for r in record_index(spark, f"{tmp_path}/a").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert set(records) < set(index) and len(index) == len(records) + 1
    for (n, at), row in index.items():
        assert files[n][1][at:at + 10] == b"WARC/1.0\r\n"
        assert row.n_bytes + 10 == min([o for m, o in index if m == n and o > at] or [len(files[n][1])]) - at


def test_audit_finds_changed_and_lost_bytes(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3, "page_id")
    for name in "ab":
        write_archives(pages, f"{tmp_path}/{name}", DATE)
    assert _audit(spark, tmp_path).count() == 0
    expected = set()
    for n, (path, data) in _files(f"{tmp_path}/b").items():
        records = [r for r in _records(data) if b"quoted" not in r[2] and r[2]]
        at, head, _ = records[len(records) // 2]
        damaged = bytearray(data)
        damaged[at + len(head) + 6] ^= 1
        expected.add((n, at, "changed"))
        if n.startswith("part-00001"):
            last = _records(data)[-1][0]
            del damaged[last:]
            expected.add((n, last, "missing"))
        with open(path, "wb") as file:
            file.write(damaged)
        # The file system's own checksum would refuse the damaged file.
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    found = _audit(spark, tmp_path).collect()
    assert {(r.archive, r.offset, r.state) for r in found} == expected
    assert all(r.record_id.startswith("urn:page:") for r in found)


def test_empty_archives(spark, tmp_path):
    for name in "ab":
        write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/{name}", DATE)
    assert _audit(spark, tmp_path).count() == 0
