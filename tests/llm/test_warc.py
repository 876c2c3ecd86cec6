"""Round trip of pages through WARC archives, with ranges much smaller than a record. Pages are made for the tests."""

import gzip
import hashlib
import random

import pytest

from tessera.llm.warc import read_archives, records, write_archives

SCHEMA = "page_id bigint, url string, html string, payload string"


def _pages():
    rng = random.Random(2)
    noise = ["".join(chr(rng.randrange(32, 2000)) for _ in range(rng.randrange(3000))) for _ in range(60)]
    texts = [None, "", "short", "short", "same " * 300, "same " * 300, "same " * 300, "x" * 999, "x" * 999, "é" * 500, "é" * 500,
             "\r\n\r\nWARC/1.1\r\n\r\n" * 100, "long " * 500_000, *noise]
    return [(i, None if i == 3 else f"http://host/{i}\nbad é", t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("range_bytes", [20_000, 1 << 26])
def test_round_trip(spark, range_bytes):
    pages = _pages()
    files = write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3))
    if range_bytes < 1 << 26:
        pages_read = read_archives(files, range_bytes).coalesce(4).collect()
    else:
        pages_read = read_archives(files, range_bytes).collect()
    last = {}
    for i, _, text, _ in pages:
        last[text or ""] = i
    want = {}
    for i, _, text, _ in pages:
        data = (text or "").encode()
        other = last[text or ""] if len(data) >= 1000 and last[text or ""] != i else None
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if other is not None else "response", other,
                   None if other is not None else data)
    assert len(pages_read) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                        None if r.payload is None else bytes(r.payload)) for r in pages_read} == want


def test_false_magic_and_cut_off_record(tmp_path):
    good = gzip.compress(b"WARC/1.1\r\n\r\n one")
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"\x1f\x8b\x08 junk" + good + gzip.compress(b"no record") + good + good[:-12])
    size = path.stat().st_size
    assert len(list(records(str(path), 0, size))) == 2
    assert sum(len(list(records(str(path), k, k + 1))) for k in range(size)) == 2


def test_empty_table(spark):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA))).count() == 0
