"""Test WARC archives with round trips and by inspecting their raw bytes."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hustings.llm.warc import (
    coalesce_ranges,
    summarize_payloads,
    read_records,
    write_archives,
)
from hustings.runtime import create_small_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns

# Synthetic pages, including a body that mimics a WARC record and a URL that mimics a header.
PAGES = [
    *((n, f"https://example.com/{n}", "é" * 50) for n in range(30, 10, -1)),
    (None, "https://example.com/none", "é" * 50),
    (1, "https://example.com/a", "x" * 99),
    (2, "https://example.com/b", "x" * 99),
    (3, None, None),
    (4, "", ""),
    (5, "https://example.com/é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(0, "https://example.com/long", generate_text(1, 50_000))] * 2,
]


def write_test_archives(spark, rows, out_dir, **options):
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    return write_archives(with_conflicting_columns(pages_df), out_dir, **options)


def test_all_pages_round_trip(spark, out_dir):
    index_df = write_test_archives(spark, PAGES, out_dir, file_bytes=1_500)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 11)
            if html == "é" * 50 and page_id != 11
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    actual = summarize_payloads(read_records(index_df, out_dir)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)

    files = {path.name: path.read_bytes() for path in Path(out_dir).glob("*.warc.gz")}
    entries = index_df.collect()
    assert len(files) > 3 and sum(e.length for e in entries) == sum(
        map(len, files.values())
    )
    for entry in entries:
        record = gzip.decompress(
            files[entry.file][entry.offset : entry.offset + entry.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: " + entry.record_type.encode()
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))

    selected_df = read_records(index_df.where(F.col("page_id").isin(3, 5, 12)), out_dir)
    assert sorted(
        (row.page_id, row.url, row.payload) for row in selected_df.collect()
    ) == [
        (3, None, b""),
        (
            5,
            "https://example.com/%C3%A9%0D%0AWARC-Type:%20revisit",
            b"\r\n\r\nWARC/1.1\r\n\r\n",
        ),
        (12, "https://example.com/12", None),
    ]


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [(0, 10), (10, 10), (25, 5), (40, 10), (50, 95), (145, 500)]
    requests = list(coalesce_ranges(ranges, gap=5, size=100))
    assert requests == [ranges[:3], [ranges[3]], [ranges[4]], [ranges[5]]]


def test_read_raises_on_truncated_record(spark, out_dir):
    index_df = write_test_archives(spark, PAGES[:1], out_dir)
    (path,) = Path(out_dir).glob("*.warc.gz")
    path.write_bytes(path.read_bytes()[:-20])
    with pytest.raises(PythonException, match="truncated"):
        read_records(index_df, out_dir).collect()


def test_empty_input(spark, out_dir):
    assert (
        summarize_payloads(
            read_records(write_test_archives(spark, [], out_dir), out_dir)
        ).collect()
        == []
    )
