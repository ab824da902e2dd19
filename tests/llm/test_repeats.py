"""Test BWT merging against sorted rotations, and substring deduplication against a sliding-window scan."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm import bwt
from hustings.llm.queries import repeated_substrings
from hustings.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    make_edge_case_documents,
    generate_text,
    run_cases_concurrently,
)


def remove_repeats_brute_force(rows, window_size):
    """Return the removed spans and remaining bytes for each distinct row."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (substring := data[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = True
            seen.add(substring)
        removed_runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        )
        spans = tuple((run[0], run[-1] + 1) for run in removed_runs)
        results[row] = (spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes())
    return results


def make_repeated_passage_rows():
    edge_case_rows = make_edge_case_documents()
    passage = generate_text(1, 40)
    long_text = max((text or "" for _, text in edge_case_rows), key=len)
    return [
        *edge_case_rows,
        (1, f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}"),
        (
            2,
            f"{generate_text(4, 30)}|{passage[:100]}|{generate_text(5, 30)}|{passage[120:219]}|",
        ),
        (3, "x" * 101),
        (4, "é" * 60 + "à"),
        (5, "ũ" + "é" * 55 + "è!"),
        (6, passage[:60]),
        (7, passage[60:120]),
        (2000, long_text[65_400:140_000]),
        (None, passage),
    ]


def make_frequent_repeat_rows():
    base = generate_text(6, 80)
    line = generate_text(7, 30)[:95]
    rows = [(n, make_near_duplicate(base, n, 2)) for n in range(150)] + [
        (n, base) for n in range(150, 200)
    ]
    return rows + [
        (n, f"{generate_text(n, 9)} {line} {generate_text(-n, 9)}")
        for n in range(200, 400)
    ]


def make_two_letter_rows():
    rng = random.Random(8)
    return [(n, "".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(40)]


@pytest.fixture(scope="module")
def cleaned(spark):
    def run_case(rows, window_size, *sizes):
        return (
            rows,
            window_size,
            remove_duplicate_substrings(
                documents(spark, rows), window_size, *sizes
            ).collect(),
        )

    yield from run_cases_concurrently(
        run_case,
        planted=(make_repeated_passage_rows(), 100),
        crowded=(make_frequent_repeat_rows(), 100, 6_000, 20_000),
        many_spans=(
            [(1, "".join(f"{hash((n, 1)):x}{'-' * 20}" for n in range(12_000)))],
            20,
        ),
        two_letters=(make_two_letter_rows(), 7),
        empty=([], 100),
    )


def assert_matches_brute_force(rows, window_size, actual):
    expected = remove_repeats_brute_force(rows, window_size)
    assert Counter((row.doc.doc_id, row.doc.text) for row in actual) == Counter(rows)
    for row in actual:
        spans = tuple(map(tuple, row.spans))
        assert (spans, row.kept_bytes) == expected[row.doc.doc_id, row.doc.text]
        assert row.doc.spans == "extra"
    return {row.doc.doc_id: row for row in actual}


@settings(deadline=None, max_examples=60)
@given(
    shards=st.lists(st.text("ab\0", min_size=1, max_size=30), min_size=1, max_size=4),
    depth=st.integers(1, 12),
)
def test_bwt_merge_sorts_rotations_and_computes_lcp_array(shards, depth):
    width = bwt.symbol_width(depth)
    arrays = [np.frombuffer(shard.encode(), np.uint8) for shard in shards]
    transforms = [bwt.build_bwt(data, depth, width) for data in arrays]
    suffixes, lcp = bwt.merge(transforms, depth, width)
    rotations = [
        (shard * 13)[start : start + depth]
        for shard in shards
        for start in range(len(shard))
    ]
    merged = [rotations[suffix] for suffix in suffixes]
    assert sorted(suffixes) == list(range(len(rotations))) and merged == sorted(
        rotations
    )
    expected_lcp = [
        len(commonprefix(pair)) // width * width for pair in zip(merged, merged[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def test_handles_duplicates_repeated_passages_and_edge_cases(cleaned):
    rows_by_id = assert_matches_brute_force(*cleaned("planted"))
    assert [end - start for start, end in rows_by_id[2].spans] == [100]
    assert rows_by_id[3].kept_text == "x"
    assert rows_by_id[5].kept_text == "!" and len(rows_by_id[5].kept_bytes) == 3
    assert rows_by_id[6].spans == rows_by_id[7].spans == []
    assert rows_by_id[2000].kept_text == ""


def test_partitions_exceeding_merge_size_match_brute_force(cleaned):
    assert_matches_brute_force(*cleaned("crowded"))


def test_handles_long_text_with_many_spans(cleaned):
    assert len(assert_matches_brute_force(*cleaned("many_spans"))[1].spans) > 10_000


def test_handles_short_windows_over_two_letter_alphabet(cleaned):
    assert_matches_brute_force(*cleaned("two_letters"))


def test_handles_empty_input_and_rejects_zero_min_bytes(spark, cleaned):
    assert assert_matches_brute_force(*cleaned("empty")) == {}
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(documents(spark, []), 0)


def test_repeated_substrings_summary_matches_brute_force(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in remove_repeats_brute_force(
            rows, 100
        ).items()
        for n_bytes in [len((text or "").encode())]
    ]
    assert (
        sorted(map(tuple, repeated_substrings(spark, small_data).collect())) == expected
    )
