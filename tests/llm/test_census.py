"""Test that multi-hop request routing, as used for very large corpora, does not change results."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hustings.llm.arrays import GOLDEN_GAMMA, approx_factorize
from hustings.llm.census import (
    FAN_OUT,
    SHARD_BYTES,
    Route,
    _decode_byte_planes,
    _encode_byte_planes,
)
from hustings.llm.jaccard import JoinSettings, similar_documents
from hustings.llm.repeats import remove_duplicate_substrings
from hustings.llm.scoring import score_documents
from tests.llm import test_jaccard, test_repeats
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    generate_text,
    run_cases_concurrently,
)

ROWS = [
    (n, make_near_duplicate(generate_text(n % 25, 70), n, n % 2)) for n in range(40)
] + [(40, None), (41, "a")]
SMALL_SHARD_SIZE = 1_000
SMALL_FANOUT = 3


@pytest.mark.parametrize("n_shards", [1, 4, 5, 17, 64, 70])
def test_routing_colocates_equal_hashes_with_bounded_fan_in_and_fan_out(n_shards):
    route = Route.among(n_shards, 4)
    hashes = np.random.default_rng(1).integers(2**64, size=500, dtype=np.uint64)
    hashes_by_shard = dict.fromkeys(range(n_shards), {0, 2**64 - 1, *hashes.tolist()})
    for hop in range(1, route.hops + 1):
        hashes_by_receiver = defaultdict(set)
        fan_in = Counter()
        for sender, shard_hashes in hashes_by_shard.items():
            receivers = route.receivers(
                hop, sender, np.array(sorted(shard_hashes), np.uint64)
            ).tolist()
            assert receivers == sorted(receivers) and len(set(receivers)) <= 4
            fan_in.update(set(receivers))
            for receiver, value in zip(receivers, sorted(shard_hashes)):
                hashes_by_receiver[receiver].add(value)
        assert max(fan_in.values()) <= 4
        hashes_by_shard = hashes_by_receiver
    assert sum(map(len, hashes_by_shard.values())) == 502


def test_routing_needs_only_two_hops_for_100_tb():
    assert Route.among(30 * 10**9 // SHARD_BYTES, FAN_OUT).hops == 1
    assert Route.among(100 * 10**12 // SHARD_BYTES, FAN_OUT).hops == 2


@pytest.fixture(scope="module")
def relayed(spark):
    n_shards = sum(len(text or "") for _, text in ROWS) // SMALL_SHARD_SIZE
    assert Route.among(n_shards, SMALL_FANOUT).hops == 3
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("hustings.llm.census.FAN_OUT", SMALL_FANOUT)
        yield from run_cases_concurrently(
            lambda operator: operator(documents(spark, ROWS)).collect(),
            words=(
                lambda docs_df: score_documents(
                    docs_df, F.col("doc_id") < 9, SMALL_SHARD_SIZE
                ),
            ),
            shingles=(
                lambda docs_df: similar_documents(
                    docs_df, JoinSettings(shard_bytes=SMALL_SHARD_SIZE)
                ),
            ),
            anchors=(
                lambda docs_df: remove_duplicate_substrings(
                    docs_df, shard_bytes=SMALL_SHARD_SIZE
                ),
            ),
        )


def test_multi_hop_word_counts_are_exact(relayed):
    tokens_by_doc = {doc_id: [*(text or "").split(), None] for doc_id, text in ROWS}
    counts = Counter(token for doc_id in range(9) for token in tokens_by_doc[doc_id])
    total = counts.total() + len(counts) + 1
    expected = {
        doc_id: sum(np.log10((counts[token] + 1) / total) for token in tokens)
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert {row.doc_id: row.base_score for row in relayed("words")} == pytest.approx(
        expected
    )


def test_multi_hop_scores_match_single_hop(spark, relayed, monkeypatch):
    multi_hop_scores = {row.doc_id: row.bits for row in relayed("words")}
    for name in ("shingles", "anchors"):
        relayed(name)
    monkeypatch.setattr("hustings.llm.census.FAN_OUT", FAN_OUT)
    single_hop_rows = score_documents(
        documents(spark, ROWS), F.col("doc_id") < 9
    ).collect()
    assert multi_hop_scores == pytest.approx(
        {row.doc_id: row.bits for row in single_hop_rows}
    )


def test_multi_hop_similarity_join_matches_brute_force(relayed):
    assert sorted(map(tuple, relayed("shingles"))) == sorted(
        test_jaccard.find_near_duplicates_brute_force(ROWS)
    )


def test_multi_hop_substring_deduplication_matches_brute_force(relayed):
    expected = {
        row[0]: kept_bytes
        for row, (_, kept_bytes) in test_repeats.remove_repeats_brute_force(
            ROWS, 100
        ).items()
    }
    assert {row.doc.doc_id: row.kept_bytes for row in relayed("anchors")} == expected


def test_byte_plane_encoding_round_trips_and_improves_compression():
    rng = np.random.default_rng(0)
    contexts = rng.integers(2**48, size=5_000, dtype=np.uint64) << 9
    keys = np.unique(
        rng.choice(contexts, 15_000) | rng.integers(97, 123, 15_000, np.uint64)
    )
    requests = np.rec.fromarrays([keys, rng.geometric(0.5, len(keys)) - 1])
    requests[-1] = (2**64 - 1, 2**62)
    raw = requests.tobytes()
    compress = pa.Codec("zstd").compress
    encoded = _encode_byte_planes(requests.dtype, raw)
    assert _decode_byte_planes(requests.dtype, encoded) == raw
    assert len(compress(encoded)) < 0.9 * len(compress(raw))


def test_approx_factorize_assigns_distinct_codes_when_truncated_hashes_collide():
    colliding_hashes = np.arange(3, dtype=np.uint64) * np.uint64(
        pow(int(GOLDEN_GAMMA), -1, 2**64)
    )
    hashes = np.tile(np.append(colliding_hashes, np.arange(1, 100, dtype=np.uint64)), 4)
    values, codes = approx_factorize(hashes)
    np.testing.assert_array_equal(values[codes], hashes)
    assert len(values) == 3 * 4 + 99
