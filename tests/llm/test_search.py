"""Test BM25 and vector search against brute-force scoring."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.llm import nearest, search
from hustings.llm.centroids import CentroidGraph, fit_balanced_centroids
from hustings.llm.queries import nearest_embeddings
from hustings.llm.storage import read_table
from hustings.llm.wand import Queries, ShardSearcher
from hustings.runtime import create_small_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def count_terms(text):
    return Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))


def get_top_k_by_bm25(rows, query, k):
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    avg_length, scored = np.mean([term_freqs.total() for _, term_freqs in docs]), []
    for doc_id, term_freqs in docs:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_length)
        term_scores = [
            math.log((len(docs) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            / (1 + length_norm / term_freqs[term])
            for term in term_freqs.keys() & count_terms(query).keys()
        ]
        scored += [(-math.fsum(term_scores), doc_id)] * bool(term_scores)
    return [(doc_id, pytest.approx(-score)) for score, doc_id in sorted(scored)[:k]]


def test_bm25_across_shards_with_ties_and_edge_case_rows(spark):
    rows = [
        (n, generate_text(n % 170, 5 + n % 170, ("en", "de")[n % 2]))
        for n in range(400, 0, -1)
    ]
    rows += [
        (n, generate_text(0, 50)) for n in range(500, 560)
    ] + make_edge_case_documents()
    query_rows = [
        (1, generate_text(0, 50)),
        (2, "TH, ing!"),
        (3, generate_text(9, 300, "de")),
        (4, generate_text(901, 60)),
    ]
    query_rows += [
        (5, "words"),
        (6, "nowhere"),
        (7, None),
        (8, ""),
        (2, "TH, ing!"),
        (None, "th"),
    ]
    index = search.build_index(documents(spark, rows), shard_bytes=9_000)
    queries_df = documents(spark, query_rows).withColumnRenamed("doc_id", "query_id")
    results = search.search(index, queries_df, k=7).orderBy("rank").collect()
    assert index.n_shards > 2 * search.WAVE_GROWTH
    assert {row.query_id for row in results} == {1, 2, 3, 4, 5}
    for query_id, text in query_rows[:5]:
        hits = [(row.doc_id, row.score) for row in results if row.query_id == query_id]
        assert hits == get_top_k_by_bm25(rows, text, 7)


def test_block_max_pruning_skips_most_documents():
    rng = np.random.default_rng(1)
    impacts = rng.random((40, 3_000)) * (
        rng.random((40, 3_000)) < 0.85 ** np.arange(40)[:, None]
    )
    doc_freqs = (impacts > 0).sum(axis=1)
    terms = np.arange(40)
    postings = impacts.nonzero()
    searcher = ShardSearcher(
        np.arange(3_000), terms, doc_freqs, postings[1], impacts[postings]
    )
    weights = np.log(3_001 / doc_freqs) * 2**32
    zeros = np.zeros(1, np.int64)
    hits = searcher.search(
        Queries(terms, terms, weights, np.array([0, 40]), zeros * 1.0, zeros), k=10
    )
    assert hits.doc_ids.tolist() == np.argsort(-weights @ impacts)[:10].tolist()
    assert searcher.n_scored < 1_500


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ! ")]])
def test_bm25_without_documents_or_words(spark, rows):
    queries_df = create_small_dataframe(
        spark, [(1, "word")], "query_id long, text string"
    )
    assert (
        search.search(search.build_index(documents(spark, rows)), queries_df).collect()
        == []
    )


def create_vector_df(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.coalesce(3))


def get_top_k_by_cosine(rows, query_stride, k=5):
    ids, vectors = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id, vector in zip(
        ids[ids % query_stride == 0], vectors[ids % query_stride == 0]
    ):
        scores = np.where(ids == query_id, -np.inf, (vectors * vector).sum(axis=1))
        for i in np.lexsort((ids, -scores))[:k]:
            yield (query_id, ids[i]), scores[i]


def assert_recall(results, ground_truth, min_recall):
    matches = [row for row in results if (row.query_id, row.vec_id) in ground_truth]
    assert len(results) == len(ground_truth) and len(matches) >= min_recall * len(
        ground_truth
    )
    for row in matches:
        assert row.score == pytest.approx(
            ground_truth[row.query_id, row.vec_id], abs=1e-12
        )


def test_probing_few_lists_meets_recall_on_clusters_with_many_duplicates(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 12))[rng.integers(40, size=3_000)]
    points = centres + rng.normal(size=(3_000, 12)) / 4
    points[2_000:] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_vector_df(spark, rows)
    queries_df = vectors_df.where(F.col("vec_id") % 10 == 0)
    index = nearest.build_index(vectors_df, list_size=30)
    probing = nearest.tune_probing(index, queries_df, k=5)
    results = nearest.search(index, queries_df, 5, probing, tile_rows=25).collect()
    assert_recall(results, dict(get_top_k_by_cosine(rows, 10)), 0.93)
    assert (
        probing.beam <= len(index.graph.centroids) / 3
        and probing.measured_recall >= 0.97
    )
    assert index.postings.count() > index.postings.where("is_first").count() == 3_000
    duplicate_hits = sorted(
        (row.rank, row.vec_id) for row in results if row.query_id == 2_000
    )
    assert duplicate_hits == [(1, 0), (2, 2_001), (3, 2_002), (4, 2_003), (5, 2_004)]


def test_graph_search_finds_nearest_balanced_centroid():
    points = np.random.default_rng(3).normal(size=(8_000, 6))
    graph = CentroidGraph.of(fit_balanced_centroids(points, 200))
    padded = np.pad(points, ((0, 0), (0, 1)))
    expected = np.linalg.norm(padded[:, None] - graph.centroids, axis=2).argmin(axis=1)
    assert np.bincount(expected).max() < 1.5 * 40
    assert np.mean(graph.search(points[:500], beam=8)[0][:, 0] == expected[:500]) > 0.98
    assert sorted(graph.search(points[:1], beam=500)[0][0]) == list(range(200))


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        *[(2, [1e200, 0.0])] * 2,
        (3, [0.0, 1e-200]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_vector_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    index = nearest.build_index(vectors_df)
    results_df = nearest.search(
        index, vectors_df, 5, nearest.tune_probing(index, vectors_df, k=5)
    )
    assert sorted(map(tuple, results_df.collect())) == [
        *[(1, 1, 2, 1), (1, 2, 3, 0)],
        *[(2, 1, 1, 1), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0)],
    ]


def test_empty_vector_index_returns_no_results(spark):
    index = nearest.build_index(create_vector_df(spark, []))
    queries_df = create_vector_df(spark, [(1, [1.0])])
    probing = nearest.tune_probing(index, queries_df, 5)
    assert nearest.search(index, queries_df, 5, probing).collect() == []


def test_recall_on_full_table(spark, medium_data):
    rows = (
        read_table(spark, medium_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = nearest_embeddings(spark, medium_data).collect()
    assert_recall(results, dict(get_top_k_by_cosine(rows, 50)), 0.9)
