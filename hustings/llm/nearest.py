"""Approximate nearest neighbour search by cosine, using balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample. Each vector is assigned to its nearest centroid's posting
list, and boundary vectors are replicated to a few more. A query runs a beam search over the
centroid graph and probes the lists whose distance is within a ratio of the minimum. The beam width
and ratio are tuned against brute-force search to reach a target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.arrays import from_list_array, concat_ranges, runs
from hustings.llm.centroids import CentroidGraph, fit_balanced_centroids
from hustings.llm.groups import hash_bucket
from hustings.llm.storage import store

# Centroid training sample: maximum number of values (rows x dimensions), and rows per centroid.
SAMPLE_NUMBERS = 1 << 22
SAMPLE_ROWS_PER_LIST = 8
_BATCH_ROWS = 512
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A centroid graph (``None`` for an empty index) and its materialised posting lists.

    ``postings`` has ``list_id``, ``vec_id``, ``vector`` and ``is_first`` (marks the nearest list).
    """

    graph: CentroidGraph | None
    postings: DataFrame
    dimensions: int


@dataclass(frozen=True)
class ProbeSettings:
    """Beam width, maximum distance ratio of probed lists, and the recall measured with them."""

    beam: int
    ratio: float
    measured_recall: float | None = None


def build_index(
    vectors: DataFrame,
    list_size: int = 256,
    boundary_ratio: float = 1.1,
    max_replicas: int = 4,
    max_sample_values: int = SAMPLE_NUMBERS,
) -> VectorIndex:
    """Index (``vec_id``, ``embedding``) rows, about ``list_size`` per list before replication.

    A row is skipped if its id or vector is null, if the vector is zero or contains a null or
    non-finite value, or if its dimension is not the most common one. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, n_rows = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_df = valid_df.where(F.size("vector") == dimensions)
    graph = None
    if n_rows:
        sample = _sample(valid_df, n_rows, max(1, max_sample_values // dimensions))
        points = np.unique(_normalize_vectors(sample["vector"]), axis=0)
        n_lists = min(
            math.ceil(n_rows / list_size), math.ceil(len(points) / SAMPLE_ROWS_PER_LIST)
        )
        graph = CentroidGraph.of(fit_balanced_centroids(points, n_lists))

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            rows, list_ids = graph.assign(
                _normalize_vectors(batch["vector"]), boundary_ratio, max_replicas
            )
            postings = batch.take(rows).append_column("list_id", pa.array(list_ids))
            yield postings.append_column(
                "is_first", pa.array(np.diff(rows, prepend=-1) > 0)
            )

    schema = f"{_columns(valid_df)}, list_id long, is_first boolean"
    return VectorIndex(
        graph, store(valid_df.mapInArrow(assign_to_lists, schema)), dimensions
    )


def tune_probing(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_rows: int = 256,
) -> ProbeSettings:
    """Return the smallest probe settings that reach ``target_recall`` on a sample of queries."""
    valid_queries = _prepare_queries(index, queries)
    sample = _sample(valid_queries, valid_queries.count(), sample_rows)
    if index.graph is None or not len(sample):
        return ProbeSettings(1, 1.0)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k(sample, pa.table(batch), k).to_batches()

    ground_truth = _rank_hits(
        index.postings.where("is_first").mapInArrow(brute_force_search, _HITS_SCHEMA), k
    )
    true_neighbors = (
        index.postings.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.collect_set("list_id").alias("lists"))
        .collect()
    )
    row_by_id = {
        query_id: row for row, query_id in enumerate(sample["vec_id"].to_pylist())
    }
    beam = 16
    while true_neighbors:
        list_ids, ratios = index.graph.search(
            _normalize_vectors(sample["vector"]), beam
        )
        neighbor_ratios = (
            ratios[
                row_by_id[query_id],
                np.isin(list_ids[row_by_id[query_id]], neighbor_lists),
            ]
            for query_id, _, neighbor_lists in true_neighbors
        )
        min_ratios = np.sort([values.min(initial=np.inf) for values in neighbor_ratios])
        if np.isfinite(
            ratio := min_ratios[math.ceil(target_recall * len(min_ratios)) - 1]
        ):
            return ProbeSettings(
                beam, float(ratio), float(np.mean(min_ratios <= ratio))
            )
        beam *= 2
    return ProbeSettings(beam, math.inf)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    settings: ProbeSettings,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity. Queries follow the same schema and validation rules as
    indexed rows. A query never matches its own id, and ties go to the smaller id. Indexed rows that
    share an id are deduplicated by best score; queries that share an id use the lexicographically
    smallest vector. The result is empty if the index or the query set is empty.

    A list with more than ``tile_rows`` vectors or queries is searched in tiles.
    """
    graph = index.graph
    valid_queries = _prepare_queries(index, queries)

    def select_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            list_ids, ratios = graph.search(
                _normalize_vectors(batch["vector"]), settings.beam
            )
            probed = ratios <= settings.ratio
            yield batch.take(np.nonzero(probed)[0]).append_column(
                "list_id", pa.array(list_ids[probed])
            )

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return _find_top_k(query_tile, candidate_tile, k)

    valid_queries = valid_queries.where(F.lit(graph is not None))
    probes = store(
        valid_queries.mapInArrow(
            select_lists, f"{_columns(valid_queries)}, list_id long"
        )
    )
    # Only the smallest ids of identical vectors can rank. Keep k + 1, as one may be the query's id.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("list_id", "vector").orderBy("vec_id")
    )
    candidates = index.postings.withColumn("place", duplicate_rank).where(
        F.col("place") <= k + 1
    )
    candidates = store(candidates.select(*probes.columns))
    combined = probes.withColumn("asks", F.lit(True)).union(
        candidates.withColumn("asks", F.lit(False))
    )
    # Safe to broadcast: one row per centroid, and the sample size bounds the number of centroids.
    tile_counts = F.broadcast(
        combined.groupBy("list_id").agg(
            F.ceil(F.count_if("asks") / tile_rows).cast("int").alias("across"),
            F.ceil(F.count_if(~F.col("asks")) / tile_rows).cast("int").alias("down"),
        )
    ).where("across > 0 AND down > 0")

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(tile_counts, "list_id").withColumn(
            salt_col, hash_bucket(F.col(salt_col), "vec_id")
        )
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    tile_keys = ["list_id", "across", "down"]
    tiled_probes = assign_tiles(probes, "across", "down")
    candidates = assign_tiles(candidates, "down", "across")
    hits = (
        tiled_probes.groupBy(*tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInArrow(search_tile, _HITS_SCHEMA)
    )
    return _rank_hits(hits, k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries).where(
        F.size("vector") == index.dimensions
    )
    return valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _sample(df: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` rows, independent of partitioning. Empty only if ``df`` is."""
    row_hash = hash_bucket(1 << 30, "vec_id", "vector")
    candidates = df.where(row_hash < 2.0 * max_rows / max(n_rows, 1) * (1 << 30))
    sample = candidates.orderBy(row_hash, "vec_id").limit(max_rows).toArrow()
    return (
        sample
        if len(sample) or not n_rows
        else df.orderBy(row_hash, "vec_id").limit(1).toArrow()
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _BATCH_ROWS)
            for start in range(0, len(batch), _BATCH_ROWS)
        )


def _normalize_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors in double precision, scaling first so that squaring cannot overflow."""
    vectors = from_list_array(column)[0].astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return hits covering each query's top ``k`` candidate ids by cosine similarity."""
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(candidates):
        ids = candidates["vec_id"].to_numpy()
        vectors = _normalize_vectors(candidates["vector"])
        limit = min(len(ids), k + len(ids) - len(np.unique(ids)))
        for batch in _slice_batches(queries.to_batches()):
            query_ids = batch["vec_id"].to_numpy()
            query_vectors = _normalize_vectors(batch["vector"])
            not_self = query_ids[:, None] != ids
            cosines = np.where(not_self, query_vectors @ vectors.T, -np.inf)
            # Rounding in a matrix product depends on its shape, so recompute the top scores.
            cutoff = np.partition(cosines, -limit, axis=1)[:, -limit, None] - 1e-12
            rows, columns = np.nonzero(not_self & (cosines >= cutoff))
            scores = np.zeros(len(rows))
            for query_values, candidate_values in zip(query_vectors.T, vectors.T):
                scores += query_values[rows] * candidate_values[columns]
            order = np.lexsort((ids[columns], -scores, rows))
            starts, counts = runs(rows)
            top_indices = order[concat_ranges(starts, np.minimum(counts, limit))]
            hits.append(
                (
                    query_ids[rows[top_indices]],
                    ids[columns[top_indices]],
                    scores[top_indices],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )
