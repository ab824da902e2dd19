"""Shared utilities for iterative models: cached row blocks and aggregation passes over them.

These models scan the same rows many times, so the rows are cached as an RDD of NumPy blocks.
A pass then needs no query planning or conversion, and only fixed-size aggregates leave the
executors. A lost block is recovered from its checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.learning import SEED
from hustings.learning.experiment import Experiment

BLOCK_ROWS = 4_096
_MAX_FAN_IN = 32


class Block(NamedTuple):
    """A batch of up to ``BLOCK_ROWS`` training rows."""

    features: np.ndarray
    class_index: np.ndarray
    split: np.ndarray

    def where(self, mask: np.ndarray) -> Block:
        """Return the rows selected by ``mask``."""
        return Block(*(column[mask] for column in self))


class PartitionedSum(NamedTuple):
    """A sum split into ``n_parts`` independent parts, each reduced on the executors.

    ``terms`` yields a block's contribution to each part, in order. ``conclude`` finalizes a part:
    it takes the part's index and total and returns the small result that the next pass needs.
    """

    n_parts: int
    terms: Callable[[Any], Iterable[np.ndarray]]
    conclude: Callable[[int, np.ndarray], Any]


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def squared_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a matrix product, which loses some precision."""
    return query_factors(queries) @ candidate_factors(candidates).T


def query_factors(queries: np.ndarray) -> np.ndarray:
    """Build the left factor of :func:`squared_distances`: the queries, squared norms and ones."""
    return np.column_stack([queries, (queries**2).sum(axis=1), np.ones(len(queries))])


def candidate_factors(candidates: np.ndarray) -> np.ndarray:
    """Build the right factor of :func:`squared_distances`."""
    return np.column_stack(
        [-2 * candidates, np.ones(len(candidates)), (candidates**2).sum(axis=1)]
    )


@contextmanager
def cached_blocks(examples: DataFrame) -> Iterator[RDD]:
    """Cache :meth:`Experiment.examples` rows as an RDD of :class:`Block`; unpersist on exit."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                matrix = as_matrix(batch.column(0).slice(start, BLOCK_ROWS))
                yield pa.record_batch(
                    {"n_rows": [len(matrix)], "cells": [matrix.tobytes()]}
                )

    def deserialize(row: tuple[int, bytes]) -> Block:
        n_rows, buffer = row
        matrix = np.frombuffer(buffer).reshape(n_rows, -1)
        return Block(
            matrix[:, 2:], matrix[:, 0].astype(np.int32), matrix[:, 1].astype(np.int16)
        )

    vectors = examples.select(F.concat(F.array("class_index", "split"), "features"))
    blocks = vectors.mapInArrow(serialize, "n_rows bigint, cells binary").rdd.map(
        deserialize
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def sum_over_blocks(
    blocks: RDD, contribution: Callable[[Any], np.ndarray] | PartitionedSum
) -> Any:
    """Sum all block contributions in one pass, using a tree reduce if there are many partitions.

    For a :class:`PartitionedSum`, return a list with the finalized result of each part instead.
    """
    if isinstance(contribution, PartitionedSum):
        return _reduce_partitioned_sum(blocks, contribution)
    partial_sums = blocks.map(contribution)
    depth = math.ceil(math.log(blocks.getNumPartitions(), _MAX_FAN_IN))
    return (
        partial_sums.treeReduce(np.add, depth)
        if depth > 1
        else partial_sums.reduce(np.add)
    )


def is_sampled(fraction: float | Column) -> Column:
    """Build a predicate that samples a fraction of the examples by a seeded hash of their id.

    Only used to choose landmarks and boundaries; models are always fitted on all rows.
    """
    return _sampling_hash() <= (2 * fraction - 1) * 2.0**63


def sample_points(examples: DataFrame, n_rows: int, sample_size: int) -> np.ndarray:
    """Sample ``sample_size`` of about ``n_rows`` examples and return their distinct vectors."""
    oversampled = examples.where(is_sampled((2 * sample_size + 100) / n_rows))
    sample = oversampled.orderBy(_sampling_hash()).select("features").take(sample_size)
    return np.unique(np.array([row["features"] for row in sample]), axis=0)


def predict_targets(
    experiment: Experiment,
    classify: Callable[[int, np.ndarray], np.ndarray],
    *,
    scaled: bool,
) -> DataFrame:
    """Return the experiment's holdout rows with a ``prediction`` column.

    ``classify`` takes an index into ``experiment.holdouts`` and a feature matrix, and returns class
    indices.
    """
    data = experiment.data
    holdouts = experiment.holdouts

    @F.arrow_udf("int")
    def predict_class_index(features: pa.Array, splits: pa.Array) -> pa.Array:
        matrix = as_matrix(features)
        split = splits.to_numpy()
        class_indices = np.zeros(len(split), np.int32)
        for holdout_index, holdout in enumerate(holdouts):
            if (mask := split == holdout).any():
                class_indices[mask] = classify(holdout_index, matrix[mask])
        return pa.array(class_indices)

    predicted_index = predict_class_index(data.vector(scaled=scaled), "split")
    return experiment.targets().withColumn(
        "prediction", data.class_name(predicted_index)
    )


def _reduce_partitioned_sum(blocks: RDD, aggregation: PartitionedSum) -> list[Any]:
    """Tree-reduce partial sums, keyed by part and source partition, then finalize each part."""
    n_sources = blocks.getNumPartitions()
    n_buckets = min(aggregation.n_parts, n_sources)

    def partitioner(key: tuple[int, int]) -> int:
        part, source = key
        return source // _MAX_FAN_IN * n_buckets + part % n_buckets

    def finalize(totals: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (part, aggregation.conclude(part, total)) for (part, _), total in totals
        )

    subtotals = blocks.mapPartitionsWithIndex(
        partial(_compute_partial_sums, aggregation.terms)
    )
    while n_sources > 1:
        n_sources = math.ceil(n_sources / _MAX_FAN_IN)
        subtotals = subtotals.partitionBy(
            n_sources * n_buckets, partitioner
        ).mapPartitions(_merge_partial_sums)
    results = subtotals.mapPartitions(finalize).collectAsMap()
    return [results[part] for part in range(aggregation.n_parts)]


def _compute_partial_sums(
    terms: Callable, task: int, blocks: Iterable[Any]
) -> Iterable[tuple]:
    subtotals = {}
    for block in blocks:
        for part, term in enumerate(terms(block)):
            subtotals[part, task] = subtotals.get((part, task), 0) + term
    return subtotals.items()


def _merge_partial_sums(subtotals: Iterable[tuple]) -> Iterator[tuple]:
    """Sum in source partition order so that rounding does not depend on shuffle arrival order."""
    ordered = sorted(subtotals, key=itemgetter(0))
    rekeyed = (
        ((part, source // _MAX_FAN_IN), terms) for (part, source), terms in ordered
    )
    for key, group in groupby(rekeyed, itemgetter(0)):
        yield key, reduce(np.add, map(itemgetter(1), group))


def _sampling_hash() -> Column:
    """Return a uniform 64-bit hash of ``id`` that is independent of the fold assignment."""
    return F.xxhash64("id", F.lit(SEED))
