"""An exact self-join of documents by the Jaccard similarity of their word n-grams.

1. Shingles are counted over the corpus and ordered globally, rarest first. Documents with too many
   unique shingles to reach the threshold are pruned, and identical shingle sets are deduplicated.
2. Prefix filtering: the first common shingle of two similar sets lies in both of their prefixes.
   Each prefix shingle is assigned to a *bucket* (the ``home`` column), keyed by one of the sets
   that contain it, and each set is replicated to the buckets of its prefix. Near duplicates share
   most of these shingles, so a set lands in few buckets regardless of its size.
3. The sets in a bucket are indexed in a prefix tree and probed against it. A pair is counted only
   in the bucket of its first common shingle, so exactly once. Large buckets are split into tiles.
4. Tasks return a spanning forest and link counts, never the pairs. Connected components then give
   the final clusters.

Shingles are compared by 58-bit hashes. The probability of a hash collision between two texts of
10,000 words each is one in three billion.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    changes,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    runs,
    mix64,
    to_list_array,
)
from hustings.llm.census import SHARD_BYTES, run_key_aggregation, explode_copies
from hustings.llm.components import connected_components
from hustings.llm.groups import (
    hash_bucket,
    salted_join,
    shuffle_partitions,
    iter_sorted_groups,
    with_group_aggregates,
)
from hustings.llm.prefix_tree import BitSets, PrefixTree, to_bits
from hustings.llm.storage import store, materialize_and_clean_up
from hustings.llm.texts import (
    TextArray,
    document_id,
    document_key,
    text_bytes,
    total_bytes,
)

# Width of a shingle's hash. The bits above it hold log2 of its document frequency, for ordering.
_HASH_BITS = 58
# Fixed per-set overhead, in shingles, so that tiles of very small sets are bounded too.
_SET_WEIGHT = 128
_CHUNK_BYTES = 1 << 18
_TILE_PAIR_KEYS = ["home", "low", "high"]


@dataclass(frozen=True)
class JoinSettings:
    """Similarity parameters and task size limits (text bytes per shard, shingles per tile)."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)
    shard_bytes: int = SHARD_BYTES
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )


def similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the
    shingle size yields one shingle. ``component_id`` is the smallest id in the row's connected
    component, and ``n_links`` is the number of other rows at or above the similarity threshold.

    Counting links requires a tiled pairwise comparison of all distinct near duplicates. If
    ``count_links`` is false, ``n_links`` is omitted and sets known to be connected are not compared.

    A text that is null or has no words has no shingles and no links. Duplicate rows and rows that
    share an id are treated as separate documents. A null id is used as ``component_id`` only if the
    component has no other id. Extra columns are ignored, and empty input gives empty output.
    """
    clustered_df = _cluster_documents(docs, settings, count_links).withColumn(
        "component_id", F.col("first.doc_id")
    )
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
    return explode_copies(clustered_df).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns.

    Rows with the same id and text are deduplicated, using the other columns as a tie-breaker. See
    :func:`similar_documents` for details.
    """
    key_cols = ["doc_order", "text_hash"]
    is_representative = F.struct(*key_cols) == F.col("first").dropFields("doc_id")
    representatives_df = materialize_and_clean_up(
        lambda: _cluster_documents(docs, settings, count_links=False)
        .where(is_representative)
        .select(*key_cols)
    )
    tie_breaker = F.to_json(F.col("doc").dropFields("text"))
    return (
        docs.select(F.struct("*").alias("doc"), *document_key())
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(tie_breaker)),
        )
        .where(F.col("copy") == 1)
        .join(representatives_df, key_cols, "left_semi")
        .select("doc.*")
    )


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Cluster the documents, adding each component's smallest document key as ``first``."""
    keyed_df = docs.select(document_id(), *document_key(), text_bytes().alias("text"))
    aggregator = _ShingleAggregator(settings)
    shingled_df = store(
        run_key_aggregation(
            keyed_df, aggregator, total_bytes(keyed_df), settings.shard_bytes
        )
    )
    sets_df = store(
        shingled_df.where(F.col("set_id").isNotNull())
        .groupBy("set_id", "n_shingles")
        .agg(F.sum("copies").alias("copies"), F.first("shared").alias("shared"))
    )
    bucketed_df = store(_explode_prefix_buckets(sets_df, settings))
    if count_links:
        edges_df = _search_tile_pairs(
            _assign_tiles(bucketed_df, settings, F.lit(True)), sets_df, settings
        )
    else:
        edges_df = _search_until_connected(bucketed_df, sets_df, settings)

    doc_key = F.struct("doc_order", "text_hash", "doc_id")
    documents_df = shingled_df.drop("shared")
    singletons_df = documents_df.where(F.col("set_id").isNull()).withColumn(
        "n_links", F.lit(0).cast("long")
    )
    clustered_df = store(
        salted_join(
            documents_df, _summarize_sets(sets_df, edges_df), "set_id", "doc_order"
        )
    )
    clustered_df = with_group_aggregates(
        clustered_df, "root", ["doc_order"], first=(F.min, doc_key)
    )
    return singletons_df.withColumn("first", doc_key).unionByName(
        clustered_df.drop("root")
    )


def _summarize_sets(sets_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the component root and per-document link count of each set."""
    roots_df = connected_components(edges_df).withColumnRenamed("node", "set_id")
    link_counts_df = edges_df.groupBy(F.col("a").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    return (
        sets_df.join(roots_df, "set_id", "left")
        .join(link_counts_df, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("root", "set_id").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )


@dataclass(frozen=True)
class _ShingleAggregator:
    """Computes the globally ordered shared shingles of each document that could have a match.

    Document frequencies are keyed by a truncated hash. Collisions can only overcount, and do so
    consistently across shards, so they may cause an extra comparison but never a missed link.
    """

    settings: JoinSettings
    question = np.dtype([("shingle", "<u4"), ("documents", "u1")])
    reply = np.dtype("u1")
    schema = (
        "doc_id long, doc_order long, text_hash long, copies long, n_shingles long,"
        " set_id binary, shared array<long>"
    )

    def ask(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, sizes = shingle_sets(TextArray.of(shard["text"]), self.settings.words)
        duplicate_row_hashes = hashes[np.repeat(shard["copies"].to_numpy() > 1, sizes)]
        hashes = np.sort(np.concatenate((hashes, duplicate_row_hashes)))
        starts, counts = runs(hashes)
        return hashes[starts], self._questions(hashes[starts], counts)

    def merge(
        self, hashes: np.ndarray, group_ids: np.ndarray, requests: np.ndarray
    ) -> np.ndarray:
        return self._questions(hashes, np.bincount(group_ids, requests["documents"]))

    def answer(self, requests: np.ndarray) -> np.ndarray:
        _, group_ids = np.unique(requests["shingle"], return_inverse=True)
        return np.log2(np.bincount(group_ids, requests["documents"])).astype(np.uint8)[
            group_ids
        ]

    def conclude(self, shard: pa.Table, responses: np.ndarray) -> pa.Table:
        hashes, sizes = shingle_sets(TextArray.of(shard["text"]), self.settings.words)
        log_freqs = responses[np.unique(hashes, return_inverse=True)[1]]
        rows = parent_indices(sizes)
        p, q = self.settings.threshold.as_integer_ratio()
        n_shared = np.bincount(rows[log_freqs > 0], minlength=len(sizes))
        n_shared[n_shared * q < sizes * p] = 0
        keep_mask = (log_freqs > 0) & (n_shared > 0)[rows]
        shared = (log_freqs[keep_mask].astype(np.uint64) << _HASH_BITS) | (
            hashes[keep_mask] >> 64 - _HASH_BITS
        )
        offsets = lengths_to_offsets(sizes)
        shared_offsets = lengths_to_offsets(n_shared)
        set_ids = [None] * len(sizes)
        for row in np.flatnonzero(n_shared):
            shared[shared_offsets[row] : shared_offsets[row + 1]].sort()
            doc_hashes = hashes[offsets[row] : offsets[row + 1]]
            set_ids[row] = hashlib.blake2b(doc_hashes, digest_size=16).digest()
        return (
            shard.select(["doc_id", "doc_order", "text_hash", "copies"])
            .append_column("n_shingles", pa.array(sizes))
            .append_column("set_id", pa.array(set_ids, pa.binary()))
            .append_column(
                "shared", to_list_array(shared.view(np.int64), shared_offsets)
            )
        )

    def _questions(self, hashes: np.ndarray, doc_counts: np.ndarray) -> np.ndarray:
        """Build request records, capping counts at 255 to fit in a byte.

        The cap is safe because counts only order the shingles, and any global order is correct.
        """
        fields = [hashes.astype(np.uint32), np.minimum(doc_counts, 255)]
        return np.rec.fromarrays(fields, dtype=self.question)


def shingle_sets(texts: TextArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word ``n``-gram hashes of each text, and the count per text."""
    hash_sets = []
    for rows in chunk_slices(texts.offsets, _CHUNK_BYTES):
        words = texts[rows].lower().words()
        # Pad short texts with empty words so that they yield one shingle.
        padded_lengths = np.where(words.per_text > 0, np.maximum(words.per_text, n), 0)
        offsets = lengths_to_offsets(padded_lengths)
        padded_words = np.zeros(offsets[-1] + n, np.uint64)
        padded_words[concat_ranges(offsets[:-1], words.per_text)] = words.hashes
        hashes = np.zeros(offsets[-1], np.uint64)
        for position in range(n):
            hashes = mix64(hashes + padded_words[position : position + len(hashes)])
        for start, count in zip(
            offsets.tolist(), np.maximum(padded_lengths - n + 1, 0).tolist()
        ):
            doc_hashes = np.sort(hashes[start : start + count])
            hash_sets.append(doc_hashes[changes(doc_hashes)])
    return np.concatenate(hash_sets), np.array(
        [len(doc_hashes) for doc_hashes in hash_sets]
    )


def _explode_prefix_buckets(sets_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per set and bucket, with the set's prefix shingles that belong to the bucket."""
    p, q = settings.threshold.as_integer_ratio()
    min_overlap = F.expr(f"(n_shingles * {p} + {q - 1}) div {q}")
    prefix_length = F.size("shared") - min_overlap + 1
    prefixes_df = sets_df.select(
        "set_id",
        (F.size("shared") + _SET_WEIGHT).alias("weight"),
        # Bucket each shingle by the set with the longest prefix, which co-locates the shingles of
        # that set's near duplicates.
        (
            F.shiftleft(prefix_length, 32)
            + F.shiftrightunsigned(F.xxhash64("set_id"), 32)
        ).alias("bid"),
        F.explode(F.slice("shared", 1, prefix_length.cast("int"))).alias("shingle"),
    )
    aggregates = {"home": (F.max, F.col("bid")), "holders": (F.sum, F.lit(1))}
    return (
        with_group_aggregates(prefixes_df, "shingle", ["set_id"], **aggregates)
        .where(F.col("holders") > 1)
        .groupBy("set_id", "weight", "home")
        .agg(F.collect_list("shingle").alias("at_home"))
    )


def _assign_tiles(
    bucketed_df: DataFrame, settings: JoinSettings, is_active: Column
) -> DataFrame:
    """Assign each row a ``tile`` within its bucket and the range of tiles to compare it with.

    Active sets are compared with all others. Inactive sets go into separate tiles, which are
    compared only with the active tiles.
    """
    weight = F.least("weight", F.lit(settings.tile_shingles))
    aggregates = {
        "open": (F.sum, weight * is_active.cast("int")),
        "all": (F.sum, weight),
    }
    n_active = F.ceil(F.col("open") / settings.tile_shingles)
    n_inactive = F.ceil((F.col("all") - F.col("open")) / settings.tile_shingles)
    tile = F.when(is_active, hash_bucket(n_active, "set_id")).otherwise(
        n_active + hash_bucket(n_inactive, "set_id")
    )
    return (
        with_group_aggregates(bucketed_df, "home", ["set_id"], **aggregates)
        .where(n_active > 0)
        .withColumns({"tile": tile, "from_tile": F.lit(0)})
        .withColumn(
            "to_tile", n_active + F.when(is_active, n_inactive).otherwise(0) - 1
        )
    )


def _search_until_connected(
    bucketed_df: DataFrame, sets_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find enough edges for exact components, at linear cost for a large near-duplicate cluster.

    The first pass compares each tile only with itself and adjacent tiles, which fully covers small
    buckets and connects most of a large cluster. In the second pass, only sets outside a bucket's
    largest component are compared with all of its tiles.
    """
    tiled_df = _assign_tiles(bucketed_df, settings, F.lit(True))
    tiled_df = store(tiled_df.withColumn("crowded", F.col("to_tile") > 1))
    adjacent_range = {
        "from_tile": F.greatest("from_tile", F.col("tile") - 1),
        "to_tile": F.least("to_tile", F.col("tile") + 1),
    }
    edges_df = _search_tile_pairs(
        tiled_df.withColumns(adjacent_range), sets_df, settings
    )
    skewed_df = tiled_df.where("crowded").select(*bucketed_df.columns)
    if skewed_df.isEmpty():
        return edges_df
    roots_df = connected_components(edges_df).withColumnRenamed("node", "set_id")
    skewed_df = skewed_df.join(roots_df, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    component_sizes_df = skewed_df.groupBy("home", "root").count()
    largest_df = component_sizes_df.groupBy("home").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    skewed_df = store(salted_join(skewed_df, largest_df, "home", "set_id"))
    extra_edges_df = _search_tile_pairs(
        _assign_tiles(skewed_df, settings, F.col("root") != F.col("largest")),
        sets_df,
        settings,
    )
    return extra_edges_df.union(roots_df.withColumn("links", F.lit(0)))


def _search_tile_pairs(
    tiled_df: DataFrame, sets_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Run the similarity join on each pair of tiles.

    Each output row connects set ``a`` to set ``b``; ``links`` counts ``a``'s links in that tile pair.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_pairs = iter_sorted_groups(batches, _TILE_PAIR_KEYS)
        edges = (
            row
            for tile_pair in tile_pairs
            for row in _join_tiles(tile_pair, settings.threshold)
        )
        for rows in batched(edges, 10_000):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], ["a", "b", "links"]
            )

    return store(
        tiled_df.join(sets_df, "set_id")
        .withColumn("other", F.explode(F.sequence("from_tile", "to_tile")))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select(*_TILE_PAIR_KEYS, "tile", "at_home", *sets_df.columns)
        .repartition(shuffle_partitions(sets_df), *_TILE_PAIR_KEYS)
        .sortWithinPartitions(*_TILE_PAIR_KEYS, "set_id")
        .mapInArrow(search_partition, "a binary, b binary, links long")
    )


def _join_tiles(
    tile_pair: pa.Table, threshold: Fraction
) -> list[tuple[bytes, bytes, int]]:
    """Build a trie from the lower tile and probe it with the higher one, which may be the same tile."""
    tiles = tile_pair["tile"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(tiles == tile_pair[side][0].as_py()) for side in ("low", "high")
    )
    if not (len(build_rows) and len(probe_rows)):
        return []
    sets, bucket_mask = _build_bit_sets(tile_pair)
    copies = tile_pair["copies"].to_numpy()
    link_counts = np.zeros(len(tile_pair), np.int64)
    roots = np.arange(len(tile_pair))
    for leaf, probes in PrefixTree(sets[build_rows]).search(
        sets[probe_rows], threshold
    ):
        row, matches = build_rows[leaf], probe_rows[probes]
        matches = matches[(matches > row) | (tiles[matches] != tiles[row])]
        matches = matches[
            _first_common_in(sets.bits[matches] & sets.bits[row], bucket_mask)
        ]
        if len(matches):
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            is_merged = np.zeros(len(tile_pair), bool)
            is_merged[roots[matches]] = is_merged[roots[row]] = True
            roots[is_merged[roots]] = is_merged.argmax()
    set_ids = tile_pair["set_id"].to_pylist()
    return [
        (set_ids[row], set_ids[roots[row]], int(link_counts[row]))
        for row in np.flatnonzero(link_counts)
    ]


def _build_bit_sets(tile_pair: pa.Table) -> tuple[BitSets, np.ndarray]:
    """Build bitsets over the shingles in at least two sets, and a mask of those in this bucket."""
    shingles, offsets = from_list_array(tile_pair["shared"])
    # Inverting the bits reverses the global order, so the most frequent shingles sort first.
    inverted, shingle_ids, counts = np.unique(
        ~shingles.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    vocabulary = ~inverted[is_shared].view(np.int64)
    keep_mask = is_shared[shingle_ids]
    rows = parent_indices(np.diff(offsets))[keep_mask]
    elements = (np.cumsum(is_shared) - 1)[shingle_ids[keep_mask]]
    bits = to_bits(rows, elements, (len(tile_pair), len(vocabulary)))
    bucket_elements = np.flatnonzero(
        np.isin(vocabulary, from_list_array(tile_pair["at_home"])[0], kind="sort")
    )
    bucket_mask = to_bits(
        np.zeros_like(bucket_elements), bucket_elements, (1, len(vocabulary))
    )[0]
    return BitSets(bits, tile_pair["n_shingles"].to_numpy()), bucket_mask


def _first_common_in(intersections: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Check whether the last set bit of each row (its rarest shingle) is also set in ``mask``."""
    last_index = (
        intersections.shape[1] - 1 - (intersections[:, ::-1] != 0).argmax(axis=1)
    )
    words = intersections[np.arange(len(intersections)), last_index]
    return (words & -words & mask[last_index]) != 0
