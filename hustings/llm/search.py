"""Exact top-k BM25 search over a sharded inverted index.

Shards are built map-side, without a shuffle. They store raw counts, which are weighted at search
time using corpus-wide document frequencies and mean document length, so scores are comparable
across shards. Shards are searched in rounds of increasing size, each using the k-th best scores so
far as initial thresholds. This improves pruning and keeps the number of hits per query small
regardless of the shard count. Tasks stream queries from shared storage in bounded blocks.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    from_list_array,
    factorize,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    runs,
    to_list_array,
)
from hustings.llm.groups import hash_bucket, shuffle_partitions
from hustings.llm.storage import open_file, store
from hustings.llm.texts import TextArray, split_batches_by_bytes, valid_text
from hustings.llm.wand import Queries, ShardSearcher

SHARD_BYTES = 8 << 20
QUERIES_PER_BLOCK = 2048
WAVE_GROWTH = 8
# Scores are accumulated in fixed point, as integer multiples of this unit.
SCORE_UNIT = 2.0**-32
# Lookup table by byte value: true for non-alphanumeric ASCII characters.
_SEPARATORS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])
_CHUNK_BYTES = 1 << 18
_SHARDS_SCHEMA = (
    "n_docs long, n_words long, terms array<long>, list_sizes array<long>,"
    " doc_ids binary, doc_lengths binary, postings binary, frequencies binary"
)
_HITS_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index shards and corpus statistics."""

    shards: DataFrame
    n_shards: int
    n_docs: int
    n_words: int


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> SearchIndex:
    """Build a full-text inverted index keyed by 64-bit hashes of lowercased words.

    Words are split on non-alphanumeric ASCII characters. Texts that are null or have no words count
    toward the statistics but never match. Rows with a null id are dropped. Duplicate rows and rows
    that share an id are indexed as separate documents. Extra columns are ignored.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, shard_bytes):
            terms, term_codes, doc_lengths = _tokenize(batch["text"])
            term_doc_pairs = term_codes * len(batch) + parent_indices(doc_lengths)
            term_doc_pairs, frequencies = np.unique(term_doc_pairs, return_counts=True)
            posting_term_codes, postings = np.divmod(term_doc_pairs, len(batch))
            row_offsets = np.array([0, len(terms)])
            yield pa.record_batch(
                {
                    "n_docs": [len(batch)],
                    "n_words": [len(term_codes)],
                    "terms": to_list_array(terms, row_offsets),
                    "list_sizes": to_list_array(
                        runs(posting_term_codes)[1], row_offsets
                    ),
                    "doc_ids": [_to_bytes(batch["id"].to_numpy())],
                    "doc_lengths": [_to_bytes(doc_lengths)],
                    "postings": [_to_bytes(postings)],
                    "frequencies": [_to_bytes(frequencies)],
                }
            )

    shards = _select_texts(docs, "doc_id").mapInArrow(build_shards, _SHARDS_SCHEMA)
    shards = store(
        shards.withColumn("turn", hash_bucket(1 << 30, "doc_ids") / (1 << 30))
    )
    stats = (
        shards.agg(F.count("*"), F.sum("n_docs"), F.sum("n_words")).fillna(0).first()
    )
    return SearchIndex(shards, *stats)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top-k ``rank``, ``doc_id`` and ``score`` for each query (``query_id``, ``text``).

    Each distinct query term is weighted by its IDF, ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Only
    documents with at least one query term match, and ties go to the smaller id. Rows that share a
    ``query_id`` form one query. Queries with a null id or no words return no rows, as does
    searching an empty index.
    """
    weighted_queries = store(_weight_query_terms(queries, index))
    mean_length = max(index.n_words, 1) / max(index.n_docs, 1)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    top_hits = queries.sparkSession.createDataFrame(
        [], f"{_HITS_SCHEMA}, rank int"
    ).limit(0)
    round_ends = [1.0]
    while round_ends[0] * index.n_shards > WAVE_GROWTH:
        round_ends.insert(0, round_ends[0] / WAVE_GROWTH)
    for start, end in zip([0.0, *round_ends], round_ends):
        round_queries = store(
            weighted_queries.join(
                top_hits.where(F.col("rank") == k), "query_id", "left"
            )
        )
        round_shards = index.shards.where(
            (F.col("turn") >= start) & (F.col("turn") < end)
        )
        hits = _search_shards(
            round_shards, round_queries.inputFiles(), k, k1, b, mean_length
        )
        ranked_hits = hits.union(top_hits.drop("rank")).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_hits = store(ranked_hits.where(F.col("rank") <= k))
    return top_hits.select(
        "query_id", "rank", "doc_id", (F.col("score") * SCORE_UNIT).alias("score")
    )


def _weight_query_terms(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """Return each query's terms that occur in the corpus, with IDF weights in score units."""

    def tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SHARD_BYTES):
            terms, term_codes, lengths = _tokenize(batch["text"])
            term_codes, rows = np.divmod(
                np.unique(term_codes * len(batch) + parent_indices(lengths)), len(batch)
            )
            yield pa.record_batch(
                {"query_id": batch["id"].take(rows), "term": terms[term_codes]}
            )

    query_terms = _select_texts(queries, "query_id").mapInArrow(
        tokenize_queries, "query_id long, term long"
    )
    # Frequent terms appear in most queries, so salt the join key to avoid skew.
    query_terms = store(
        query_terms.withColumn(
            "salt", hash_bucket(shuffle_partitions(queries), "query_id")
        )
    )
    doc_freq = F.sum("list_sizes")
    weights = (
        index.shards.select(F.inline(F.arrays_zip("terms", "list_sizes")))
        .groupBy(F.col("terms").alias("term"))
        .agg(
            (
                F.log1p((index.n_docs - doc_freq + 0.5) / (doc_freq + 0.5)) / SCORE_UNIT
            ).alias("weight")
        )
    )
    salted_weights = query_terms.select("term", "salt").distinct().join(weights, "term")
    terms_agg = F.collect_set(F.struct("term", "weight")).alias("terms")
    return (
        query_terms.join(salted_weights, ["term", "salt"])
        .groupBy("query_id")
        .agg(terms_agg)
    )


def _search_shards(
    shards: DataFrame,
    query_files: list[str],
    k: int,
    k1: float,
    b: float,
    mean_length: float,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            searcher = open_shard(shard, k1, b, mean_length)
            for query_ids, queries in _read_query_blocks(query_files):
                hits = searcher.search(queries, k)
                columns = [query_ids[hits.queries], hits.doc_ids, hits.scores]
                yield pa.record_batch(columns, ["query_id", "doc_id", "score"])

    return shards.mapInArrow(search_partition, _HITS_SCHEMA)


def open_shard(
    shard: pa.RecordBatch, k1: float, b: float, mean_length: float
) -> ShardSearcher:
    """Build a searcher for a stored shard, converting its term frequencies to BM25 impacts."""
    doc_ids, doc_lengths, postings, frequencies = (
        np.load(io.BytesIO(shard[name][0].as_py())).astype(np.int64)
        for name in ("doc_ids", "doc_lengths", "postings", "frequencies")
    )
    length_norms = k1 * (1 - b + b * doc_lengths / mean_length)
    impacts = frequencies * (k1 + 1) / (frequencies + length_norms[postings])
    terms, list_sizes = (
        from_list_array(shard[name])[0] for name in ("terms", "list_sizes")
    )
    return ShardSearcher(doc_ids, terms, list_sizes, postings, impacts)


def _read_query_blocks(files: list[str]) -> Iterator[tuple[np.ndarray, Queries]]:
    for uri in files:
        with open_file(unquote(uri)) as file:
            for block in pq.ParquetFile(file).iter_batches(
                QUERIES_PER_BLOCK, use_threads=False
            ):
                terms, weights = (
                    field.to_numpy() for field in block["terms"].flatten().flatten()
                )
                offsets = lengths_to_offsets(block["terms"].value_lengths().to_numpy())
                thresholds = (
                    block[name].fill_null(0).to_numpy() for name in ("score", "doc_id")
                )
                queries = Queries(*factorize(terms), weights, offsets, *thresholds)
                yield block["query_id"].to_numpy(), queries


def _select_texts(df: DataFrame, id_column: str) -> DataFrame:
    valid_df = df.where(F.col(id_column).isNotNull())
    return valid_df.select(
        F.col(id_column).cast("long").alias("id"), valid_text().alias("text")
    )


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, each word's index into them, and word counts per text."""
    texts = TextArray.of(pc.utf8_lower(column))
    parts = [
        texts[rows].words(_SEPARATORS)
        for rows in chunk_slices(texts.offsets, _CHUNK_BYTES)
    ]
    hashes = np.concatenate([words.hashes for words in parts]).view(np.int64)
    return *factorize(hashes), np.concatenate([words.per_text for words in parts])


def _to_bytes(values: np.ndarray) -> bytes:
    """Serialize integers in ``.npy`` format, using the smallest unsigned dtype that fits."""
    values = values.astype(np.uint64)
    buffer = io.BytesIO()
    np.save(buffer, values.astype(np.min_scalar_type(values.max(initial=0))))
    return buffer.getvalue()
