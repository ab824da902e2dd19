"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWT).

A *window* is a substring of the minimum length that counts as a duplicate. Identical windows must
be in the same merge, and a merge must fit in one task, so the corpus is partitioned by content:

1. A window's *anchor* (minimizer) is its fixed-length substring with the smallest hash. Windows
   whose anchor occurs once in the corpus cannot be duplicates.
2. Every other anchor is assigned a *bucket* (the ``home`` column), which identifies one of the text
   ranges containing it. Adjacent windows usually share a bucket and are shuffled as one passage.
3. The BWT of a few buckets' passages is built in shards and merged. A range of sorted suffixes with
   a window-length common prefix holds identical windows, of which the earliest is kept.
4. A bucket too large for one merge is split. The windows kept in each split go through the same
   steps with longer anchors, until all identical windows have been compared.

Hashes only determine partitioning. Duplicates are identified by comparing bytes.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm import bwt
from hustings.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    chunk_slices,
    concat_ranges,
    runs,
    mix64,
)
from hustings.llm.census import SHARD_BYTES, run_key_aggregation
from hustings.llm.groups import hash_bucket, shuffle_partitions, with_group_aggregates
from hustings.llm.storage import store
from hustings.llm.texts import (
    TextArray,
    document_key,
    sliding_uint64,
    text_bytes,
    total_bytes,
)

MIN_BYTES = 100
MERGE_BYTES = 1 << 20
SHARDS_PER_MERGE = 4
# Long texts are split into passages of this many windows, a size that is also CPU cache friendly.
_PASSAGE_WINDOWS = 1 << 16
_POSITION_COLUMNS = ["doc_order", "text_hash", "start"]
_POSITION_SCHEMA = "doc_order long, text_hash long, start long"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    merge_bytes: int = MERGE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    may overlap, never span documents, and are matched on the original input. Each row yields one row:

    - ``doc``: the whole input row as a struct, to avoid column name collisions;
    - ``n_bytes``, and ``spans``: the maximal removed ranges as byte offsets ``(start, end)``;
    - ``kept_bytes``, and ``kept_text``, which also drops partially removed UTF-8 characters.

    A null text is treated as empty. Null ids sort last, and texts that share an id are ordered by
    hash. Duplicate rows count as one document and get the same result. Empty input gives no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    join_keys = ["doc_order", "text_hash"]
    duplicate_runs = _find_duplicate_runs(
        _split_into_passages(docs, min_bytes), min_bytes, merge_bytes, shard_bytes
    )
    runs_by_doc = duplicate_runs.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), *document_key())
    docs_with_spans = keyed_docs.join(runs_by_doc, join_keys, "left").select(
        "doc",
        text_bytes("doc.text").alias("data"),
        F.coalesce(_merge_overlapping_runs(F.col("runs")), F.array()).alias("spans"),
    )
    data, spans = F.col("data"), F.col("spans")
    return docs_with_spans.select(
        "doc",
        F.octet_length(data).cast("long").alias("n_bytes"),
        spans,
        _remove_spans(data, spans, whole_characters=False).alias("kept_bytes"),
        _remove_spans(data, spans, whole_characters=True)
        .cast("string")
        .alias("kept_text"),
    )


def _split_into_passages(docs: DataFrame, window_size: int) -> DataFrame:
    """Split texts so that every window is fully contained in exactly one passage."""
    texts = docs.select(*document_key(), text_bytes().alias("text"))
    last_start = F.greatest(F.octet_length("text") - window_size, F.lit(0)).cast("long")
    passages = F.transform(
        F.sequence(F.lit(0), last_start, F.lit(_PASSAGE_WINDOWS)),
        lambda start: F.struct(
            start.alias("start"),
            F.substring(
                "text", start.cast("int") + 1, _PASSAGE_WINDOWS + window_size - 1
            ).alias("text"),
        ),
    )
    return texts.select("doc_order", "text_hash", F.inline(passages))


def _find_duplicate_runs(
    passages: DataFrame, window_size: int, merge_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the byte range (``start``, ``end``) of each run of windows that occurred earlier."""
    # With whole windows as anchors, a bucket's distinct windows fill at most half a merge. Each
    # pass then at least halves the remaining data, so the loop terminates.
    bucket_windows = max(1, merge_bytes // (2 * window_size))
    results = []
    remaining_bytes = total_bytes(passages)
    for anchor_fraction in chain((0.4, 0.85), repeat(1)):
        aggregator = _AnchorAggregator(
            window_size, math.ceil(anchor_fraction * window_size), bucket_windows
        )
        candidates = store(
            run_key_aggregation(passages, aggregator, remaining_bytes, shard_bytes)
        )
        results.append(
            store(
                _merge_buckets(
                    candidates, window_size, max(merge_bytes, 2 * window_size)
                )
            )
        )
        passages = (
            results[-1]
            .where(F.col("text").isNotNull())
            .select(*_POSITION_COLUMNS, "text")
        )
        if not (remaining_bytes := total_bytes(passages)):
            break
    return reduce(DataFrame.union, results).where(F.col("text").isNull()).drop("text")


@dataclass(frozen=True)
class _AnchorAggregator:
    """Finds the passages whose anchors occur more than once and assigns them to buckets.

    The lowest bit of a bucket id flags a duplicate anchor. A reply of 0 means the anchor is unique.
    """

    window: int
    anchor: int
    home_windows: int
    question = np.dtype([("anchor", "<u8"), ("home", "<u8")])
    reply = np.dtype("<u8")
    schema = f"{_POSITION_SCHEMA}, text binary, home long"

    def ask(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = TextArray.of(shard["text"])
        starts, _, anchors = self._anchored_runs(texts)
        positions = _to_document_positions(shard, texts, starts)
        doc_hashes = mix64(
            (positions["doc_order"] ^ positions["text_hash"]).view(np.uint64)
        )
        buckets = (
            doc_hashes + (positions["start"] // self.home_windows).view(np.uint64)
        ) << 1
        anchors, buckets, _ = _min_bucket_per_anchor(anchors, buckets)
        return anchors, np.rec.fromarrays([anchors, buckets], dtype=self.question)

    def merge(
        self, hashes: np.ndarray, key_indices: np.ndarray, requests: np.ndarray
    ) -> np.ndarray:
        _, buckets, _ = _min_bucket_per_anchor(key_indices, requests["home"])
        return np.rec.fromarrays([hashes, buckets], dtype=self.question)

    def answer(self, requests: np.ndarray) -> np.ndarray:
        _, buckets, inverse = _min_bucket_per_anchor(
            requests["anchor"], requests["home"]
        )
        return (buckets * (buckets & 1))[inverse]

    def conclude(self, shard: pa.Table, replies: np.ndarray) -> pa.Table:
        texts = TextArray.of(shard["text"])
        starts, counts, anchors = self._anchored_runs(texts)
        buckets = replies[np.unique(anchors, return_inverse=True)[1]]
        first_runs, lengths = runs(buckets, texts.text_at(starts))
        is_candidate = buckets[first_runs] != 0
        first_runs, last_runs = (
            first_runs[is_candidate],
            (first_runs + lengths - 1)[is_candidate],
        )
        sizes = (
            starts[last_runs] + counts[last_runs] + self.window - 1 - starts[first_runs]
        )
        columns = {
            "text": texts.excerpts(starts[first_runs], sizes),
            "home": buckets[first_runs].view(np.int64),
        }
        return pa.table(
            _to_document_positions(shard, texts, starts[first_runs]) | columns
        )

    def _anchored_runs(self, texts: TextArray) -> list[np.ndarray]:
        """Return the start, length and anchor hash of each run of windows that share an anchor."""
        results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for rows in chunk_slices(texts.offsets, _PASSAGE_WINDOWS):
            chunk = texts[rows]
            if len(chunk.data) < self.window:
                continue
            hashes = _substring_hashes(chunk.data, self.anchor)
            anchor_offsets = _leftmost_minima(hashes, self.window - self.anchor + 1)
            is_valid = _window_start_mask(chunk, self.window)[: len(anchor_offsets)]
            starts, counts = runs(anchor_offsets, is_valid)
            starts, counts = starts[is_valid[starts]], counts[is_valid[starts]]
            # Rehash the minima, which would otherwise be skewed towards the lowest hash ranges.
            anchors = mix64(hashes[anchor_offsets[starts]])
            results.append((starts + texts.offsets[rows.start], counts, anchors))
        return [np.concatenate(column) for column in zip(*results)]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of the given length using prefix doubling."""
    covered = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - covered + 1] & np.uint64(
        256**covered - 1
    )
    while covered < length:
        step = min(covered, length - covered)
        left = hashes[:-step] * GOLDEN_GAMMA
        hashes = (left ^ (left >> 29)) + hashes[step:]
        covered += step
    return hashes * GOLDEN_GAMMA


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, by upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _window_start_mask(texts: TextArray, window_size: int) -> np.ndarray:
    """Return a mask of the positions where a window can start without crossing a text boundary."""
    mask = np.ones(len(texts.data), bool)
    tail_lengths = np.minimum(texts.lengths, window_size - 1)
    mask[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def _min_bucket_per_anchor(
    anchors: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct anchors, their minimum buckets with a duplicate flag, and inverse indices."""
    distinct, inverse, counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    min_buckets = np.full(len(distinct), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_buckets, inverse, np.ascontiguousarray(buckets))
    return distinct, min_buckets | (counts > 1), inverse


def _to_document_positions(
    passages: pa.Table, texts: TextArray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Map offsets in the concatenated passage text to document keys and document offsets."""
    rows = texts.text_at(offsets)
    positions = {name: passages[name].to_numpy()[rows] for name in _POSITION_COLUMNS}
    return positions | {"start": positions["start"] + offsets - texts.offsets[rows]}


def _merge_buckets(
    candidates: DataFrame, window_size: int, merge_bytes: int
) -> DataFrame:
    """Return duplicate window runs (null text) and unresolved runs of split buckets (with text)."""
    n_partitions = shuffle_partitions(candidates)
    n_merges = max(n_partitions, math.ceil(8 * total_bytes(candidates) / merge_bytes))
    n_splits = F.ceil(F.col("home_bytes") / merge_bytes)
    merge_id = hash_bucket(n_merges, "home", hash_bucket(n_splits, *_POSITION_COLUMNS))

    def merge_passages(passages: pa.Table) -> pa.Table:
        return _find_duplicates(passages, window_size)

    return (
        with_group_aggregates(
            candidates,
            "home",
            _POSITION_COLUMNS,
            home_bytes=(F.sum, F.octet_length("text")),
        )
        .select(
            *_POSITION_COLUMNS,
            "text",
            (n_splits > 1).alias("split"),
            merge_id.alias("merge"),
        )
        .repartitionById(n_partitions, "merge")
        .groupBy("merge")
        .applyInArrow(merge_passages, f"{_POSITION_SCHEMA}, end long, text binary")
    )


def _find_duplicates(passages: pa.Table, window_size: int) -> pa.Table:
    """Find duplicate windows among the passages of one merge group."""
    passages = passages.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    passages = passages.filter(
        changes(*(passages[name].to_numpy() for name in _POSITION_COLUMNS))
    )
    texts = TextArray.of(passages["text"])
    # Only the first copy of a passage goes into the BWT; all windows of later copies are duplicates.
    text_codes = (
        passages["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_first = changes(np.maximum.accumulate(text_codes))
    keep_mask = np.zeros(len(texts.data), bool)
    keep_mask[np.repeat(is_first, texts.lengths)] = _first_occurrence_mask(
        TextArray.of(passages["text"].filter(is_first)), window_size
    )

    def mask_to_runs(mask: np.ndarray, with_text: bool) -> pa.Table:
        starts, counts = runs(
            mask, np.repeat(np.arange(len(texts)) % 2 == 0, texts.lengths)
        )
        starts, sizes = starts[mask[starts]], counts[mask[starts]] + window_size - 1
        positions = _to_document_positions(passages, texts, starts)
        text = (
            texts.excerpts(starts, sizes)
            if with_text
            else pa.nulls(len(starts), pa.binary())
        )
        return pa.table(positions | {"end": positions["start"] + sizes, "text": text})

    is_duplicate = _window_start_mask(texts, window_size) & ~keep_mask
    is_unresolved = keep_mask & np.repeat(passages["split"].to_numpy(), texts.lengths)
    return pa.concat_tables(
        [mask_to_runs(is_duplicate, False), mask_to_runs(is_unresolved, True)]
    )


def _first_occurrence_mask(texts: TextArray, window_size: int) -> np.ndarray:
    """Return a mask of the positions where the first occurrence of a window starts."""
    width = bwt.symbol_width(window_size)
    size = len(texts.data)
    shards = [
        bwt.build_bwt(texts[rows].data, window_size, width)
        for rows in chunk_slices(texts.offsets, math.ceil(size / SHARDS_PER_MERGE))
    ]
    suffixes, lcp = bwt.merge(shards, window_size, width)
    candidates = np.where(
        _window_start_mask(texts, window_size)[suffixes], suffixes, size
    )
    is_first = np.zeros(size + 1, bool)
    is_first[np.minimum.reduceat(candidates, np.flatnonzero(lcp < window_size))] = True
    return is_first[:size]


def _merge_overlapping_runs(sorted_runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Window runs sorted by start are also sorted by end."""
    starts = F.filter(
        sorted_runs,
        lambda run, i: F.coalesce(
            run["start"] > F.get(sorted_runs, i - 1)["end"], F.lit(True)
        ),
    )
    ends = F.filter(
        sorted_runs,
        lambda run, i: F.coalesce(
            run["end"] < F.get(sorted_runs, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove byte spans with a UDF, as built-in functions would copy the whole text per span."""

    def remove_from_text(text: bytes, text_spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        segments = (text[start:end] for start, end in batched(bounds, 2))
        if whole_characters:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), span_lists.to_pylist()),
            pa.binary(),
        )

    has_spans = F.size(spans) > 0
    udf_input = F.when(has_spans, data).otherwise(F.lit(b""))
    return F.when(has_spans, remove_spans_udf(udf_input, spans)).otherwise(data)
