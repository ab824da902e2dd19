"""Spark column helpers for documents, and contiguous byte arrays for batches of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    mix64,
)

# Lookup table by byte value: true for ASCII whitespace.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
MAX_DOC_ID = 2**63 - 1


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def valid_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_id() -> Column:
    """Cast ``doc_id`` to long, regardless of its source integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return the composite key (``doc_order``, ``text_hash``) that identifies and sorts documents.

    Null ids sort last, the text hash breaks ties between equal ids, and duplicate rows share a key.
    """
    return [
        F.coalesce(document_id(), F.lit(MAX_DOC_ID)).alias("doc_order"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    ]


def total_bytes(rows: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to ``max_bytes`` of text (or a single row), as Arrow only limits row counts."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in chunk_slices(lengths_to_offsets(lengths), max_bytes):
            yield batch[rows]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: a 64-bit hash per word and a word count per text."""

    hashes: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class TextArray:
    """Byte strings in a contiguous buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(np.frombuffer(data or b"", np.uint8), offsets)[: len(column)]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> Self:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract byte ranges of ``data`` into an Arrow binary array."""
        data = self.data.tobytes()
        bounds = zip(starts.tolist(), (starts + lengths).tolist())
        return pa.array([data[start:end] for start, end in bounds], pa.binary())

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def lower(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data - ord("A")) < 26
        return type(self)(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def words(self, separators: np.ndarray = WHITE_SPACE) -> Words:
        """Split the texts into maximal runs of non-separator bytes and hash each word."""
        in_word = ~separators.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        words_per_text = np.diff(np.searchsorted(starts, self.offsets))
        return Words(self._hashes(starts, lengths), words_per_text)

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sum the hashes of a range's 8-byte chunks, each salted by its distance from the end."""
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(np.zeros_like(starts), chunk_counts) << 3
        remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(
            np.uint64
        )
        values = sliding_uint64(self.data)[
            np.repeat(starts, chunk_counts) + chunk_offsets
        ]
        values <<= (8 - np.minimum(remaining_bytes, 8)) << 3
        prefix_sums = np.cumsum(mix64(mix64(values) + remaining_bytes * GOLDEN_GAMMA))
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))
