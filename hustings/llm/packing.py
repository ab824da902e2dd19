"""Pack documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece of more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens is in size class
``k``, whose sequences hold exactly ``k`` pieces. A piece's index within its class therefore
determines its sequence, and workers only need to share counts. The last class takes all small
pieces and fills its sequences by token count.

Packing whole documents wastes up to half of a sequence. A document that would leave too much of its
slot empty is therefore split, so that one piece fills the next smaller slot exactly.
"""

from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.arrays import lengths_to_offsets, to_list_array
from hustings.llm.groups import hash_bucket, shuffle_partitions, with_prefix_sum
from hustings.llm.storage import store
from hustings.llm.texts import split_batches_by_bytes, document_id, valid_text
from hustings.llm.tokenizing import BATCH_BYTES, DocumentEncoder

CAPACITY = 2048
_PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    n_classes: int = 12,
    slack: float = 0.03,
) -> DataFrame:
    """Tokenise documents, split them into pieces, and assign each piece a position in a sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the token ``ids`` and their checksum ``ids_crc32``, ``sequence_id``
    (consecutive from 0) and the ``offset`` in that sequence. ``slack`` is the fraction of its slot
    that a piece may leave empty; at 1, only documents longer than a sequence are split.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    rows with a null or shared id. Other columns are ignored. Empty input gives an empty result.
    """
    if capacity < 1 or n_classes < 2:
        raise ValueError(
            "packing needs a capacity of at least 1 and at least 2 classes"
        )
    n_classes = min(n_classes, capacity)
    tokenized = _tokenize_into_pieces(
        docs,
        Path(tokenizer_file).read_text("utf-8"),
        end_id,
        capacity,
        n_classes,
        slack,
    )
    pieces = store(tokenized.withColumn("row", F.monotonically_increasing_id()))
    # Compute positions from the lengths alone, so that the token ids are shuffled only once.
    positions = _assign_sequence_positions(pieces.drop("ids"), capacity, n_classes)
    return pieces.join(positions, "row").select(
        *_PIECE_COLUMNS, "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id``, ``n_tokens``, piece ``offsets``, ``ids``.

    Sequences are padded to ``capacity``, unless their length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.col("n_tokens")
    padding = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            n_tokens,
            F.col("parts.offset").alias("offsets"),
            F.concat(
                F.flatten("parts.ids"), F.array_repeat(F.lit(pad_id), padding)
            ).alias("ids"),
        )
    )


def compute_piece_lengths(
    doc_lengths: np.ndarray, capacity: int, n_classes: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, in document and token order."""
    full_piece_docs = np.repeat(np.arange(len(doc_lengths)), doc_lengths // capacity)
    doc_indices = [full_piece_docs]
    piece_lengths = [np.full(len(full_piece_docs), capacity)]
    remaining = doc_lengths % capacity
    while len(pending_docs := np.flatnonzero(remaining)):
        pending_lengths = remaining[pending_docs]
        k = capacity // pending_lengths
        fits = (k >= n_classes) | (pending_lengths >= (1 - slack) * (capacity // k))
        doc_indices.append(pending_docs)
        piece_lengths.append(np.where(fits, pending_lengths, capacity // (k + 1)))
        remaining[pending_docs] -= piece_lengths[-1]
    doc_indices = np.concatenate(doc_indices)
    piece_lengths = np.concatenate(piece_lengths)
    order = np.argsort(doc_indices, kind="stable")
    return doc_indices[order], piece_lengths[order]


def _tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int,
    n_classes: int,
    slack: float,
) -> DataFrame:
    """Tokenise and split documents. ``serial`` numbers a batch's duplicate pieces to avoid skew."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            encoder = encoder or DocumentEncoder(tokenizer_json, end_id)
            ids, doc_offsets = encoder.encode(batch["text"])
            rows, lengths = compute_piece_lengths(
                np.diff(doc_offsets), capacity, n_classes, slack
            )
            piece_offsets = lengths_to_offsets(lengths)
            checksums = [
                crc32(piece)
                for piece in np.split(ids.astype("<u4"), piece_offsets[1:-1])
            ]
            pieces = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": piece_offsets[:-1] - doc_offsets[rows],
                    "length": lengths,
                    "ids_crc32": checksums,
                    "doc_tokens": np.diff(doc_offsets)[rows],
                }
            )
            duplicate_index = (
                pieces.to_pandas().groupby(_PIECE_COLUMNS, dropna=False).cumcount()
            )
            pieces = pieces.append_column("serial", pa.array(duplicate_index))
            yield pieces.append_column("ids", to_list_array(ids, piece_offsets))

    schema = (
        ", ".join(f"{name} long" for name in [*_PIECE_COLUMNS, "serial"])
        + ", ids array<int>"
    )
    return docs.select(document_id(), valid_text().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


def _assign_sequence_positions(
    pieces: DataFrame, capacity: int, n_classes: int
) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of each piece, keyed by ``row``."""
    size_class = F.least(F.expr(f"{capacity} div length"), F.lit(n_classes))
    classified = pieces.withColumns(
        {
            "size_class": size_class,
            "claim": F.when(size_class < n_classes, 1).otherwise(F.col("length")),
            "lane": hash_bucket(shuffle_partitions(pieces), *_PIECE_COLUMNS, "serial"),
        }
    )
    # A small piece goes to the sequence in which it starts, so reserve space for the longest one.
    capacities = {k: k for k in range(1, n_classes)} | {
        n_classes: capacity - capacity // n_classes + 1
    }
    sort_keys = [*_PIECE_COLUMNS, "serial"]
    cumulative = with_prefix_sum(
        classified, "before", "claim", ["size_class"], "lane", sort_keys
    )
    last_starts = classified.groupBy("size_class").agg(
        F.sum("claim") - F.max_by("claim", F.struct("lane", *sort_keys))
    )
    sequence_counts = {
        k: start // capacities[k] + 1 for k, start in last_starts.collect()
    }
    first_ids = lengths_to_offsets(
        np.array([sequence_counts.get(k, 0) for k in capacities])
    )[:-1].tolist()
    class_capacity, class_first_id = (
        F.element_at(F.lit(by_class), F.col("size_class").cast("int"))
        for by_class in (list(capacities.values()), first_ids)
    )
    assigned = cumulative.withColumn("room", class_capacity)
    assigned = assigned.withColumn(
        "sequence_id", class_first_id + F.expr("before div room")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("before")
    )
    return assigned.select(
        "row", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
