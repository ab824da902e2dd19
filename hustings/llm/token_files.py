"""Read and write token ids in grammar-compressed binary files that support random access.

A file is a sequence of *shards*, each containing complete documents and its own grammar. A shard
is ``MAGIC`` followed by six little-endian integer arrays: document ids, document lengths, alphabet,
rules, expansion lengths and sequence. Each array is stored as its length (8 bytes), its element
width in bytes (1 byte) and its values. Documents with a null id come last and have no stored id.

The ``manifest`` Parquet table in the same directory records each shard's byte range in its file
and its offset in the global token stream.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.arrays import lengths_to_offsets, to_list_array
from hustings.llm.grammar import Grammar, compress
from hustings.llm.groups import shuffle_partitions, with_prefix_sum
from hustings.llm.storage import (
    create_file,
    open_file,
    qualify_path,
    store,
    task_file_name,
)
from hustings.llm.texts import (
    split_batches_by_bytes,
    document_id,
    total_bytes,
    valid_text,
)
from hustings.llm.tokenizing import DocumentEncoder

MAGIC = b"REPAIR01"
SHARD_TEXT_BYTES = 2 << 20
FILE_TEXT_BYTES = 64 << 20
_ARRAY_HEADER_FORMAT = "<QB"
_SHARDS_SCHEMA = "file string, offset long, length long, n_docs long, n_tokens long"


@dataclass(frozen=True)
class Shard:
    """A group of documents and their grammar-compressed token ids."""

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialize the shard to its on-disk format."""
        parts, grammar = [MAGIC], self.grammar
        grammar_arrays = (
            grammar.alphabet,
            grammar.rules.ravel(),
            grammar.lengths,
            grammar.sequence,
        )
        for values in (self.doc_ids, self.doc_lengths, *grammar_arrays):
            values = values.astype("<u8")
            width = math.ceil(int(values.max(initial=0)).bit_length() / 8)
            parts.append(struct.pack(_ARRAY_HEADER_FORMAT, len(values), width))
            parts.append(values.view(np.uint8).reshape(-1, 8)[:, :width].tobytes())
        return b"".join(parts)

    @staticmethod
    def from_bytes(data: bytes) -> "Shard":
        """Deserialize a shard from its on-disk format."""
        if not data.startswith(MAGIC):
            raise ValueError("this is no shard of a token file")
        arrays, offset = [], len(MAGIC)
        while offset < len(data):
            size, width = struct.unpack_from(_ARRAY_HEADER_FORMAT, data, offset)
            offset += struct.calcsize(_ARRAY_HEADER_FORMAT)
            packed = np.frombuffer(data, np.uint8, size * width, offset).reshape(
                size, width
            )
            padded = np.zeros((size, 8), np.uint8)
            padded[:, :width] = packed
            arrays.append(padded.view("<i8").ravel())
            offset += size * width
        doc_ids, doc_lengths, alphabet, rules, lengths, sequence = arrays
        grammar = Grammar(alphabet, rules.reshape(-1, 2), lengths, sequence)
        return Shard(doc_ids, doc_lengths, grammar)


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Write tokenized texts to a new directory in ``doc_id`` order, each followed by ``end_id``.

    Null or empty text is encoded as just ``end_id``, and an oversized text gets its own shard. Null
    ids sort last, the text hash breaks ties between equal ids, and duplicate rows are preserved.
    Extra columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    directory, tokenizer_spec = qualify_path(spark, directory), Path(
        tokenizer_file
    ).read_text("utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_bytes(batches, shard_text_bytes)
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = task_file_name(".repair")
        encoder = DocumentEncoder(tokenizer_spec, end_id)
        with create_file(f"{directory}/{file_name}") as file:
            for chunk in chain([first_chunk], chunks):
                ids, offsets = encoder.encode(chunk["text"])
                doc_ids = chunk["doc_id"].drop_null().to_numpy()
                serialized = Shard(doc_ids, np.diff(offsets), compress(ids)).to_bytes()
                location = {
                    "file": file_name,
                    "offset": file.tell(),
                    "length": len(serialized),
                }
                file.write(serialized)
                stats = {"n_docs": len(chunk), "n_tokens": len(ids)}
                yield pa.RecordBatch.from_pylist([location | stats])

    input_df = docs.select(document_id(), valid_text().alias("text"))
    parallelism = spark.sparkContext.defaultParallelism
    n_files = parallelism * max(
        1, math.ceil(total_bytes(docs) / FILE_TEXT_BYTES / parallelism)
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_df = input_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = store(sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA))
    manifest = with_prefix_sum(shards, "start", "n_tokens", [], "file", ["offset"])
    manifest.write.parquet(f"{directory}/manifest")


def read_documents(
    spark: SparkSession, directory: str, with_ids: bool = True
) -> DataFrame:
    """Decode all documents: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, optional ``ids``."""
    directory = qualify_path(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, shard in _load_shards(batches, directory):
            ids = shard.grammar.decode(0, len(shard.grammar))
            offsets = lengths_to_offsets(shard.doc_lengths)
            null_doc_ids = pa.nulls(
                len(shard.doc_lengths) - len(shard.doc_ids), pa.int64()
            )
            columns = {
                "doc_id": pa.concat_arrays([pa.array(shard.doc_ids), null_doc_ids]),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": shard.doc_lengths,
                "ids_crc32": [
                    crc32(doc_tokens)
                    for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    return _repartition_shards(spark.read.parquet(f"{directory}/manifest")).mapInArrow(
        read_partition, schema
    )


def read_range(spark: SparkSession, directory: str, start: int, stop: int) -> DataFrame:
    """Read ``[start, stop)`` of the global token stream as one (``start``, ``ids``) row per shard."""
    directory = qualify_path(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, shard in _load_shards(batches, directory):
            local_start = max(start - entry["start"], 0)
            ids = shard.grammar.decode(
                local_start, min(stop - entry["start"], entry["n_tokens"])
            )
            yield pa.record_batch(
                {"start": [entry["start"] + local_start], "ids": [ids]}
            )

    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    shards = spark.read.parquet(f"{directory}/manifest").where(
        F.greatest("start", F.lit(start)) < overlap_end
    )
    return _repartition_shards(shards).mapInArrow(
        read_partition, "start long, ids array<int>"
    )


def _repartition_shards(shards: DataFrame) -> DataFrame:
    return shards.repartition(shuffle_partitions(shards), "file", "offset")


def _load_shards(
    batches: Iterator[pa.RecordBatch], directory: str
) -> Iterator[tuple[dict[str, Any], Shard]]:
    for batch in batches:
        for entry in batch.to_pylist():
            with open_file(f"{directory}/{entry['file']}") as file:
                yield entry, Shard.from_bytes(
                    file.read_at(entry["length"], entry["offset"])
                )
