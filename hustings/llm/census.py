"""Compute corpus-wide aggregates for each text's words, shingles or substrings.

Exploding texts into one row per key, grouping and joining back would shuffle many times the corpus
size and send all rows of a hot key to one task. Instead, texts are partitioned into shards. Each
shard sends one request per distinct key, packed into one message row per hash range, and receives
the responses in request order.

With millions of shards, each message would hold a single key, and a hot key would send millions of
messages to one task. Requests are therefore routed through enough hops that no task's fan-in or
fan-out exceeds ``FAN_OUT``. Intermediate tasks merge requests for the same key and distribute the
responses back to the senders. One hop handles 32 GB of text, and two handle 128 TB.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hustings.llm.arrays import lengths_to_offsets, runs
from hustings.llm.groups import hash_bucket, shuffle_partitions
from hustings.llm.texts import TextArray

# A task needs about twenty times this much memory. Larger shards send fewer requests overall.
SHARD_BYTES = 8 << 20
FAN_OUT = 4096
_COMPRESSION_LEVEL = 3
_RESPONSE_SCHEMA = "sender int, receiver int, records binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, hashes binary"


class KeyAggregator(Protocol):
    """Defines how a job builds per-key requests, aggregates them and applies the responses."""

    question: np.dtype
    reply: np.dtype
    schema: str

    def ask(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's distinct 64-bit hashes in ascending order and a request for each."""

    def merge(
        self, hashes: np.ndarray, hash_indices: np.ndarray, requests: np.ndarray
    ) -> np.ndarray:
        """Merge requests into one per distinct hash, given each request's index into ``hashes``."""

    def answer(self, requests: np.ndarray) -> np.ndarray:
        """Return one response per request, given all shards' requests for one hash range."""

    def conclude(self, shard: pa.Table, responses: np.ndarray) -> pa.Table:
        """Build the shard's result from the responses, which are in the order of its hashes."""


@dataclass(frozen=True)
class Route:
    """Multi-hop routing plan for requests.

    After hop ``h``, a task holds requests from ``fan ** h`` shards for one of ``fan ** h`` hash
    ranges.
    """

    hops: int
    fan: int

    @staticmethod
    def among(n_shards: int, max_fan_out: int) -> "Route":
        """Return the route that co-locates equal hashes, minimising hops and then fan-out."""
        hops = 1
        while max_fan_out**hops < n_shards:
            hops += 1
        return Route(
            hops,
            next(
                fan_out
                for fan_out in range(max_fan_out + 1)
                if fan_out**hops >= n_shards
            ),
        )

    def receivers(self, hop: int, sender: int, hashes: np.ndarray) -> np.ndarray:
        """Return the receiving task for each hash. Sorted hashes yield sorted receivers."""
        n_ranges = self.fan**hop
        hash_ranges = ((hashes >> 32) * np.uint64(n_ranges)) >> 32
        return (sender - sender % n_ranges + hash_ranges).astype(np.int32)

    def send(
        self, hop: int, sender: int, hashes: np.ndarray, requests: np.ndarray
    ) -> pa.Table:
        """Pack requests into one message per receiver. The final hop does not need the hashes."""
        receivers = self.receivers(hop, sender, hashes)
        starts, _ = runs(receivers)
        offsets = np.append(starts, len(hashes))
        null_hashes = pa.nulls(len(starts), pa.binary())
        return pa.table(
            {
                "sender": np.full(len(starts), sender, np.int32),
                "receiver": receivers[starts],
                "records": _pack(requests, offsets),
                "hashes": _pack(hashes, offsets) if hop < self.hops else null_hashes,
            }
        )


def run_key_aggregation(
    df: DataFrame,
    aggregator: KeyAggregator,
    total_bytes: int,
    shard_bytes: int = SHARD_BYTES,
    many_keys: bool = False,
) -> DataFrame:
    """Run ``aggregator`` over a DataFrame with ``total_bytes`` of text, shuffling the text once.

    Duplicate rows would all hash to the same shard, so each batch is deduplicated first. Shards
    have an extra ``copies`` column with the number of input rows that each row represents.

    Set ``many_keys`` when requests and responses are larger than the text. They are then
    compressed, and shards are made as large as possible without leaving cores idle, since larger
    shards send fewer duplicate requests. In this mode, a request must consist of 64-bit fields and
    compresses best when the first field is its hash.
    """
    n_partitions = shuffle_partitions(df)
    min_shards = (
        df.sparkSession.sparkContext.defaultParallelism if many_keys else n_partitions
    )
    n_shards = min_shards * max(1, math.ceil(total_bytes / shard_bytes / min_shards))
    route = Route.among(n_shards, FAN_OUT)
    codec = "zstd" if many_keys else None

    def repartition_and_group(input_df: DataFrame, id_col: str) -> GroupedData:
        return input_df.repartitionById(min(n_partitions, n_shards), id_col).groupBy(
            id_col
        )

    def encode_requests(messages: pa.Table) -> pa.Table:
        if codec is None:
            return messages
        return _compress_messages(
            _map_records(messages, partial(_encode_byte_planes, aggregator.question)),
            codec,
        )

    def decode_requests(messages: pa.Table) -> pa.Table:
        if codec is None:
            return messages
        return _map_records(
            _decompress_messages(messages, codec),
            partial(_decode_byte_planes, aggregator.question),
        )

    def send_requests(shard: pa.Table) -> pa.Table:
        return encode_requests(
            route.send(1, shard["shard"][0].as_py(), *aggregator.ask(shard))
        )

    def handle_requests(messages: pa.Table) -> pa.Table:
        messages = decode_requests(messages)
        responses = aggregator.answer(_unpack(messages["records"], aggregator.question))
        return _compress_messages(
            _pack_responses(messages, aggregator, responses), codec
        )

    def relay_responses(request_table: pa.Table, response_table: pa.Table) -> pa.Table:
        responses = _unpack_responses(
            _decompress_messages(response_table, codec), aggregator
        )[_distinct_hashes(request_table)[1]]
        return _compress_messages(
            _pack_responses(decode_requests(request_table), aggregator, responses),
            codec,
        )

    def apply_responses(shard: pa.Table, response_table: pa.Table) -> pa.Table:
        return aggregator.conclude(
            shard,
            _unpack_responses(_decompress_messages(response_table, codec), aggregator),
        )

    hashed_df = df.withColumn("row_hash", F.xxhash64(*df.columns))
    schema = StructType([*hashed_df.schema, StructField("copies", LongType())])

    def group_by_shard() -> GroupedData:
        deduplicated_df = hashed_df.mapInArrow(_collapse_duplicate_rows, schema)
        return repartition_and_group(
            deduplicated_df.withColumn("shard", hash_bucket(n_shards, "row_hash")),
            "shard",
        )

    def route_requests(hop: int) -> GroupedData:
        def forward_requests(messages: pa.Table) -> pa.Table:
            hashes, hash_indices = _distinct_hashes(messages)
            requests = _unpack(
                decode_requests(messages)["records"], aggregator.question
            )
            merged = aggregator.merge(hashes, hash_indices, requests)
            sender = messages["receiver"][0].as_py()
            return encode_requests(route.send(hop, sender, hashes, merged))

        senders, send = (
            (group_by_shard(), send_requests)
            if hop == 1
            else (route_requests(hop - 1), forward_requests)
        )
        return repartition_and_group(
            senders.applyInArrow(send, _REQUEST_SCHEMA), "receiver"
        )

    responses = repartition_and_group(
        route_requests(route.hops).applyInArrow(handle_requests, _RESPONSE_SCHEMA),
        "sender",
    )
    for hop in reversed(range(1, route.hops)):
        relayed_df = (
            route_requests(hop)
            .cogroup(responses)
            .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
        )
        responses = repartition_and_group(relayed_df, "sender")
    return (
        group_by_shard()
        .cogroup(responses)
        .applyInArrow(apply_responses, aggregator.schema)
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop the ``copies`` column."""
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return df.withColumn("copies", copy_number).drop("copies")


def _collapse_duplicate_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices, counts = np.unique(
            batch["row_hash"], return_index=True, return_counts=True
        )
        yield batch.take(first_indices).append_column("copies", pa.array(counts))


def _distinct_hashes(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        _unpack(messages["hashes"], np.dtype(np.uint64)), return_inverse=True
    )


def _pack_responses(
    request_table: pa.Table, aggregator: KeyAggregator, responses: np.ndarray
) -> pa.Table:
    """Pack responses into one message per request message, keeping its sender and receiver."""
    record_counts = (
        pc.binary_length(request_table["records"]).to_numpy()
        // aggregator.question.itemsize
    )
    records = _pack(
        responses.astype(aggregator.reply), lengths_to_offsets(record_counts)
    )
    return request_table.select(["sender", "receiver"]).append_column(
        "records", records
    )


def _unpack_responses(
    response_table: pa.Table, aggregator: KeyAggregator
) -> np.ndarray:
    """Unpack the responses for one sender in hash order."""
    return _unpack(response_table.sort_by("receiver")["records"], aggregator.reply)


def _compress_messages(messages: pa.Table, codec: str | None) -> pa.Table:
    """Compress each message's records, prepending the uncompressed size as a 4-byte header."""
    if codec is None:
        return messages
    compress = partial(pa.Codec(codec, _COMPRESSION_LEVEL).compress, asbytes=True)
    return _map_records(messages, lambda raw: len(raw).to_bytes(4) + compress(raw))


def _decompress_messages(messages: pa.Table, codec: str | None) -> pa.Table:
    if codec is None:
        return messages
    decompress = partial(pa.Codec(codec).decompress, asbytes=True)
    return _map_records(
        messages, lambda payload: decompress(payload[4:], int.from_bytes(payload[:4]))
    )


def _encode_byte_planes(record: np.dtype, raw: bytes) -> bytes:
    """Encode records as a 4-byte record count, a bitmask of non-zero bytes, and those bytes.

    The first field is delta-encoded, and bytes are grouped into planes by significance.
    """
    fields = np.frombuffer(raw, "<u8").reshape(-1, record.itemsize // 8).copy()
    fields[1:, 0] = np.diff(fields[:, 0])
    mask = np.packbits(fields.view(np.uint8) != 0).reshape(fields.shape)
    planes = fields.view(np.uint8).T.ravel()
    return (
        len(fields).to_bytes(4)
        + mask.T.tobytes()
        + planes.compress(planes != 0).tobytes()
    )


def _decode_byte_planes(record: np.dtype, coded: bytes) -> bytes:
    n_records = int.from_bytes(coded[:4])
    n_fields = record.itemsize // 8
    mask, values = np.split(np.frombuffer(coded, np.uint8)[4:], [n_records * n_fields])
    planes = np.unpackbits(mask.reshape(n_fields, n_records), axis=0).ravel()
    planes[np.flatnonzero(planes.view(bool))] = values
    fields = planes.reshape(record.itemsize, n_records).T.copy().view("<u8")
    fields[:, 0] = np.cumsum(fields[:, 0])
    return fields.tobytes()


def _map_records(messages: pa.Table, transform: Callable[[bytes], bytes]) -> pa.Table:
    records = pa.array(map(transform, messages["records"].to_pylist()), pa.binary())
    return messages.set_column(
        messages.column_names.index("records"), "records", records
    )


def _unpack(column: pa.ChunkedArray, record: np.dtype) -> np.ndarray:
    return TextArray.of(column).data.view(record)


def _pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return TextArray(
        np.frombuffer(records.tobytes(), np.uint8), offsets * records.itemsize
    ).to_arrow()
