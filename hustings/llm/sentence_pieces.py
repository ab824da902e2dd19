"""Encode and decode text with a unigram or BPE SentencePiece model.

Segmentation is implemented in :mod:`hustings.llm.viterbi`. The ``sentencepiece`` package loads the
model file, normalizes text, and encodes the occasional word that is many hundreds of characters
long. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hustings.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    to_list_array,
)
from hustings.llm.texts import TextArray, split_batches_by_bytes, document_id
from hustings.llm.tokenizing import (
    BATCH_BYTES,
    WordCache,
    encode_by_mask,
    flatten_id_lists,
)
from hustings.llm.viterbi import NO_PIECE, PieceTable

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Longer words gain little from batching: each extra character costs several array operations.
MAX_BATCHED_WORD_LENGTH = 500
_WORD_BATCH_SIZE = 1 << 14
# Field numbers and enum values in the model's protobuf.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BYTE_PAIR = 2, 3, 1, 2


@dataclass(frozen=True)
class PieceModel:
    """An array-backed model: its piece table, each id's surface form, and byte-fallback ids."""

    processor: SentencePieceProcessor
    table: PieceTable
    surfaces: TextArray
    byte_ids: np.ndarray | None

    @staticmethod
    def load(model_file: str) -> "PieceModel":
        """Load a unigram or BPE model whose pieces do not cross word boundaries."""
        model = SentencePieceProcessor(model_file=model_file)
        trainer_spec = (
            _read_protobuf_field(model.serialized_model_proto(), _TRAINER_SPEC) or b""
        )
        model_type = _read_protobuf_field(trainer_spec, _MODEL_TYPE) or _UNIGRAM
        pieces, surfaces, byte_ids = {}, [], {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                if not model.is_unused(piece_id):
                    pieces[piece.replace(SPACE, " ")] = (
                        piece_id,
                        model.get_score(piece_id),
                    )
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or any(
            " " in piece.lstrip(" ") for piece in pieces
        ):
            raise ValueError(
                f"{model_file} is no unigram or byte-pair model of single words"
            )
        return PieceModel(
            model,
            PieceTable.of(pieces, by_merges=model_type == _BYTE_PAIR),
            TextArray.of(pa.array(surfaces)),
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None,
        )

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as lists of token ids, caching results per word."""
        cache = WordCache(self._encode_words)

        def encode(column: pa.Array) -> pa.Array:
            normalized = map(self.processor.normalize, column.fill_null("").to_pylist())
            texts = TextArray.of(
                pa.array([text.replace(SPACE, " ") for text in normalized])
            )
            is_space = texts.data == ord(" ")
            ids, offsets = cache.encode(texts, is_space & ~np.roll(is_space, 1))
            return _propagate_nulls(column, to_list_array(ids, offsets))

        return encode

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode lists of token ids to text."""
        ids, offsets = from_list_array(column)
        in_vocab = (ids >= 0) & (ids < len(self.surfaces))
        ids = np.where(in_vocab, ids, self.processor.unk_id()).astype(np.int64)
        lengths = self.surfaces.lengths.take(ids)
        data = self.surfaces.data.take(
            concat_ranges(self.surfaces.offsets.take(ids), lengths)
        )
        dummy_prefix = self._prefix.encode()
        raw_texts = (
            TextArray(data, lengths_to_offsets(lengths)[offsets]).to_arrow().to_pylist()
        )
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return _propagate_nulls(column, pa.array(texts, pa.string()))

    @property
    def _prefix(self) -> str:
        """The dummy prefix: a space if the model prepends one to each text, otherwise empty."""
        return " " * self.processor.normalize("a").startswith(SPACE)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_long = pc.utf8_length(words).to_numpy() > MAX_BATCHED_WORD_LENGTH
        return encode_by_mask(words, is_long, self._encode_long, self._encode_batched)

    def _encode_long(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        unprefixed = (word.removeprefix(self._prefix) for word in words)
        return flatten_id_lists(list(map(self.processor.encode, unprefixed)))

    def _encode_batched(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = zip(
            flatten_id_lists([]),
            *map(self._encode_some, batched(words, _WORD_BATCH_SIZE)),
        )
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_some(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        text = "".join(words)
        lengths = np.array([len(word) for word in words])
        positions, pieces = self.table.segment(text, lengths)
        is_unknown = pieces == NO_PIECE
        id_counts = np.ones(len(pieces), np.int64)
        if self.byte_ids is None:
            # Collapse consecutive unknown characters within a word into a single id.
            id_counts[
                is_unknown
                & np.roll(is_unknown, 1)
                & ~np.isin(positions, lengths_to_offsets(lengths))
            ] = 0
            fallback_ids = self.processor.unk_id()
        else:
            utf8_chars = [text[pos].encode() for pos in positions[is_unknown]]
            id_counts[is_unknown] = [len(char_bytes) for char_bytes in utf8_chars]
            fallback_ids = self.byte_ids[np.frombuffer(b"".join(utf8_chars), np.uint8)]
        ids = np.repeat(self.table.ids[pieces], id_counts)
        ids[np.repeat(is_unknown, id_counts)] = fallback_ids
        return ids, np.diff(
            lengths_to_offsets(id_counts)[
                np.searchsorted(positions, lengths_to_offsets(lengths))
            ]
        )


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each full text, matching ``sentencepiece`` output.

    If ``verify`` is set, a ``round_trip`` column reports whether the ids decode to the input text.
    It is false if normalization changes the text or the text contains the model's space symbol.

    Null text produces null ids, and empty text an empty list. Each input row produces one output
    row, regardless of its id or of duplicates. Extra columns are ignored.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model.encoder()
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            columns = {"doc_id": batch["doc_id"], "ids": encoder(batch["text"])}
            if verify:
                pairs = zip(
                    model.decode(columns["ids"]).to_pylist(), batch["text"].to_pylist()
                )
                columns["round_trip"] = [decoded == text for decoded, text in pairs]
            yield pa.record_batch(columns)

    input_df = docs.select(
        document_id(), F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    return input_df.mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>" + ", round_trip boolean" * verify,
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` to (``doc_id``, ``text``). Null lists stay null; invalid ids decode as UNK."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(
                from_list_array(batch["ids"])[1], BATCH_BYTES // 2
            ):
                chunk = batch[rows]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
                )

    return encoded_df.select(document_id(), "ids").mapInArrow(
        decode_partition, "doc_id long, text string"
    )


def _propagate_nulls(source: pa.Array, result: pa.Array) -> pa.Array:
    is_null = source.is_null().to_numpy(zero_copy_only=False)
    return (
        result.take(pa.array(np.arange(len(source)), mask=is_null))
        if is_null.any()
        else result
    )


def _read_protobuf_field(message: bytes, target_field: int) -> bytes | int | None:
    """Return the first value with the given protobuf field number, or None if it is absent."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, offset = message[offset : offset + size], offset + size
        if field_number == target_field:
            return value
    return None
