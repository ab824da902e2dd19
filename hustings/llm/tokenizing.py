"""Batch tokenization with a word-level cache, so each distinct word is encoded once per task."""

import os
from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hustings.llm.arrays import lengths_to_offsets, concat_ranges
from hustings.llm.texts import WHITE_SPACE, TextArray

BATCH_BYTES = 2 << 20
CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 200
# The ideographic space (U+3000) is the highest whitespace code point.
_MAX_SPACE_CODE_POINT = 0x3000
_PROBE_TEXT = "It's 42, isn't it.\n\n  Très  bien,\tmerci... a.b  c,d 語 語 "

# Maps words to their concatenated token ids and the token count of each word.
EncodeWords = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_by_mask(
    words: pa.Array,
    mask: np.ndarray,
    encode_selected: EncodeWords,
    encode_rest: EncodeWords,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words selected by ``mask`` and the rest separately, preserving input order."""
    words = words.to_numpy(zero_copy_only=False)
    ids, counts = map(
        np.concatenate, zip(encode_rest(words[~mask]), encode_selected(words[mask]))
    )
    positions = np.argsort(np.argsort(mask, kind="stable"))
    return (
        ids.take(
            concat_ranges(lengths_to_offsets(counts)[positions], counts[positions])
        ),
        counts[positions],
    )


def flatten_id_lists(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into one array and return it with the length of each list."""
    return np.fromiter(chain.from_iterable(lists), np.int32), np.fromiter(
        map(len, lists), np.int64
    )


class WordCache:
    """Encodes texts word by word, using a cache that is cleared once it exceeds ``CACHE_BYTES``."""

    def __init__(self, encode_words: EncodeWords) -> None:
        self._encode_words = encode_words
        self._forget()

    def encode(
        self, texts: TextArray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and text offsets, splitting before each byte set in ``word_starts``."""
        if self._known.nbytes + self._ids.nbytes + self._offsets.nbytes > CACHE_BYTES:
            self._forget()
        is_boundary = np.append(word_starts, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = TextArray(texts.data, boundaries).to_arrow().dictionary_encode()
        entries = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._offsets[entries]
        counts = (self._offsets[entries + 1] - starts).take(word_indices)
        ids = self._ids.take(concat_ranges(starts.take(word_indices), counts))
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)],
        )

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        # Look up the cached words in the batch, since the batch makes the smaller hash table.
        entries = np.full(len(unique_words) + 1, -1)
        entries[pc.index_in(self._known, unique_words).fill_null(-1)] = np.arange(
            len(self._known)
        )
        if len(misses := np.flatnonzero(entries[:-1] < 0)):
            entries[misses] = len(self._known) + np.arange(len(misses))
            ids, counts = self._encode_words(
                unique_words.take(misses).cast(pa.string())
            )
            self._known = pa.concat_arrays([self._known, unique_words.take(misses)])
            self._ids = np.concatenate((self._ids, ids), dtype=np.int32)
            self._offsets = np.concatenate(
                (self._offsets, self._offsets[-1] + np.cumsum(counts))
            )
        return entries

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, np.int32), np.zeros(1, np.int64)


class DocumentEncoder:
    """Encodes documents using a ``tokenizers`` definition and appends ``end_id`` to each.

    The ids match those from encoding each text whole, with no special tokens added. If a probe
    shows that the tokenizer does not encode words independently, texts are passed to it unsplit.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = WordCache(self._encode_words)
        spaces = (
            chr(code).encode()
            for code in range(128, _MAX_SPACE_CODE_POINT + 1)
            if chr(code).isspace()
        )
        self._space_endings = [int.from_bytes(space[-2:]) for space in spaces]
        probe = TextArray.of(pa.array([_PROBE_TEXT]))
        word_level_ids = self._cache.encode(probe, self._word_starts(probe.data))[0]
        self._by_words = np.array_equal(
            word_level_ids, self._encode_each([_PROBE_TEXT])[0]
        )
        if not self._by_words:
            self._cache = WordCache(lambda texts: self._encode_each(texts.to_pylist()))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the texts."""
        texts = TextArray.of(column)
        ids, offsets = self._cache.encode(
            texts, self._word_starts(texts.data) & self._by_words
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark boundaries no token spans: before whitespace and between a letter and '.' or ','."""
        previous, current = data[:-1], data[1:]
        starts = np.zeros(len(data), bool)
        after_letter = ((previous | 32) - ord("a")) < 26
        starts[1:] = WHITE_SPACE.take(current) & (previous > ord(" "))
        after_non_ascii = np.flatnonzero(starts[1:] & (previous > 127)) + 1
        suffixes = (
            data[after_non_ascii - 2].astype(np.int32) << 8 | data[after_non_ascii - 1]
        )
        starts[after_non_ascii] = ~np.isin(suffixes, self._space_endings)
        starts[1:] |= after_letter & ((current == ord(".")) | (current == ord(",")))
        return starts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_alphabetic = pc.match_substring_regex(words, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        return encode_by_mask(
            words, is_alphabetic, self._encode_joined, self._encode_each
        )

    def _encode_joined(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in digit-delimited batches to reduce tokenizer call overhead."""
        lines = ["0".join(batch) + "0" for batch in batched(words, _WORDS_PER_CALL)]
        ids, _ = self._encode_each(lines)
        delimiter_positions = np.flatnonzero(ids == ids[-1:])
        if len(delimiter_positions) != len(words):
            return self._encode_each(words)
        return (
            np.delete(ids, delimiter_positions),
            np.diff(delimiter_positions, prepend=-1) - 1,
        )

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the tokenizer uses only this task's core.
        encode = self._tokenizer.encode_batch_fast
        return flatten_id_lists(
            [encode([text], add_special_tokens=False)[0].ids for text in texts]
        )
