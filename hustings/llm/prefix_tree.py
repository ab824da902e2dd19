"""A set trie for finding all pairs that meet a Jaccard similarity threshold.

Sets are bitsets over a shared vocabulary, most frequent element first, so that similar sets share
long prefixes. All probe sets traverse the trie together, and the overlap with a prefix is computed
once for its whole subtree. A probe is pruned as soon as its remaining elements, or those of the
subtree's longest set, cannot reach the overlap that even the subtree's smallest set requires.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass(frozen=True)
class BitSets:
    """Sets packed into 64-bit words, highest bit first. ``sizes`` also counts unencoded elements."""

    bits: np.ndarray
    sizes: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "BitSets":
        return BitSets(self.bits[rows], self.sizes[rows])


def to_bits(
    rows: np.ndarray, elements: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Pack (row, element) pairs into bitsets. ``shape`` is (number of sets, vocabulary size)."""
    bits = np.zeros((shape[0], shape[1] // 64 + 1), np.uint64)
    masks = np.uint64(1 << 63) >> (elements & 63).astype(np.uint64)
    np.bitwise_or.at(bits.reshape(-1), rows * bits.shape[1] + (elements >> 6), masks)
    return bits


class PrefixTree:
    """A compressed trie. Sets are sorted, so each subtree is a contiguous range of rows."""

    def __init__(self, sets: BitSets) -> None:
        paths = [int.from_bytes(row.tobytes()) for row in sets.bits.astype(">u8")]
        self._rows = sorted(range(len(paths)), key=paths.__getitem__)
        self._paths = [paths[row] for row in self._rows]
        self._sizes = sets.sizes[self._rows].tolist()
        self._lengths = [path.bit_count() for path in self._paths]
        self._width = 64 * sets.bits.shape[1]
        # The number of bits remaining after the common prefix of each pair of adjacent sets.
        self._partings = [
            (a ^ b).bit_length() for a, b in zip(self._paths, self._paths[1:])
        ]

    def search(
        self, probes: BitSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set row, matching probe rows) for each indexed set similar to any probe."""
        # overlap / (sizes - overlap) >= p / q is equivalent to overlap * (p + q) >= p * sizes.
        p, q = threshold.as_integer_ratio()
        probe_rows = np.arange(len(probes.sizes))
        initial_state = (probe_rows, np.zeros_like(probe_rows), _popcount(probes.bits))
        stack = [(0, len(self._paths), self._width, *initial_state)]
        while stack:
            start, end, parent_suffix_bits, active_rows, overlap, remaining = (
                stack.pop()
            )
            suffix_bits = max(self._partings[start : end - 1], default=0)
            word_slice, mask, label = self._edge(
                self._paths[start], parent_suffix_bits, suffix_bits
            )
            probe_words = probes.bits[active_rows, word_slice]
            overlap = overlap + _popcount(probe_words & label)
            deficit = p * probes.sizes[active_rows] - overlap * (p + q)
            if not suffix_bits:
                for leaf in range(start, end):
                    if (is_match := deficit + p * self._sizes[leaf] <= 0).any():
                        yield self._rows[leaf], active_rows[is_match]
                continue
            remaining = remaining - _popcount(probe_words & mask)
            max_suffix_size = (
                max(self._lengths[start:end])
                - (self._paths[start] >> suffix_bits).bit_count()
            )
            can_match = np.minimum(remaining, max_suffix_size) * (
                p + q
            ) >= deficit + p * min(self._sizes[start:end])
            if can_match.any():
                state = (
                    active_rows[can_match],
                    overlap[can_match],
                    remaining[can_match],
                )
                split = self._partings.index(suffix_bits, start) + 1
                stack += [
                    (start, split, suffix_bits, *state),
                    (split, end, suffix_bits, *state),
                ]

    def _edge(
        self, path: int, parent_suffix_bits: int, suffix_bits: int
    ) -> tuple[slice, np.ndarray, np.ndarray]:
        """Return an edge's word slice, the mask of the bits it spans, and its label bits."""
        word_slice = slice(
            (self._width - parent_suffix_bits) // 64,
            self._width // 64 - suffix_bits // 64,
        )
        mask = (1 << parent_suffix_bits) - (1 << suffix_bits)

        def to_words(value: int) -> np.ndarray:
            raw = (value >> (suffix_bits // 64 * 64)).to_bytes(
                8 * (word_slice.stop - word_slice.start)
            )
            return np.frombuffer(raw, ">u8").astype(np.uint64)

        return word_slice, to_words(mask), to_words(mask & path)


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
