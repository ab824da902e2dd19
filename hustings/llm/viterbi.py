"""Vectorized Viterbi segmentation of words into vocabulary pieces.

Words are sorted by length and processed together, one character per step. At each step, the hashes
of all substrings ending at that position are looked up in the sorted piece keys, and each word's
best piece is stored as its backpointer.

For a unigram model, the best path has the highest total score. A BPE model has no path score, but
its encoding is the unique path in which no two adjacent pieces would have been merged across their
boundary (Berglund and van der Merwe, 2023). The same search handles BPE by pruning all other paths.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from hustings.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    factorize,
    lengths_to_offsets,
    mix64,
)

NO_PIECE = -1
# In a unigram model, an unknown character gets the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
_FILTER_BITS = 20


@dataclass(frozen=True)
class PieceTable:
    """Lookup table of vocabulary pieces, indexed in hash order.

    The hash of a concatenation is ``keys[a] * shifts[b] + keys[b]``. ``halves`` holds the BPE merge
    pair that produces each piece, and is ``None`` for a unigram model.
    """

    keys: np.ndarray
    shifts: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    halves: np.ndarray | None
    may_exist: np.ndarray

    @staticmethod
    def of(vocab: Mapping[str, tuple[int, float]], by_merges: bool) -> "PieceTable":
        """Build the table from a mapping of piece to ``(id, score)``. Set ``by_merges`` for BPE."""
        merges = {
            piece: _last_merge(piece, vocab) if by_merges else () for piece in vocab
        }
        texts = [piece for piece, merge in merges.items() if merge is not None]
        lengths = np.array([len(text) for text in texts])
        char_hashes = _character_hashes("".join(texts))
        starts = lengths_to_offsets(lengths)[:-1]
        keys = np.zeros(len(texts), np.uint64)
        shifts = np.ones(len(texts), np.uint64)
        for position in range(lengths.max()):
            active = lengths > position
            keys[active] = (
                keys[active] * GOLDEN_GAMMA + char_hashes[starts[active] + position]
            )
            shifts[active] *= GOLDEN_GAMMA
        order = np.argsort(keys)
        indices = {texts[row]: index for index, row in enumerate(order)}
        ids, scores = zip(*(vocab[text] for text in indices))
        merge_pairs = [
            [indices[part] for part in merges[text]] or [NO_PIECE] * 2
            for text in indices
        ]
        may_exist = np.zeros(1 << _FILTER_BITS, bool)
        may_exist[keys >> 64 - _FILTER_BITS] = True
        return PieceTable(
            keys[order],
            shifts[order],
            np.array(ids, np.int32),
            lengths[order],
            np.array(scores, np.float32),
            np.array(merge_pairs) if by_merges else None,
            may_exist,
        )

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat positions of the hashes found in the table and their piece indices."""
        hashes = hashes.ravel()
        candidates = np.flatnonzero(
            self.may_exist.take((hashes >> 64 - _FILTER_BITS).view(np.int64))
        )
        pieces = find_sorted(self.keys, hashes.take(candidates))
        return candidates[pieces >= 0], pieces[pieces >= 0]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as those same two pieces.

        Merges are undone in reverse order. At no step may the two symbols at the boundary form a
        piece that takes priority, either by a higher score or by an equal score further left.
        """
        pairs, pair_indices = factorize(left * len(self.keys) + right)
        left, right = np.divmod(pairs, len(self.keys))
        is_valid = np.ones(len(pairs), bool)
        pending = np.flatnonzero(left != NO_PIECE)
        left, right = left[pending], right[pending]
        threshold = np.full(len(left), -np.inf, np.float32)
        while len(pending):
            matches, merged = self.probe(
                self.keys[left] * self.shifts[right] + self.keys[right]
            )
            is_valid[pending[matches[self.scores[merged] > threshold[matches]]]] = False
            inner_left = self.halves[left, 1]
            inner_right = self.halves[right, 0]
            left_score = np.where(inner_left == NO_PIECE, np.inf, self.scores[left])
            right_score = np.where(inner_right == NO_PIECE, np.inf, self.scores[right])
            undo_left = left_score < right_score
            remaining = np.flatnonzero(
                is_valid[pending] & (undo_left | (inner_right != NO_PIECE))
            )
            threshold = np.where(
                undo_left, left_score, np.nextafter(right_score, -np.inf)
            )[remaining]
            left = np.where(undo_left, inner_left, left)[remaining]
            right = np.where(undo_left, right, inner_right)[remaining]
            pending = pending[remaining]
        return is_valid[pair_indices]

    def segment(self, text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words concatenated in ``text`` into pieces.

        Returns the position of each piece's last character and the piece's index. A character that
        no piece covers yields ``NO_PIECE``.
        """
        backpointers = self._best_last_pieces(_character_hashes(text), lengths)
        piece_lengths = np.append(self.lengths, 1)
        offsets = lengths_to_offsets(lengths)
        is_piece_end = np.zeros(len(text), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - piece_lengths[backpointers[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return np.flatnonzero(is_piece_end), backpointers[is_piece_end]

    def _best_last_pieces(
        self, char_hashes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        max_piece_length = int(self.lengths.max())
        unknown_score = self.scores.min() - np.float32(UNKNOWN_PENALTY)
        backpointers = np.full(len(char_hashes), NO_PIECE)
        best_scores = np.zeros(len(char_hashes), np.float32)
        hashes = np.zeros((0, len(lengths)), np.uint64)
        for step, n in enumerate(len(lengths) - np.cumsum(np.bincount(lengths))[:-1]):
            positions = starts[:n] + step
            # One row per substring length, longest first so that ties go to the longest piece.
            shifted = (
                hashes[max(0, len(hashes) - max_piece_length + 1) :, :n] * GOLDEN_GAMMA
            )
            hashes = (
                np.concatenate((shifted, np.zeros((1, n), np.uint64)))
                + char_hashes[positions]
            )
            cells, pieces = self.probe(hashes)
            prev_ends = positions[cells % n] - self.lengths[pieces]
            at_start = self.lengths[pieces] > step
            totals = np.full(hashes.shape, -np.inf, np.float32)
            if self.halves is None:
                totals[-1] = (best_scores[positions - 1] if step else 0) + unknown_score
                totals.ravel()[cells] = (
                    np.where(at_start, 0, best_scores[prev_ends]) + self.scores[pieces]
                )
            else:
                prev_pieces = np.where(at_start, NO_PIECE, backpointers[prev_ends])
                totals[-1] = -1
                totals.ravel()[cells] = np.where(
                    self.stay_apart(prev_pieces, pieces), 0, -np.inf
                )
            candidates = np.full(hashes.shape, NO_PIECE, np.int32)
            candidates.ravel()[cells] = pieces
            best_cells = totals.argmax(axis=0), np.arange(n)
            best_scores[positions], backpointers[positions] = (
                totals[best_cells],
                candidates[best_cells],
            )
        return backpointers


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _character_hashes(text: str) -> np.ndarray:
    return mix64(code_points(text) + GOLDEN_GAMMA)


def _last_merge(
    piece: str, vocab: Mapping[str, tuple[int, float]]
) -> tuple[str, ...] | None:
    """Return a piece's final merge pair, ``()`` for one character, or ``None`` if unreachable."""
    parts = list(piece)
    if not all(part in vocab for part in parts):
        return None
    while len(parts) > 2:
        scores = [vocab.get(a + b, (0, -math.inf))[1] for a, b in zip(parts, parts[1:])]
        if max(scores) == -math.inf:
            return None
        index = scores.index(max(scores))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts) if len(parts) == 2 else ()
