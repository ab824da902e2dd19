"""Re-Pair compression (Larsson and Moffat, 1999): repeatedly replace frequent pairs with rules.

The original algorithm replaces one symbol pair at a time. Here, each pass replaces every pair that
is more frequent than the two it overlaps, which selects the same pairs in only a few passes.
Iteration stops when no remaining pair is frequent enough to offset the cost of a rule.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hustings.llm.arrays import changes, lengths_to_offsets, runs, stable_sort

# A rule is stored as three numbers, so it needs at least this many uses to save space.
MIN_PAIR_FREQUENCY = 4
_TIE_BREAKER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    The lowest symbols are terminals that index into ``alphabet``. The rest are nonterminals, each
    expanding to the two symbols of its rule. ``lengths`` holds each rule's expanded token count.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate((np.ones(len(self.alphabet), np.int64), self.lengths))

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths.take(self.sequence))

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"ids {start} to {stop} are not among the {len(self)} stored"
            )
        first = np.searchsorted(self._offsets, start, "right") - 1
        end = np.searchsorted(self._offsets, stop)
        base = self._offsets[first]
        symbols = self.sequence[first:end]
        positions = self._offsets[first:end] - base
        terminals = np.empty(self._offsets[end] - base, np.int32)
        while len(symbols):
            # Each nonterminal is overwritten by its left symbol in the next iteration.
            terminals[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.alphabet))
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - len(self.alphabet), axis=0
            ).T
            symbols = np.concatenate((left, right))
            positions = positions.take(nonterminal_indices)
            positions = np.concatenate(
                (positions, positions + self._symbol_lengths.take(left))
            )
        return self.alphabet.astype(np.int32).take(
            terminals[start - base : stop - base]
        )


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress a sequence of token ids into a grammar."""
    is_used = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_used)
    sequence = (np.cumsum(is_used, dtype=np.int32) - 1).take(token_ids)
    lengths = np.ones(len(alphabet), np.int64)
    rules = [np.empty((0, 2), np.int64)]
    # Positions of the left and right symbols of each remaining candidate pair.
    left_positions = np.arange(len(sequence) - 1)
    right_positions = left_positions + 1
    while len(left_positions):
        left_positions, right_positions, new_rules = _replace_pairs(
            sequence, left_positions, right_positions, len(lengths)
        )
        rules.append(new_rules)
        lengths = np.concatenate((lengths, lengths[new_rules].sum(axis=1)))
    sequence = sequence[sequence >= 0]
    return Grammar(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)


def _replace_pairs(
    sequence: np.ndarray,
    left_positions: np.ndarray,
    right_positions: np.ndarray,
    n_symbols: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one pass, replacing each selected pair in place with its new symbol and a -1 tombstone.

    Returns the candidate positions for the next pass and the new rules. Infrequent pairs are
    pruned permanently, since later replacements of their symbols cannot make them more frequent.
    """
    keys = sequence.take(left_positions) * np.int64(n_symbols) + sequence.take(
        right_positions
    )
    keys, order = stable_sort(keys.view(np.uint64))
    is_new_key = changes(keys)
    pair_ids = np.empty(len(keys), np.int32)
    pair_ids[order] = np.cumsum(is_new_key, dtype=np.int32) - 1
    key_starts = np.flatnonzero(is_new_key)

    # Pairs overlap in a run of identical symbols, so only every other one can be replaced.
    overlaps = right_positions[:-1] == left_positions[1:]
    repeats = np.flatnonzero(overlaps & (pair_ids[:-1] == pair_ids[1:])) + 1
    run_starts, run_lengths = runs(repeats - np.arange(len(repeats)))
    excluded = repeats[(repeats - np.repeat(repeats[run_starts], run_lengths)) % 2 == 0]
    pair_counts = np.diff(key_starts, append=len(keys))
    np.subtract.at(pair_counts, pair_ids[excluded], 1)

    # Break ties by pair id rather than position, so duplicate passages are paired identically.
    priority = (
        pair_counts << 32 | np.arange(len(pair_counts), dtype=np.uint32) * _TIE_BREAKER
    ).take(pair_ids)
    is_candidate = priority >= MIN_PAIR_FREQUENCY << 32
    priority[excluded] = 0
    is_local_max = is_candidate.copy()
    is_local_max[1:] &= ~overlaps | (priority[1:] > priority[:-1])
    is_local_max[:-1] &= ~overlaps | (priority[:-1] > priority[1:])
    selected = np.flatnonzero(is_local_max)
    selected_ids = pair_ids.take(selected)
    is_frequent = (
        np.bincount(selected_ids, minlength=len(key_starts)) >= MIN_PAIR_FREQUENCY
    )
    selected = selected[is_frequent[selected_ids]]
    selected_ids = selected_ids[is_frequent[selected_ids]]

    sequence[left_positions[selected]] = (np.cumsum(is_frequent) + n_symbols - 1).take(
        selected_ids
    )
    sequence[right_positions[selected]] = -1
    overlap_indices = selected[np.append(overlaps, False)[selected]]
    left_positions[overlap_indices + 1] = left_positions[overlap_indices]
    is_candidate[selected] = False
    remaining = np.flatnonzero(is_candidate)
    rules = np.column_stack(
        np.divmod(keys[key_starts[is_frequent]].view(np.int64), n_symbols)
    )
    return left_positions.take(remaining), right_positions.take(remaining), rules
