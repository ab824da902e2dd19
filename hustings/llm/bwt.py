"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and computes longest common prefix (LCP) lengths as a
by-product, as in Egidi and Manzini (2017). Each shard is treated as a cyclic string. Rotations are
sorted only up to the repeat search depth, which is all the merge requires.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hustings.llm.arrays import changes, lengths_to_offsets, stable_sort
from hustings.llm.texts import sliding_uint64

# Maximum bytes per BWT symbol. Each merge pass extends the sorted prefix by one symbol.
MAX_SYMBOL_WIDTH = 5


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The start offset and preceding symbol of each of a shard's sorted rotations."""

    suffixes: np.ndarray
    symbols: np.ndarray


def symbol_width(depth: int) -> int:
    """Return the largest supported symbol width, in bytes, that evenly divides ``depth``."""
    return max(width for width in range(1, MAX_SYMBOL_WIDTH + 1) if depth % width == 0)


def build_bwt(data: np.ndarray, depth: int, width: int) -> BurrowsWheelerTransform:
    """Build a shard's BWT, sorting rotations by their first ``depth`` bytes via prefix doubling."""
    size = len(data)
    prefixes = sliding_uint64(np.resize(data, size + width))[:size].byteswap() >> (
        64 - 8 * width
    )
    keys, suffixes = stable_sort(prefixes)
    ranks = np.empty(size, np.uint64)
    sorted_depth = width
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        ranks[suffixes] = np.cumsum(changes(keys), dtype=np.uint64)
        keys, suffixes = stable_sort(
            (ranks << size.bit_length()) | np.roll(ranks, -step)
        )
        sorted_depth += step
    return BurrowsWheelerTransform(suffixes, np.roll(prefixes, width)[suffixes])


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array and each row's LCP length with the previous row.

    Suffix offsets index into the concatenated shards. LCP lengths are in bytes, rounded down to
    whole symbols and capped at ``depth``. Only the BWTs are read, not the original text.

    The interleave holds the source shard of each merged row. Each pass stably sorts the rows by
    their preceding symbol, making the interleave correct for one more symbol. Adjacent rows stay
    in the same block as long as they come from the same block and have equal symbols.
    """
    sizes = np.array([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    interleave = np.repeat(
        np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), sizes
    )
    block_ids = np.zeros(len(symbols), np.int32)
    lcp_symbols = np.zeros(len(symbols), np.min_scalar_type(depth))
    for _ in range(depth // width):
        sorted_symbols, order = stable_sort(_apply_interleave(symbols, interleave))
        interleave = interleave.take(order)
        is_block_start = changes(sorted_symbols, block_ids.take(order))
        if is_block_start.all():
            break
        lcp_symbols += ~is_block_start
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
    suffixes = [
        shard.suffixes + start
        for shard, start in zip(shards, lengths_to_offsets(sizes))
    ]
    return _apply_interleave(np.concatenate(suffixes), interleave), lcp_symbols * width


def _apply_interleave(values: np.ndarray, interleave: np.ndarray) -> np.ndarray:
    """Arrange concatenated shard values in merged order, preserving order within each shard."""
    merged = np.empty_like(values)
    merged[np.argsort(interleave, kind="stable")] = values
    return merged
