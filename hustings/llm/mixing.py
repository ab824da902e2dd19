"""A byte-level context-mixing model, in the style of Mahoney's PAQ compressors.

Each byte is modelled as eight binary decisions. Each predictor looks up the training counts of both
outcomes, keyed by a hash of the preceding bytes. A mixer sums the predictors' log-odds using weights
selected by a gate, and an adaptive map rescales the sum based on its magnitude. The weights and map
are reset for every text and updated online, using only bytes that have already been scored.

Contexts are at most eight bytes long, so a final step interpolates the probability of each whole
word with its exact relative frequency in the training data.
"""

from dataclasses import dataclass

import numpy as np

from hustings.llm.arrays import (
    GOLDEN_GAMMA,
    approx_factorize,
    lengths_to_offsets,
    chunk_slices,
    runs,
    mix64,
)
from hustings.llm.texts import WHITE_SPACE, TextArray, sliding_uint64

# Lengths of the fixed-order contexts. An additional predictor uses the current word as context.
ORDERS = (1, 3, 5)
INITIAL_WEIGHTS = (0.1, 0.25, 0.3, 0.4)
# The gate combines the position in the word, capped at this, with whether the previous word is rare.
MAX_WORD_POSITION = 3
N_GATES = 2 * (MAX_WORD_POSITION + 1)
MAP_BUCKETS = 16
MIXER_RATE = 0.01
MAP_RATE = 0.001
# Number of bytes between weight updates.
STEP = 64
PRIOR_COUNT = 0.4
# Candidate weights for interpolating a word's training frequency with the mixer's probability.
WORD_BLEND_WEIGHTS = (0, 0.1, 0.4, 0.8)
# Log-odds are quantised to one byte with this step size.
LOG_ODDS_UNIT = 1 / 12
# End-of-text sentinel. This byte never occurs in valid UTF-8.
END_BYTE = 0xFF
# Key layout: 55 bits of context hash, this reserved bit (always 0), then the next byte.
SPARE_BIT = np.uint64(1 << 8)

_CHUNK_BYTES = 1 << 20
# Masks of the history bits used by any predictor, indexed by position in the word.
_CONTEXT_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * max(*ORDERS, position + 1)) for position in range(8)],
    np.uint64,
)
_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64) + GOLDEN_GAMMA)


@dataclass(frozen=True)
class Tape:
    """A buffer of concatenated texts.

    Each text ends with ``END_BYTE`` and is padded with at least eight spaces to a multiple of ``STEP``.
    """

    data: np.ndarray
    steps: np.ndarray
    is_scored: np.ndarray

    @staticmethod
    def of(texts: TextArray) -> "Tape":
        """Build the padded buffer for ``texts``."""
        steps = (texts.lengths + 8) // STEP + 1
        sizes = np.column_stack((texts.lengths + 1, steps * STEP - texts.lengths - 1))
        is_scored = np.repeat(np.tile([True, False], len(texts)), sizes.ravel())
        data = np.full(len(is_scored), ord(" "), np.uint8)
        data[is_scored] = np.insert(texts.data, texts.offsets[1:], END_BYTE)
        return Tape(data, steps, is_scored)

    def histories(self) -> np.ndarray:
        """Return the eight bytes before each byte as a uint64, with the latest most significant."""
        return sliding_uint64(np.concatenate((self.data[-8:], self.data)))[
            : len(self.data)
        ]

    def places_in_word(self) -> np.ndarray:
        """Return the number of bytes since the last whitespace at each position, capped at seven."""
        in_word = ~WHITE_SPACE.take(self.data)
        positions = np.zeros(len(in_word), np.uint8)
        in_same_word = np.ones(len(in_word), bool)
        for lag in range(1, 8):
            in_same_word &= np.roll(in_word, lag)
            positions += in_same_word
        return positions


@dataclass(frozen=True)
class Events:
    """The distinct events in a batch of texts, where an event is a byte and all its contexts.

    ``numbers`` holds the event id of each scored byte, and ``keys`` is indexed by event and predictor.
    Deduplication is approximate: an event may appear twice, with its bytes split between the entries.
    """

    numbers: np.ndarray
    keys: np.ndarray

    @staticmethod
    def of(texts: TextArray) -> "Events":
        """Extract the events from one or more texts."""
        offsets = lengths_to_offsets(texts.lengths + 1)
        event_ids = np.empty(offsets[-1], np.int32)
        hashes = []
        labels = []
        chunks = list(
            chunk_slices(lengths_to_offsets(texts.lengths + STEP), _CHUNK_BYTES)
        )
        id_views = [
            event_ids[offsets[rows.start] : offsets[rows.stop]] for rows in chunks
        ]
        for rows, id_view in zip(chunks, id_views):
            tape = Tape.of(texts[rows])
            word_positions = tape.places_in_word()
            event_hashes = _CONTEXT_MASKS.take(word_positions)
            event_hashes &= tape.histories()
            event_hashes ^= _BYTE_HASHES.take(tape.data)
            distinct_hashes, local_ids = approx_factorize(event_hashes[tape.is_scored])
            label = word_positions.astype(np.uint16) << 8 | tape.data
            id_view[:] = local_ids + sum(map(len, hashes))
            hashes.append(distinct_hashes)
            labels.append(_max_by_index(local_ids, label[tape.is_scored]))
        hashes, global_ids = approx_factorize(np.concatenate(hashes))
        for id_view in id_views:
            id_view[:] = global_ids.take(id_view)
        word_positions, data = np.divmod(
            _max_by_index(global_ids, np.concatenate(labels)), 256
        )
        return Events(
            event_ids, _context_keys(data, hashes ^ _BYTE_HASHES[data], word_positions)
        )

    def counts(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted count for each entry of ``keys``, given a weight per scored byte."""
        event_counts = np.zeros(len(self.keys))
        np.add.at(event_counts, self.numbers, weights)
        counts = np.repeat(event_counts[:, None], len(ORDERS) + 1, axis=1)
        # A word context as long as a fixed-order context has the same key; avoid double counting.
        for fixed_order_keys in self.keys.T[:-1]:
            counts[:, -1] *= fixed_order_keys != self.keys[:, -1]
        return counts


def _max_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum value per index, so the choice does not depend on input order."""
    max_values = np.zeros(indices.max() + 1, values.dtype)
    np.maximum.at(max_values, indices, values)
    return max_values


def _context_keys(
    data: np.ndarray, histories: np.ndarray, word_positions: np.ndarray
) -> np.ndarray:
    keys = np.empty((len(data), len(ORDERS) + 1), np.uint64)
    for predictor, length in enumerate(
        [*map(np.uint64, ORDERS), word_positions.astype(np.uint64) + 1]
    ):
        context = mix64((histories >> (64 - 8 * length)) ^ _BYTE_HASHES[length])
        keys[:, predictor] = context << 9 | data
    return keys


def to_log_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the log-odds of the eight binary decisions of each key's byte, packed into 64 bits.

    Keys must be distinct, sorted ascending, and include every training key for their contexts.
    """
    log_odds = np.empty((len(keys), 8), np.int8)
    prefix_sums = lengths_to_offsets(counts)
    branch_counts = counts
    for depth in reversed(range(8)):
        starts, lengths = runs(keys >> (8 - depth))
        parent_counts = np.repeat(
            prefix_sums[starts + lengths] - prefix_sums[starts], lengths
        )
        scaled = (
            np.log(
                (branch_counts + PRIOR_COUNT)
                / (parent_counts - branch_counts + PRIOR_COUNT)
            )
            / LOG_ODDS_UNIT
        )
        log_odds[:, depth], branch_counts = (
            np.rint(scaled).clip(-127, 127),
            parent_counts,
        )
    return log_odds.view(np.int64).ravel()


def code_lengths(
    tape: Tape, after_rare_word: np.ndarray, event_ids: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of every scored byte.

    Texts are processed in lockstep and must be sorted longest first. ``event_ids`` maps each scored
    byte to a row of ``log_odds``, which has one column per predictor. Log-odds always refer to the
    observed outcome, so the training target is 1.
    """
    n_texts, padded_event_ids = len(tape.steps), np.zeros(
        len(tape.data), event_ids.dtype
    )
    padded_event_ids[tape.is_scored] = event_ids
    gate_ids = (
        2 * np.minimum(tape.places_in_word(), MAX_WORD_POSITION) + after_rare_word
    )
    padded_event_ids, gate_ids, is_padding = (
        column.reshape(-1, STEP)
        for column in (padded_event_ids, gate_ids, ~tape.is_scored)
    )
    weights = np.empty((len(INITIAL_WEIGHTS), n_texts * N_GATES, 8), np.float32)
    weights.T[:] = INITIAL_WEIGHTS
    corrections = np.ones(n_texts * MAP_BUCKETS, np.float32)
    step_offsets = lengths_to_offsets(tape.steps)
    text_indices = np.arange(n_texts)[:, None]
    gate_offsets = text_indices * N_GATES
    bucket_offsets = np.repeat(text_indices * MAP_BUCKETS, 8 * STEP, axis=1)
    lengths = np.empty(gate_ids.shape, np.float32)
    bits_per_nat = np.full(8, 1 / np.log(2), np.float32)
    learning_rates = np.eye(N_GATES, dtype=np.float32) * np.float32(MIXER_RATE)
    for step in range(tape.steps[0]):
        n_active = np.count_nonzero(tape.steps > step)
        rows = step_offsets[:n_active] + step
        packed = log_odds.take(padded_event_ids[rows], axis=0)
        packed[is_padding[rows]] = 0
        inputs = (
            packed.transpose(2, 0, 1).copy()[..., None].view(np.int8).astype(np.float32)
        )
        inputs *= np.float32(LOG_ODDS_UNIT)

        gates = gate_ids[rows].astype(np.intp)
        gate_weights = weights.take(gate_offsets[:n_active] + gates, axis=1)
        logits = (
            np.multiply(gate_weights, inputs, out=gate_weights)
            .sum(axis=0)
            .reshape(n_active, -1)
        )
        scratch = np.abs(logits)
        scratch *= 2
        buckets = scratch.clip(0, MAP_BUCKETS - 1, out=scratch).astype(np.intp)
        buckets += bucket_offsets[:n_active]
        inverse_prob = (-corrections).take(buckets)
        inverse_prob *= logits
        np.exp(inverse_prob.clip(-np.inf, 30, out=inverse_prob), out=inverse_prob)
        inverse_prob += 1
        lengths[rows] = (
            np.log(inverse_prob, out=scratch).reshape(n_active, STEP, 8) @ bits_per_nat
        )

        errors = np.subtract(1, np.divide(1, inverse_prob, out=scratch), out=scratch)
        inputs *= errors.reshape(n_active, STEP, 8)
        gate_rates = learning_rates.take(gates, axis=1).transpose(1, 0, 2)
        weights[:, : n_active * N_GATES] += (gate_rates @ inputs).reshape(
            len(weights), -1, 8
        )
        errors *= logits
        gradients = np.bincount(buckets.ravel(), errors.ravel(), n_active * MAP_BUCKETS)
        corrections[: n_active * MAP_BUCKETS] += (MAP_RATE * gradients).clip(-0.1, 0.1)
    return lengths[~is_padding]


def blend_with_word_model(
    texts: TextArray, byte_bits: np.ndarray, word_freqs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits, for the mixer alone and blended with the word model.

    A word's relative frequency is used as the probability of that word followed by a space. Each
    blend weight contributes according to how well it has predicted the text so far. This is
    equivalent to averaging their probabilities for the whole text, so the blend is never more than
    two bits worse than the mixer.
    """
    # The end of a text terminates a word in the same way as a newline.
    data = np.insert(texts.data, texts.offsets[1:], ord("\n"))
    stops = np.flatnonzero(WHITE_SPACE.take(data))
    starts = np.append(0, stops[:-1] + 1)
    mixer_bits = np.add.reduceat(byte_bits.astype(np.float64), starts)
    word_probs = np.zeros(len(stops))
    word_probs[stops > starts] = word_freqs
    word_probs *= data[stops] == ord(" ")
    blend_weights = np.array(WORD_BLEND_WEIGHTS)[:, None]
    with np.errstate(divide="ignore"):
        blended = np.logaddexp2(
            np.log2(1 - blend_weights) - mixer_bits,
            np.log2(blend_weights) + np.log2(word_probs),
        )
    text_starts = np.searchsorted(starts, lengths_to_offsets(texts.lengths + 1)[:-1])
    text_log_probs = np.add.reduceat(blended, text_starts, axis=1)
    return np.add.reduceat(mixer_bits, text_starts), np.log2(
        len(blend_weights)
    ) - np.logaddexp2.reduce(text_log_probs)
