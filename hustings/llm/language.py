"""Language identification that treats every document as a mixture of languages.

Each language is a distribution over hashed character n-grams. A text is split into short segments,
each assumed to be in a single known or unknown language. Expectation-maximisation estimates the
document's mixture weights, and languages are selected greedily, most likely first, as long as the
likelihood improves by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges, runs
from hustings.llm.texts import split_batches_by_bytes, valid_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SEGMENT_LENGTH = 24
FEATURE_BITS = 17
# Maximum number of model parameters. With too many languages, n-grams hash into fewer features.
MODEL_CELLS = 1 << 24
# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
SMOOTHING = 0.1
EM_STEPS = 50
EM_TOLERANCE = 1e-3
_BATCH_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against a uniform baseline, indexed by feature and language."""

    languages: list[str]
    log_ratios: np.ndarray


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model by counting the n-grams of each full text, grouped by ``lang``.

    Rows with a null ``lang`` or no letters are ignored, duplicate rows count each time, and other
    columns are not read. Empty input gives a model with no languages.
    """
    training_df = labelled_df.select(
        F.col("lang").cast("string"), valid_text().alias("text")
    ).dropna()
    n_languages = labelled_df.agg(F.count_distinct("lang")).first()[0]
    bits = max(
        1, min(FEATURE_BITS, (MODEL_CELLS // max(n_languages, 1)).bit_length() - 1)
    )
    letter_table = _build_letter_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            batch = batch.sort_by("lang")
            for start, length in zip(
                *runs(batch["lang"].to_numpy(zero_copy_only=False))
            ):
                lang = batch["lang"][start].as_py()
                total = totals.setdefault(lang, np.zeros(1 << bits, np.int64))
                for chunk in split_batches_by_bytes(
                    [batch.slice(start, length)], _BATCH_BYTES
                ):
                    for features in _ngrams(
                        _segment_texts(chunk["text"], letter_table)[0], bits
                    ):
                        total += np.bincount(features.ravel(), minlength=1 << bits)
        for lang, total in totals.items():
            observed = np.flatnonzero(total[1:]) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(observed)),
                    "feature": observed,
                    "n": total[observed],
                }
            )

    counts_table = (
        training_df.mapInArrow(count_ngrams, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("feature", "n")).alias("counts"))
        .toArrow()
        .sort_by("lang")
    )
    log_ratios = np.full((1 << bits, len(counts_table)), np.log(SMOOTHING), np.float32)
    for lang_index, counts in enumerate(counts_table["counts"]):
        features, n = (field.to_numpy() for field in counts.values.flatten())
        ratios = n / n.sum() * (1 << bits)
        log_ratios[features, lang_index] = np.log((1 - SMOOTHING) * ratios + SMOOTHING)
    log_ratios[0] = 0
    return LanguageModel(counts_table["lang"].to_pylist(), log_ratios)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Estimate the languages of each document from its full text alone, without a shuffle.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the
    text length. Returns one row per input row, including duplicates:

    - ``doc``: the input row as a struct, to avoid column name collisions;
    - ``mixture``: the selected languages and their shares, largest first; ``und`` stands for text
      that matches no known language;
    - ``lang_pred``: the known language with the largest share, with ties broken by name;
    - ``score``: its share, from 0 to 1.

    A text that is null or has no letters is ``und`` with score 0 and an empty mixture. If the model
    has no languages, all other texts are also ``und`` with score 0.
    """
    nested_df = docs.select(F.struct("*").alias("doc"))
    letter_table = _build_letter_table()
    labels = pa.array([*model.languages, UNDETERMINED])
    batch_bytes = 16 * _BATCH_BYTES // max(16, len(labels))

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_batches = (
            b.append_column("text", b["doc"].field("text").cast("binary"))
            for b in batches
        )
        for batch in split_batches_by_bytes(text_batches, batch_bytes):
            segments, segment_counts = _segment_texts(batch["text"], letter_table)
            weights = np.zeros((len(batch), len(labels)))
            best_lang = np.full(len(batch), len(model.languages))
            score = np.zeros(len(batch))
            if (has_letters := segment_counts > 0).any():
                log_likelihoods = _log_likelihoods(
                    segments, model, batch_bytes // SEGMENT_LENGTH
                )
                weights[has_letters] = select_mixtures(
                    log_likelihoods, segment_counts[has_letters], penalty
                ).T
                if model.languages:
                    text_loglik = _sum_per_text(
                        log_likelihoods[:-1], segment_counts[has_letters]
                    ).T
                    best_lang[has_letters] = np.lexsort(
                        (-text_loglik, -weights[has_letters, :-1])
                    )[:, 0]
                    score[has_letters] = np.minimum(
                        weights[has_letters, best_lang[has_letters]], 1
                    )
            columns = [
                batch["doc"],
                labels.take(best_lang),
                pa.array(score),
                _to_mixture_array(weights, labels),
            ]
            yield pa.record_batch(columns, ["doc", "lang_pred", "score", "mixture"])

    return nested_df.mapInArrow(
        predict_partition,
        StructType([*nested_df.schema, *StructType.fromDDL(_RESULT_SCHEMA)]),
    )


def select_mixtures(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each text's languages and return mixture weights by language and text.

    ``log_likelihoods`` is indexed by language and segment.
    """
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -60), dtype=np.float64
    )
    ranking = np.argsort(
        -fit_mixture_weights(likelihoods, segment_counts)[0], axis=0, kind="stable"
    )
    ranked = np.take_along_axis(
        likelihoods, np.repeat(ranking, segment_counts, axis=1), axis=0
    )
    weights = np.zeros(ranking.shape)
    weights[0] = 1
    best_loglik = _sum_per_text(np.log(ranked[0]), segment_counts)
    min_gain = penalty * np.log(segment_counts * SEGMENT_LENGTH)
    starts = lengths_to_offsets(segment_counts)[:-1]
    active = np.arange(len(segment_counts))
    for size in range(2, len(ranking) + 1):
        # Likelihoods are relative to each segment's best language, so log-likelihood is at most 0.
        active = active[best_loglik[active] + min_gain[active] < 0]
        if not len(active):
            break
        columns = concat_ranges(starts[active], segment_counts[active])
        new_weights, new_loglik = fit_mixture_weights(
            ranked[:size].take(columns, axis=1), segment_counts[active]
        )
        improved = new_loglik > best_loglik[active] + min_gain[active]
        active = active[improved]
        weights[:size, active], best_loglik[active] = (
            new_weights[:, improved],
            new_loglik[improved],
        )
    return np.take_along_axis(weights, np.argsort(ranking, axis=0), axis=0)


def fit_mixture_weights(
    likelihoods: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation and return each text's mixture weights and log-likelihood.

    Convergence is checked per text, so a result does not depend on the other texts in the batch.
    """
    weights = np.full((len(likelihoods), len(segment_counts)), 1 / len(likelihoods))
    active = np.arange(len(segment_counts))
    active_likelihoods = likelihoods
    for _ in range(EM_STEPS):
        counts = segment_counts[active]
        joint = active_likelihoods * np.repeat(weights[:, active], counts, axis=1)
        new_weights = _sum_per_text(joint / joint.sum(axis=0), counts) / counts
        unconverged = (
            np.abs(new_weights - weights[:, active]).max(axis=0) > EM_TOLERANCE
        )
        weights[:, active] = new_weights
        active = active[unconverged]
        active_likelihoods = active_likelihoods.compress(
            np.repeat(unconverged, counts), axis=1
        )
        if not len(active):
            break
    mixture_likelihoods = (
        likelihoods * np.repeat(weights, segment_counts, axis=1)
    ).sum(axis=0)
    return weights, _sum_per_text(np.log(mixture_likelihoods), segment_counts)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else 0 for c in characters], np.uint32
    )


def _segment_texts(
    column: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into fixed-length letter segments and return them with the count per text.

    Zeros terminate each word and pad the last segment of each text.
    """
    raw = column.cast(pa.binary()).fill_null(b"").to_pylist()
    texts = [text.decode(errors="replace") + " " for text in raw]
    codes = letter_table.take(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    )
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    lengths = _sum_per_text(keep_mask, np.array([len(text) for text in texts]))
    segment_counts = -(-lengths // SEGMENT_LENGTH)
    pad_positions = np.repeat(
        np.cumsum(lengths), segment_counts * SEGMENT_LENGTH - lengths
    )
    return (
        np.insert(codes[keep_mask], pad_positions, 0).reshape(-1, SEGMENT_LENGTH),
        segment_counts,
    )


def _ngrams(segments: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield hashed features by position and segment for each n-gram length.

    N-grams with no letters map to feature 0.
    """
    codes = np.ascontiguousarray(segments.T)
    hashes = codes * _HASH_MULTIPLIER
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        yield hashes >> (32 - bits)
        hashes = ((hashes ^ (hashes >> 15))[:-1] + codes[length:]) * _HASH_MULTIPLIER


def _log_likelihoods(
    segments: np.ndarray, model: LanguageModel, chunk_size: int
) -> np.ndarray:
    """Compute log-likelihoods by language and segment. The last row (unknown language) is 0."""
    bits = len(model.log_ratios).bit_length() - 1
    log_likelihoods = np.zeros((len(model.languages) + 1, len(segments)), np.float32)
    for start in range(0, len(segments), chunk_size + 1):
        chunk = slice(start, start + chunk_size + 1)
        for features in _ngrams(segments[chunk], bits):
            log_likelihoods[:-1, chunk] += (
                model.log_ratios.take(features, axis=0).sum(axis=0).T
            )
    # Normalise, since every letter was counted once per n-gram length.
    return log_likelihoods / MAX_NGRAM_LENGTH


def _sum_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(counts)[:-1], axis=-1)


def _to_mixture_array(weights: np.ndarray, labels: pa.Array) -> pa.Array:
    ranking = np.argsort(-weights, axis=1, kind="stable")
    sizes = (weights > 0).sum(axis=1)
    selected = ranking[np.arange(len(labels)) < sizes[:, None]]
    fields = [labels.take(selected), pa.array(weights[parent_indices(sizes), selected])]
    structs = pa.StructArray.from_arrays(fields, ["lang", "share"])
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(sizes), pa.int32()), structs
    )
