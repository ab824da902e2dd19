"""Score documents with a context-mixing language model and a word unigram baseline.

Training only collects counts, so results can be summed across tasks. The contexts and vocabulary
are unbounded, so both stay partitioned by hash range. Each shard receives only the log-odds of its
own contexts and the counts of its own words. The word counts set the mixer's gate, refine its
output and provide the unigram score.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    approx_factorize,
    factorize,
    lengths_to_offsets,
    chunk_slices,
)
from hustings.llm.census import SHARD_BYTES, run_key_aggregation, explode_copies
from hustings.llm.mixing import (
    SPARE_BIT,
    STEP,
    Events,
    Tape,
    code_lengths,
    blend_with_word_model,
    to_log_odds,
)
from hustings.llm.storage import store
from hustings.llm.texts import (
    WHITE_SPACE,
    TextArray,
    document_id,
    text_bytes,
    total_bytes,
)

# A word is rare if it occurs at most this many times in the training data.
RARE_COUNT = 2
# Sentinel key that counts all tokens. It sorts last, so a shard's last reply is the training total.
_ANY_TOKEN = np.uint64(2**64 - 1)
_CHUNK_BYTES = 1 << 16
_WAVE_BYTES = 1 << 20
_WAVE_TEXTS = 48


def score_documents(
    docs: DataFrame, is_training: Column, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Train on rows where ``is_training`` is true and score all rows, lowercasing ASCII letters.

    Returns one row per input row, with ``doc_id``, ``held_out`` and:

    - ``n_tokens``: the word count, split on ASCII whitespace, plus one end token; ``n_known``: the
      number of those tokens seen in training; ``train_tokens``: the total training token count;
    - ``base_score``: the unigram log10 probability of the tokens, with add-one smoothing;
    - ``score``: the mixing model's log10 probability of the bytes and end marker; ``bits``: the
      equivalent code length; ``bits_per_byte``: its mean, counting the end marker as a byte;
    - ``mixer_bits``: the code length before blending with the word model.

    Scores are independent of partitioning and of other held-out texts. Null text is treated as
    empty, and a null ``is_training`` as false. Duplicate rows and null or duplicate ids are counted
    and scored normally. Extra columns are ignored. With no training rows, each byte costs 8 bits.
    """
    training_flag = F.coalesce(is_training, F.lit(False)).alias("trains")
    input_df = docs.select(document_id(), training_flag, text_bytes().alias("text"))
    n_bytes = total_bytes(input_df)
    scored_df = store(
        run_key_aggregation(
            input_df, _ModelAggregator(), n_bytes, shard_bytes, many_keys=True
        )
    )

    n_train, n_distinct = (
        scored_df.where("trains")
        .agg(
            *(
                F.sum(F.col(name) * F.col("copies"))
                for name in ("n_tokens", "vocabulary_share")
            )
        )
        .fillna(0)
        .first()
    )
    log_total = math.log10(n_train + round(n_distinct) + 1)
    return explode_copies(scored_df).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        "bits",
        (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        "mixer_bits",
    )


class _ModelAggregator:
    """Aggregates training token and context counts, then scores each shard using its keys' totals.

    Token keys have the spare bit set and resolve to counts. All other keys resolve to log-odds.
    """

    question = np.dtype([("key", "<u8"), ("count", "<i8")])
    reply = np.dtype("<i8")
    schema = (
        "doc_id long, trains boolean, copies long, n_bytes long, n_tokens long, n_known long,"
        " log_counts double, vocabulary_share double, bits double, mixer_bits double"
    )

    def ask(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = TextArray.of(shard["text"]).lower()
        (token_keys, token_codes, tokens_per_text), events = _tokenize(
            texts
        ), Events.of(texts)
        weights = (shard["copies"].to_numpy() * shard["trains"].to_numpy()).astype(
            np.float64
        )
        event_counts = events.counts(np.repeat(weights, texts.lengths + 1))
        keys, token_indices, event_indices = _factorize_keys(token_keys, events)
        counts = np.bincount(event_indices.ravel(), event_counts.ravel(), len(keys))
        counts[token_indices] = np.bincount(
            token_codes, np.repeat(weights, tokens_per_text)
        )
        counts[-1] = (weights * tokens_per_text).sum()
        return keys, np.rec.fromarrays([keys, counts], self.question)

    def merge(
        self, hashes: np.ndarray, codes: np.ndarray, requests: np.ndarray
    ) -> np.ndarray:
        return np.rec.fromarrays(
            [hashes, np.bincount(codes, requests["count"])], self.question
        )

    def answer(self, requests: np.ndarray) -> np.ndarray:
        keys, codes = factorize(requests["key"])
        counts = np.bincount(codes, requests["count"]).astype(np.int64)
        return np.where(keys & SPARE_BIT, counts, to_log_odds(keys, counts))[codes]

    def conclude(self, shard: pa.Table, replies: np.ndarray) -> pa.Table:
        shard = shard.take(np.argsort(-TextArray.of(shard["text"]).lengths))
        texts = TextArray.of(shard["text"]).lower()
        (token_keys, token_codes, tokens_per_text), events = _tokenize(
            texts
        ), Events.of(texts)
        vocab_counts, log_odds = map(
            replies.take, _factorize_keys(token_keys, events)[1:]
        )
        counts = vocab_counts[token_codes]
        n_train = replies[-1]
        token_offsets = lengths_to_offsets(tokens_per_text)
        byte_offsets = lengths_to_offsets(texts.lengths + 1)
        budget_offsets = lengths_to_offsets(
            np.maximum(texts.lengths, _WAVE_BYTES // _WAVE_TEXTS)
        )
        mixer_bits, bits = np.empty((2, len(texts)))
        for chunk in chunk_slices(budget_offsets, _WAVE_BYTES):
            chunk_counts = counts[
                token_offsets[chunk.start] : token_offsets[chunk.stop]
            ]
            # Use leave-one-out counts so that a word seen only once cannot boost its own score.
            loo_counts = np.maximum(
                np.delete(chunk_counts, np.cumsum(tokens_per_text[chunk]) - 1) - 1, 0
            )
            event_codes = events.numbers[
                byte_offsets[chunk.start] : byte_offsets[chunk.stop]
            ]
            byte_bits = self._byte_bits(
                texts[chunk], chunk_counts, event_codes, log_odds
            )
            mixer_bits[chunk], bits[chunk] = blend_with_word_model(
                texts[chunk], byte_bits, loo_counts / max(n_train, 1)
            )
        metrics = {
            "n_bytes": texts.lengths,
            "n_tokens": tokens_per_text,
            "n_known": np.add.reduceat(counts > 0, token_offsets[:-1]),
            "log_counts": np.add.reduceat(np.log10(counts + 1), token_offsets[:-1]),
            # Each distinct token's shares sum to 1 across the training set.
            "vocabulary_share": np.add.reduceat(
                1 / np.maximum(counts, 1), token_offsets[:-1]
            ),
            "bits": bits if n_train else mixer_bits,
            "mixer_bits": mixer_bits,
        }
        return pa.table(
            {name: shard[name] for name in ("doc_id", "trains", "copies")} | metrics
        )

    def _byte_bits(
        self,
        texts: TextArray,
        token_counts: np.ndarray,
        event_codes: np.ndarray,
        log_odds: np.ndarray,
    ) -> np.ndarray:
        tape = Tape.of(texts)
        # A word is only complete once whitespace follows, so it is known from the second byte after it.
        in_word = ~WHITE_SPACE.take(tape.data)
        text_ends = lengths_to_offsets(tape.steps)[:-1] * STEP + texts.lengths
        in_word[text_ends] = False
        is_token_complete = np.roll(in_word, 2) & ~np.roll(in_word, 1)
        is_token_complete[text_ends + 2] = True
        starts = np.flatnonzero(is_token_complete)
        is_rare = np.append(
            False, (token_counts <= RARE_COUNT) & tape.is_scored[starts]
        )
        follows_rare_word = np.repeat(
            is_rare, np.diff(starts, prepend=0, append=len(tape.data))
        )
        return code_lengths(tape, follows_rare_word, event_codes, log_odds)


def _factorize_keys(
    token_keys: np.ndarray, events: Events
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct keys, and the token and event indices into them."""
    event_indices = np.empty(events.keys.shape, np.int32)
    key_parts = [token_keys]
    for predictor, column in enumerate(events.keys.T):
        predictor_keys, codes = approx_factorize(np.ascontiguousarray(column))
        event_indices[:, predictor] = codes + sum(map(len, key_parts))
        key_parts.append(predictor_keys)
    keys, inverse = np.unique(
        np.concatenate((*key_parts, [_ANY_TOKEN])), return_inverse=True
    )
    return keys, inverse[: len(token_keys)], inverse.take(event_indices)


def _tokenize(texts: TextArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, each token's index into them, and token counts per text."""
    parts = [
        texts[rows].words() for rows in chunk_slices(texts.offsets, 4 * _CHUNK_BYTES)
    ]
    words_per_text = np.concatenate([words.per_text for words in parts])
    hashes = np.insert(
        np.concatenate([words.hashes for words in parts]), np.cumsum(words_per_text), 0
    )
    return *factorize(hashes | SPARE_BIT), words_per_text + 1
