"""Test the context-mixing model against a bitwise reference coder, and word counts against Counter."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hustings.llm import mixing
from hustings.llm.queries import document_scores
from hustings.llm.scoring import score_documents
from hustings.llm.texts import TextArray
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def get_bit_decisions(text):
    """Yield (byte index, bit index, word position, contexts, sign) per bit, end byte included."""
    data = b" " * 8 + text.encode() + bytes([mixing.END_BYTE])
    for pos in range(8, len(data)):
        word_pos = min(7, len(data[:pos].split(b" ")[-1]))
        for bit in range(8):
            orders = enumerate([*mixing.ORDERS, word_pos + 1])
            contexts = [
                (n, data[pos - order : pos], bit, data[pos] >> 8 - bit)
                for n, order in orders
            ]
            yield pos - 8, bit, word_pos, contexts, 2 * (data[pos] >> 7 - bit & 1) - 1


def compute_reference_bits(train_text, text):
    counts = Counter(
        (c, sign)
        for *_, contexts, sign in get_bit_decisions(train_text)
        for c in contexts
    )
    weights = np.tile(mixing.INITIAL_WEIGHTS, (mixing.N_GATES, 8, 1))
    corrections = np.ones(mixing.MAP_BUCKETS)
    bits = 0.0
    for pos, bit, word_pos, contexts, sign in get_bit_decisions(text):
        if pos % mixing.STEP == bit == 0:
            weight_grads = np.zeros_like(weights)
            correction_grads = np.zeros_like(corrections)
        bit_counts = [
            [counts[context, outcome] for context in contexts] for outcome in (1, -1)
        ]
        ones, zeros = np.add(bit_counts, mixing.PRIOR_COUNT)
        inputs = (
            np.rint(np.log(ones / zeros) / mixing.LOG_ODDS_UNIT) * mixing.LOG_ODDS_UNIT
        )
        gate = 2 * min(word_pos, mixing.MAX_WORD_POSITION)
        logit = weights[gate, bit] @ inputs
        bucket = min(int(2 * abs(logit)), mixing.MAP_BUCKETS - 1)
        prob = 1 / (1 + math.exp(-sign * logit * corrections[bucket]))
        bits -= math.log2(prob)
        weight_grads[gate, bit] += sign * (1 - prob) * inputs
        correction_grads[bucket] += sign * (1 - prob) * logit
        if (pos + 1) % mixing.STEP == 0 and bit == 7:
            weights += mixing.MIXER_RATE * weight_grads
            corrections += (mixing.MAP_RATE * correction_grads).clip(-0.1, 0.1)
    return bits


def test_code_lengths_match_reference_coder():
    train_text = generate_text(1, 60)
    texts = [generate_text(2, 90), generate_text(3, 20, "de"), ""]
    events = mixing.Events.of(TextArray.of(pa.array([train_text, *texts])))
    train_mask = np.arange(len(events.numbers)) <= len(train_text)
    keys, key_indices = np.unique(events.keys.ravel(), return_inverse=True)
    counts = np.bincount(key_indices, events.counts(train_mask).ravel())
    log_odds = mixing.to_log_odds(keys, counts)[key_indices].reshape(events.keys.shape)
    tape = mixing.Tape.of(TextArray.of(pa.array(texts)))
    rare_mask = np.zeros(len(tape.data), bool)
    bits_per_byte = mixing.code_lengths(
        tape, rare_mask, events.numbers[~train_mask], log_odds
    )
    end_offsets = np.cumsum([len(text.encode()) + 1 for text in texts])
    actual = [doc_bits.sum() for doc_bits in np.split(bits_per_byte, end_offsets[:-1])]
    assert actual == pytest.approx(
        [compute_reference_bits(train_text, text) for text in texts], rel=1e-5
    )


def test_score_is_unaffected_by_millions_of_unrelated_contexts(spark):
    # Synthetic noise that shares no context with the text, except at its very start.
    noise = "".join(random.Random(5).choices("0123456789+-*/=<>()[]{}#%&", k=1_000_000))
    text = generate_text(1, 40)
    train_text = " ".join([text] * 3)
    rows = [(0, text), (1, f"{train_text} {noise}")]
    actual = (
        score_documents(documents(spark, rows), F.col("doc_id") > 0)
        .where("held_out")
        .first()
    )
    expected = compute_reference_bits(f"{train_text} {noise[:20]}", text)
    assert actual.mixer_bits == pytest.approx(expected, rel=1e-5)


def test_word_model_blend_matches_sequential_bayesian_updates():
    texts = ["a bb  a\nbb c a", "", " ", "c c ", "bb " * 300]
    unigram_probs = {"a": 0.5, "bb": 0.2, "c": 0}
    weights = np.array(mixing.WORD_BLEND_WEIGHTS)
    expected = []
    for text in texts:
        posterior = np.full(len(weights), 1 / len(weights))
        bits = 0.0
        for word, separator in re.findall(r"(\S*)(\s)", text + "\n"):
            mixer_prob = 2.0 ** (-3 * len(word + separator))
            probs = (1 - weights) * mixer_prob + weights * unigram_probs.get(
                word, 0
            ) * (separator == " ")
            bits -= math.log2(posterior @ probs)
            posterior *= probs / (posterior @ probs)
        expected.append(bits)
    bits_per_byte = np.full(sum(len(text) + 1 for text in texts), 3.0)
    word_probs = [unigram_probs[word] for text in texts for word in text.split()]
    mixer_bits, blended_bits = mixing.blend_with_word_model(
        TextArray.of(pa.array(texts)), bits_per_byte, word_probs
    )
    assert mixer_bits.tolist() == [3 * (len(text) + 1) for text in texts]
    assert blended_bits == pytest.approx(expected)


def test_mixer_approaches_entropy_of_random_words_and_word_model_improves_it(spark):
    rng = random.Random(4)
    words = [rng.randbytes(10).hex() for _ in range(4_000)]
    rows = [(n, " ".join(rng.choices(words, k=1_000))) for n in range(41)]
    scored_df = score_documents(documents(spark, rows), F.col("doc_id") > 0)
    actual = scored_df.where("held_out").first()
    assert math.log2(len(words)) < actual.bits / 1_000 < actual.mixer_bits / 1_000 < 14


def test_unigram_metrics_on_edge_case_rows(spark):
    rows = make_edge_case_documents() + [
        (n, generate_text(n, 50).title()) for n in range(20)
    ]
    train_mask = [doc_id is not None and doc_id % 2 == 1 for doc_id, _ in rows]
    tokenized = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized, train_mask)
        if is_train
        for token in tokens
    )
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            not is_train,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (round(sum(math.log10((counts[token] + 1) / total) for token in tokens), 5),)
        for (doc_id, _), tokens, is_train in zip(rows, tokenized, train_mask)
    ]
    is_odd = F.pmod("doc_id", F.lit(2)) == 1
    actual = score_documents(
        documents(spark, rows), is_odd, shard_bytes=40_000
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 5)) for row in actual) == Counter(
        expected
    )
    assert all(
        -math.inf < row.score < 0 and row.bits < row.mixer_bits + 2.001
        for row in actual
    )


def test_scores_distinguish_texts_and_are_independent_of_other_held_out_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("hustings.llm.census.FAN_OUT", 3)
    train_rows = [(n, generate_text(n, 300)) for n in range(30)]
    in_domain = generate_text(40, 300)
    held_out = [
        (100, in_domain),
        (101, in_domain.upper()),
        (102, in_domain[::-1]),
        (103, ""),
    ]

    def compute_scores(rows, n_partitions):
        docs_df = documents(spark, rows).repartition(n_partitions, "doc_id")
        scored_df = score_documents(docs_df, F.col("doc_id") < 100)
        return dict(scored_df.select("doc_id", "bits_per_byte").collect())

    scores = compute_scores(train_rows + held_out, 5)
    assert scores[100] == scores[101] < 2 and scores[102] > 5
    assert compute_scores(train_rows + held_out[:1], 1)[100] == pytest.approx(
        scores[100], rel=1e-6
    )


def test_empty_training_set_and_empty_input(spark):
    actual = score_documents(
        documents(spark, [(1, generate_text(1, 40))]), F.lit(False)
    ).first()
    assert (actual.n_known, actual.train_tokens, actual.base_score) == (0, 0, 0)
    assert actual.bits_per_byte == pytest.approx(8)
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_one_seventh_of_documents_are_held_out(spark, small_data):
    actual = document_scores(spark, small_data).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 7 == 2) for row in actual)
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 3
