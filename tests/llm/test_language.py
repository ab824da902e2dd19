"""Test language identification on held-out, mixed-language and edge-case texts."""

from zlib import crc32

import numpy as np
import pytest

from hustings.llm.language import (
    fit_language_model,
    fit_mixture_weights,
    identify_languages,
)
from hustings.llm.queries import document_languages
from hustings.llm.storage import read_table
from hustings.runtime import create_small_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 200, lang))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [(None, "unlabelled"), ("en", None), ("xx", "123")]
    return fit_language_model(create_small_dataframe(spark, rows, LABELLED_SCHEMA))


def predict_languages_by_id(spark, model, rows):
    predictions_df = identify_languages(documents(spark, rows), model)
    return {row.doc.doc_id: row for row in predictions_df.collect()}


def test_estimates_language_proportions_in_mixed_texts(spark, model):
    english, german, russian = (
        generate_text(50, 900, lang) for lang in ("en", "de", "ru")
    )
    texts = [
        english[:1400] + german[:600],
        russian[:1000].upper() + german[:600] + english[:400],
        f"{english} keit {english}",
        "語言識別" * 50,
    ]
    predictions = predict_languages_by_id(spark, model, list(enumerate(texts)))
    assert model.languages == ["de", "en", "ru"]
    assert dict(predictions[0].mixture) == pytest.approx(
        {"en": 0.7, "de": 0.3}, abs=0.02
    )
    assert dict(predictions[1].mixture) == pytest.approx(
        {"ru": 0.5, "de": 0.3, "en": 0.2}, abs=0.02
    )
    assert (predictions[1].lang_pred, predictions[1].score) == tuple(
        predictions[1].mixture[0]
    )
    assert dict(predictions[2].mixture) == {"en": 1}
    assert dict(predictions[3].mixture) == {"und": 1}
    assert predictions[3].lang_pred in model.languages and predictions[3].score == 0


def test_mixture_log_likelihood_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((2, 200)) ** [[4], [6]]
    grid = np.linspace(0, 1, 1001)[:, None]
    max_log_likelihood = (
        np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1]).sum(axis=1).max()
    )
    assert fit_mixture_weights(likelihoods, np.array([200]))[1] == pytest.approx(
        max_log_likelihood, abs=0.01
    )


def test_handles_edge_case_documents(spark, model):
    rows = [*make_edge_case_documents(), (1, "12 + ² = 😀")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [(row.doc.doc_id, row.doc.text) for row in predictions] == rows
    for row in predictions:
        has_letter = any(map(str.isalpha, row.doc.text or ""))
        assert (row.lang_pred != "und") == bool(row.mixture) == has_letter
        assert 0 <= row.score <= has_letter and row.doc.score == "extra"


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert predict_languages_by_id(spark, model, []) == {}
    predictions = predict_languages_by_id(
        spark,
        fit_language_model(create_small_dataframe(spark, [], LABELLED_SCHEMA)),
        [(1, "text")],
    )
    assert (predictions[1].lang_pred, predictions[1].score) == ("und", 0)


def test_held_out_accuracy(spark, medium_data):
    labels = dict(
        read_table(spark, medium_data, "documents").select("doc_id", "lang").collect()
    )
    predictions = document_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
