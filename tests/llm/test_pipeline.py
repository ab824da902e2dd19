"""Test pipeline stages on synthetic cases, and queries against their reference SQL where available."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hustings.llm import queries
from hustings.llm.storage import store
from hustings.runtime import create_small_dataframe
from hustings.statements import load_statement
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_near_duplicate,
    generate_text,
    run_cases_concurrently,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
QUERIES_WITH_SQL = (
    "near_duplicate_groups",
    "archived_pages",
    "best_matching_documents",
)


def test_each_stage_removes_expected_content(spark):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    valid_rows = [
        (n, generate_text(n + 100, 150, lang), lang)
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    valid_rows += [
        (20, original, "en"),
        (21, f"{generate_text(3, 99)} {passage}", None),
    ]
    valid_rows += [
        (22, f"{generate_text(4, 80)} {generate_text(5, 80, 'de')}", "de"),
        (23, generate_text(6, 30_000), "en"),
    ]
    valid_rows += [
        (None, generate_text(7, 50), "en"),
        (24, generate_text(10, 80) + generate_text(11, 70, "de"), "en"),
    ]
    rejected_rows = [(30, None, "en"), (31, "", None), (32, "12 34", "de")]
    rejected_rows += [(33, generate_text(8, 80, "ru"), None)]
    duplicate_rows = [
        (40, original, "en"),
        (41, make_near_duplicate(original, 1, 2), "en"),
        valid_rows[0],
    ]
    overlap_rows = [
        (50, f"{generate_text(9, 99)}|{passage}", "en"),
        (51, passage, "en"),
    ]
    docs_df = create_small_dataframe(
        spark,
        valid_rows + rejected_rows + duplicate_rows + overlap_rows,
        DOCUMENT_SCHEMA,
    ).coalesce(3)
    outputs = [
        with_conflicting_columns(
            docs_df.withColumn("n_chars", F.length("text").cast("long"))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(store(stage(spark, outputs[-1], "")))

    trimmed_row = (50, f"{generate_text(9, 99)}|", "en")
    for output_df, expected in zip(
        outputs[1:], [duplicate_rows + overlap_rows, overlap_rows, [trimmed_row]]
    ):
        rows = output_df.collect()
        assert output_df.dtypes == outputs[0].dtypes
        assert Counter(row[:3] for row in rows) == Counter(valid_rows + expected)
        assert all(row.n_chars == len(row.text) and row.doc == "extra" for row in rows)
    packed_rows = outputs[-1].where(F.col("start") == 0).collect()
    assert Counter(row.doc_id for row in packed_rows) == Counter(
        row[0] for row in [*valid_rows, trimmed_row]
    )


def test_language_filter_sums_proportions_of_known_languages(spark):
    def make_mixed_text(**word_counts):
        return " ".join(generate_text(50, n, lang) for lang, n in word_counts.items())

    valid_rows = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    valid_rows += [
        (20, make_mixed_text(en=80, de=80), None),
        (21, make_mixed_text(en=80, de=80, ru=40), None),
    ]
    rejected_rows = [
        (30, make_mixed_text(en=40, de=40, ru=80), None),
        (31, make_mixed_text(ru=80), None),
        (32, "12", None),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark,
        create_small_dataframe(spark, valid_rows + rejected_rows, DOCUMENT_SCHEMA),
        "",
    )
    assert sorted(map(tuple, filtered_df.collect())) == valid_rows


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark):
    docs_df = create_small_dataframe(
        spark, [(1, "text", None), (2, "12", None)], DOCUMENT_SCHEMA
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_handles_empty_input(spark, out_dir):
    create_small_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{out_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, out_dir).collect() == []


@pytest.fixture(scope="module")
def answered(spark, small_data):
    cases = {name: (getattr(queries, name),) for name in QUERIES_WITH_SQL}
    yield from run_cases_concurrently(
        lambda query: query(spark, small_data).toArrow(), **cases
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(answered, small_data, name):
    assert_same_rows(answered(name), run_sql(load_statement(name), small_data))
