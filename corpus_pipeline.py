"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.jaccard import drop_near_duplicates
from hustings.llm.language import UNDETERMINED, fit_language_model, identify_languages
from hustings.llm.packing import pack
from hustings.llm.repeats import remove_duplicate_substrings
from hustings.llm.storage import read_table, materialize_and_clean_up
from hustings.llm.tokenizing import vocabulary_file
from hustings.session import build_session

MIN_KNOWN_LANGUAGE_SHARE = 0.65
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the ``lang`` labels and keep documents mostly in any mix of those languages.

    Drops null texts, texts without letters and unknown languages. A document's own label, if any,
    is not used to filter it. If no document is labelled, all texts with letters are kept.
    """
    model = fit_language_model(docs)
    known_languages = F.filter("mixture", lambda x: x["lang"] != UNDETERMINED)
    known_share = F.aggregate(
        known_languages, F.lit(0.0), lambda acc, x: acc + x["share"]
    )
    is_known = known_share >= MIN_KNOWN_LANGUAGE_SHARE
    has_letters = F.size("mixture") > 0
    filtered = identify_languages(docs, model).where(
        is_known if model.languages else has_letters
    )
    return filtered.select("doc.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one document per group: that with the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence.

    A shortened document has its ``n_chars`` recomputed, or is dropped if all its text is
    duplicated. Other documents, including null and empty texts, pass through unchanged.
    """
    has_duplicates = F.size("spans") > 0
    text = F.col("kept_text")
    deduped_doc = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.char_length(text).cast(docs.schema["n_chars"].dataType)
        deduped_doc = deduped_doc.withField("n_chars", n_chars)
    return (
        remove_duplicate_substrings(docs)
        .where(
            ~F.exists(
                "spans", lambda span: span["end"] - span["start"] == F.col("n_bytes")
            )
        )
        .select(
            F.when(has_duplicates, deduped_doc).otherwise(F.col("doc")).alias("doc")
        )
        .select("doc.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each assigned a position in a 2,048-token sequence."""
    return pack(docs, vocabulary_file(TOKENIZER), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_near_copy),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed chunks to a new directory."""
    parser = argparse.ArgumentParser(
        description="Pack documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
