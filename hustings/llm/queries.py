"""Queries that run each operator on a full table in a data directory and summarise the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm import nearest, search
from hustings.llm.jaccard import similar_documents
from hustings.llm.language import fit_language_model, identify_languages
from hustings.llm.packing import pack
from hustings.llm.repeats import remove_duplicate_substrings
from hustings.llm.scoring import score_documents
from hustings.llm.sentence_pieces import PieceModel, encode_documents
from hustings.llm.storage import read_table
from hustings.llm.token_files import read_documents, write_token_files
from hustings.llm.tokenizing import vocabulary_file
from hustings.llm.warc import summarize_payloads, read_records, write_archives
from hustings.runtime import new_temp_path, repartition_to_cores


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with models trained on six sevenths of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), ~_in_fold(2, of=7))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first occurrence of each 100-byte substring and report removals per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and group (Jaccard >= 0.8 on 5-word shingles)."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for every 50th vector, with the sample recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    index = nearest.build_index(vectors)
    settings = nearest.tune_probing(index, queries, k=5)
    hits = nearest.search(index, queries, 5, settings)
    return hits.withColumn(
        "sample_recall", F.lit(settings.measured_recall).cast("double")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarise how each page is stored."""
    output_dir = _create_temp_folder(spark, "archives")
    index = write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return summarize_payloads(read_records(index, output_dir))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and report whether the ids decode to its text."""
    model = PieceModel.load(vocabulary_file("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(repartition_to_cores(docs), model, verify=True)
    return encoded.select(
        "doc_id", F.array_size("ids").alias("n_tokens"), "round_trip", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    return pack(
        repartition_to_cores(docs), vocabulary_file("word_bpe_49k.json"), end_id=1
    ).drop("ids")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read back each document's location."""
    output_dir = _create_temp_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, vocabulary_file("byte_bpe_50k.json"), end_id=0)
    return read_documents(spark, output_dir, with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share, training on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_language_model(docs.where(~held_out))
    predictions = identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    )
    return predictions.select(
        "doc.doc_id",
        "doc.held_out",
        "lang_pred",
        "score",
        F.size("mixture").alias("n_languages"),
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches, using the full text of every 100th document as a query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.where(F.col("doc_id") % 100 == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return search.search(search.build_index(docs), queries, k=10)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    temp_dir = new_temp_path(spark, purpose)
    (temp_dir / "_about.json").write_json({"purpose": purpose})
    temp_dir.discard_on_exit()
    return str(temp_dir)
