"""Test that when a task fails while writing its own files, only the retry's output is used."""

from contextlib import contextmanager
from pathlib import Path

from pyspark import TaskContext

from hustings.llm.storage import create_file
from hustings.llm.token_files import read_documents, write_token_files
from hustings.llm.tokenizing import vocabulary_file
from hustings.llm.warc import read_records, write_archives
from tests.llm.corpus import documents, generate_text
from tests.llm.test_tokens import BYTE_PAIRS, encode_with_reference_tokenizer

ROWS = [(n, generate_text(n, 40)) for n in range(30)]


def fail_first_attempts(monkeypatch, module):
    @contextmanager
    def create_and_fail(path):
        with create_file(path) as file:
            yield file
            if TaskContext.get().attemptNumber() == 0:
                # Simulate a partial write followed by a task failure.
                file.write(b"half a record")
                raise OSError("made-up loss of a task")

    monkeypatch.setattr(f"hustings.llm.{module}.create_file", create_and_fail)


def test_archives_contain_each_page_once_after_retry(spark, out_dir, monkeypatch):
    fail_first_attempts(monkeypatch, "warc")
    pages_df = documents(spark, ROWS).selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html"
    )
    index_df = write_archives(pages_df, out_dir)
    actual = read_records(index_df, out_dir).collect()
    assert sorted((row.page_id, row.payload.decode()) for row in actual) == ROWS
    assert (
        len(list(Path(out_dir).glob("*.warc.gz")))
        == 2 * index_df.select("file").distinct().count()
    )


def test_token_files_contain_each_document_once_in_order_after_retry(
    spark, out_dir, monkeypatch
):
    fail_first_attempts(monkeypatch, "token_files")
    write_token_files(
        documents(spark, ROWS), out_dir, vocabulary_file(BYTE_PAIRS), end_id=0
    )
    actual = read_documents(spark, out_dir).orderBy("start").collect()
    assert [row.ids for row in actual] == encode_with_reference_tokenizer(
        BYTE_PAIRS, [text for _, text in ROWS], 0
    )
    assert actual[-1].start == sum(row.n_tokens for row in actual[:-1])
    n_manifest_files = (
        spark.read.parquet(f"{out_dir}/manifest").select("file").distinct().count()
    )
    assert len(list(Path(out_dir).glob("*.repair"))) == 2 * n_manifest_files
