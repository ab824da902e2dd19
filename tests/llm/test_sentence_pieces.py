"""Test Viterbi encoding against ``sentencepiece``, and decoding against the original text."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm.queries import sentence_piece_ids
from hustings.llm.sentence_pieces import PieceModel, decode_documents, encode_documents
from hustings.llm.storage import read_table
from hustings.llm.tokenizing import vocabulary_file
from hustings.runtime import create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_documents

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n=-.a0é語🫠▁",
    " " * 7,
    "====",
    "aaa",
    "the",
    " inter",
    "ation",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_file(MODEL))


def assert_matches_sentencepiece(model, fragments):
    encode = model.encoder()

    @settings(deadline=None, max_examples=80)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=20).map("".join), min_size=1
        )
    )
    def check(texts):
        ids = encode(pa.array(texts))
        assert ids.to_pylist() == [model.processor.encode(text) for text in texts]
        assert model.decode(ids).to_pylist() == [
            text.replace("▁", " ") for text in texts
        ]

    check()


def test_bpe_ids_match_sentencepiece(model):
    assert_matches_sentencepiece(model, FRAGMENTS)


def test_concatenated_piece_pairs_match_sentencepiece(model):
    pieces = model.processor.id_to_piece(list(range(259, len(model.processor))))
    texts = [a + b.lstrip("▁") for a, b in zip(pieces, pieces[7::-1] + pieces[:7:-1])]
    assert model.encoder()(pa.array(texts)).to_pylist() == model.processor.encode(texts)


def test_unigram_ids_match_sentencepiece(tmp_path):
    # Build a synthetic model by changing the model type from 2 (BPE) to 1 (unigram). Rescale the
    # whitespace scores to match the other pieces, since -1e9 would dominate every other score.
    model_bytes = Path(vocabulary_file(MODEL)).read_bytes()
    model_bytes = model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -3e4))
    head, _, tail = model_bytes.rpartition(b"\x18\x02\x20")
    (tmp_path / "unigram.model").write_bytes(head + b"\x18\x01\x20" + tail)
    model = PieceModel.load(str(tmp_path / "unigram.model"))
    texts = [
        "internationalisation of thingamajigs",
        "the a🫠🫠b sensé",
        "x====y aaaaaaa",
    ]
    assert model.table.halves is None
    assert model.encoder()(pa.array(texts)).to_pylist() == model.processor.encode(texts)


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, "ab" * 240),
        (2, "ab" * 100_000 + "   " + "é" * 600),
    ]
    encoded_df = encode_documents(documents(spark, rows), model)
    expected = [
        None if text is None else model.processor.encode(text) for _, text in rows
    ]
    assert [row.ids for row in encoded_df.collect()] == expected
    assert list(map(tuple, decode_documents(encoded_df, model).collect())) == rows


def test_decode_handles_invalid_ids_and_empty_input(spark, model):
    encoded_df = create_small_dataframe(
        spark, [(1, [1, 272, None, -4, 10**6, 2])], "doc_id long, ids array<int>"
    )
    assert decode_documents(encoded_df, model).first().text == model.processor.decode(
        [272, 0, 0, 0]
    )
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )


def test_full_table_round_trips_and_matches_sentencepiece(spark, small_data, model):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    actual = sentence_piece_ids(spark, small_data).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.round_trip and row.ids == model.processor.encode(texts[row.doc_id])
