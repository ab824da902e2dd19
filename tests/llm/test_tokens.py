"""Test cached tokenization, packing and token files against the reference tokenizer on full texts."""

from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from hustings.llm.grammar import MIN_PAIR_FREQUENCY, compress
from hustings.llm.packing import assemble_sequences, compute_piece_lengths, pack
from hustings.llm.queries import packed_pieces, token_file_documents
from hustings.llm.storage import read_table
from hustings.llm.token_files import (
    Shard,
    read_documents,
    read_range,
    write_token_files,
)
from hustings.llm.tokenizing import DocumentEncoder, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)

BYTE_PAIRS = "byte_bpe_50k.json"
WORD_PAIRS = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t  　\x85\x1c.,'0aÉà́Σ語", " the", "'s", "<|endoftext|>"]


def encode_with_reference_tokenizer(vocab_name, texts, end_id):
    tokenizer = Tokenizer.from_file(vocabulary_file(vocab_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def compute_checksum(ids):
    return crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "name", [BYTE_PAIRS, WORD_PAIRS, "with a space before every text"]
)
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("hustings.llm.tokenizing.CACHE_BYTES", 2_000)
    tokenizer = Tokenizer.from_file(
        vocabulary_file(name if name.endswith("json") else BYTE_PAIRS)
    )
    if not name.endswith("json"):
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = DocumentEncoder(tokenizer.to_str(), end_id=7)

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
        )
    )
    def check(generated_texts):
        texts = generated_texts + EDGE_CASE_TEXTS
        ids, offsets = encoder.encode(pa.array(texts))
        encodings = (
            tokenizer.encode(text or "", add_special_tokens=False) for text in texts
        )
        expected = [[*encoding.ids, 7] for encoding in encodings]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    check()


def test_documents_are_split_into_slot_sized_pieces():
    rows, lengths = compute_piece_lengths(
        np.array([1300, 2048, 4100, 1000, 90]), 2048, 12, slack=0.03
    )
    assert rows.tolist() == [0, 0, 0, 1, 2, 2, 2, 3, 4]
    assert lengths.tolist() == [1024, 256, 20, 2048, 2048, 2048, 4, 1000, 90]


@pytest.mark.parametrize(("capacity", "slack"), [(2048, 0.03), (100, 1), (1, 0)])
def test_every_token_is_packed_once_without_gaps(spark, capacity, slack):
    rows = [(n, generate_text(n, n * 7 % 500)) for n in range(min(capacity + 3, 150))]
    rows += make_edge_case_documents() * (capacity > 1)
    pieces_df = pack(
        documents(spark, rows), vocabulary_file(WORD_PAIRS), 1, capacity, slack=slack
    )
    actual, sequences = Counter(), defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        assert (piece.length, piece.ids_crc32) == (
            len(piece.ids),
            compute_checksum(piece.ids),
        )
        assert piece.offset == sum(map(len, sequences[piece.sequence_id]))
        sequences[piece.sequence_id].append(piece.ids)
        indexed_ids = enumerate(piece.ids, piece.start)
        actual.update((piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_ids)
    reference = zip(
        rows, encode_with_reference_tokenizer(WORD_PAIRS, [text for _, text in rows], 1)
    )
    assert actual == Counter(
        (row[0], len(ids), *entry) for row, ids in reference for entry in enumerate(ids)
    )
    assert sorted(sequences) == list(range(len(sequences)))

    underfilled_counts = Counter()
    for pieces in sequences.values():
        (n_slots,) = {min(capacity // len(piece_ids), 12) for piece_ids in pieces}
        assert sum(map(len, pieces)) <= capacity
        underfilled_counts[n_slots] += n_slots < 12 and len(pieces) != n_slots
    assert max(underfilled_counts.values()) <= 1
    for row in assemble_sequences(pieces_df, pad_id=-1, capacity=capacity).collect():
        ids = sum(sequences[row.sequence_id], [])
        assert row.ids == ids + [-1] * (capacity - len(ids)) * (
            len(ids).bit_count() > 1
        )


def test_padding_overhead_is_low_on_full_table(spark, medium_data):
    sizes = (
        packed_pieces(spark, medium_data).groupBy("sequence_id").sum("length").collect()
    )
    assert 0.97 * 2048 < np.mean([size for _, size in sizes]) <= 2048


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_decodes_arbitrary_ranges(pattern, n_repeats, data):
    ids = np.array(pattern * n_repeats, np.int32)
    serialized = Shard(np.array([-1]), np.array([len(ids)]), compress(ids)).to_bytes()
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        Shard.from_bytes(serialized).grammar.decode(start, stop).tolist()
        == ids[start:stop].tolist()
    )


def test_repeated_patterns_compress_to_nested_rules():
    grammar = compress(np.tile(np.arange(64, dtype=np.int32), 500))
    assert (
        len(grammar.sequence) + len(grammar.rules) < 150 and grammar.lengths.max() >= 64
    )
    with pytest.raises(IndexError):
        grammar.decode(0, 32_001)


def test_short_repeated_passage_in_large_shard_compresses_to_one_rule():
    passage = np.arange(200)
    fillers = np.arange(200, 100_204).reshape(MIN_PAIR_FREQUENCY, -1)
    ids = np.concatenate([part for filler in fillers for part in (passage, filler)])
    grammar = compress(ids)
    assert len(grammar.sequence) == fillers.size + MIN_PAIR_FREQUENCY
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()


@given(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 12))
def test_no_frequent_pairs_remain_after_compression(pattern, n_repeats):
    symbols = "".join(
        map(chr, compress(np.array(pattern * n_repeats, np.int32)).sequence)
    )
    assert all(
        symbols.count(symbols[i : i + 2]) < MIN_PAIR_FREQUENCY
        for i in range(len(symbols) - 1)
    )


def test_token_files_round_trip_in_order(spark, tmp_path):
    rows = make_edge_case_documents() + [
        (n, generate_text(n, 80)) for n in reversed(range(100))
    ]
    token_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows), token_dir, vocabulary_file(BYTE_PAIRS), 0, 3_000
    )
    actual = read_documents(spark, token_dir).orderBy("start").collect()
    reference = zip(
        rows, encode_with_reference_tokenizer(BYTE_PAIRS, [text for _, text in rows], 0)
    )
    assert Counter((r.doc_id, *r.ids) for r in actual) == Counter(
        (r[0], *ids) for r, ids in reference
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    stream = []
    for row in actual:
        assert (row.start, row.n_tokens) == (len(stream), len(row.ids))
        assert row.ids_crc32 == compute_checksum(row.ids)
        stream += row.ids
    parts = read_range(spark, token_dir, 1_234, 9_876).orderBy("start").collect()
    assert sum((part.ids for part in parts), []) == stream[1_234:9_876]
    assert sum(
        path.stat().st_size for path in Path(token_dir).glob("*.repair")
    ) < 1.5 * len(stream)


def test_token_files_match_reference_on_full_table(spark, small_data):
    docs = read_table(spark, small_data, "documents").orderBy("doc_id").collect()
    expected_ids = encode_with_reference_tokenizer(
        BYTE_PAIRS, [doc.text for doc in docs], 0
    )
    actual = token_file_documents(spark, small_data).orderBy("start").collect()
    assert [(row.doc_id, row.ids_crc32) for row in actual] == [
        (doc.doc_id, compute_checksum(token_ids))
        for doc, token_ids in zip(docs, expected_ids)
    ]


def test_empty_input(spark, out_dir):
    assert pack(documents(spark, []), vocabulary_file(WORD_PAIRS), 1).collect() == []
    write_token_files(documents(spark, []), out_dir, vocabulary_file(BYTE_PAIRS), 0)
    assert read_documents(spark, out_dir).collect() == []
