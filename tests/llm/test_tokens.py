"""Tests for tokenization, token counting and binary token files."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from fareguard.llm import jobs
from fareguard.llm.rans import PRECISION_BITS, CorruptBlockError, FrequencyTable
from fareguard.llm.token_counts import PieceCounter, WordPieces
from fareguard.llm.token_files import read_token_files, write_token_files
from fareguard.llm.tokenizing import DocumentTokenizer, get_tokenizer_path
from tests.llm.corpora import (
    age,
    token_checksum,
    create_dataframe,
    huge_text,
    make_edge_case_documents,
    random_text,
    read_table_rows,
    reference_token_ids,
    words,
    write_table,
)
from tests.support import assert_same_rows, get_physical_plan

FRAGMENTS = [
    *" \n\t\r.,'séÉß1Σİж中\u00a0\u2003\u0301\x1c\x85\U0001f600",
    "  ",
    "the",
    " the",
    "'ll",
    "<|endoftext|>",
]
TOKENIZERS = {
    name: DocumentTokenizer.from_file(get_tokenizer_path(name))
    for name in (jobs.PACKING_TOKENIZER, jobs.STORAGE_TOKENIZER)
}


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def count_greedy_tokens(word, vocabulary):
    """Count tokens by brute-force longest-match-first search, returning 0 if the word cannot be tokenized."""
    pieces, count = vocabulary.starting, 0
    while word:
        size = next(
            (
                size
                for size in range(min(len(word), 40), 0, -1)
                if word[:size] in pieces
            ),
            0,
        )
        if not size:
            return 0
        word, pieces, count = word[size:], vocabulary.continuing, count + 1
    return count


@pytest.mark.parametrize("name", TOKENIZERS)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        max_size=6,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(TOKENIZERS[name], texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_low_code_points_match_reference_tokenizer(name):
    texts = [f"xy a{char}{char}. {char}a\n{char}, z" for char in map(chr, range(0x600))]
    assert encode_texts(TOKENIZERS[name], texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_encodes_full_text_when_tokens_span_words():
    vocabulary = {
        piece: token_id
        for token_id, piece in enumerate(["?", "o", "f", " ", "t", "of", "of ", "of t"])
    }
    tokenizer = Tokenizer(
        models.BPE(vocabulary, [("o", "f"), ("of", " "), ("of ", "t")], unk_token="?")
    )
    assert encode_texts(
        DocumentTokenizer(tokenizer.to_str(), end_id=70_000), ["of t of"]
    ) == [[7, 3, 5, 70_000]]


@given(
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.data(),
)
@settings(deadline=None, database=None, max_examples=300)
def test_piece_counter_matches_greedy_reference(starting, continuing, data):
    vocabulary = WordPieces(frozenset(starting), frozenset(continuing))
    counter = PieceCounter(vocabulary)
    for word in data.draw(st.lists(st.text("ab", max_size=12), max_size=20)):
        assert counter.count(word) == count_greedy_tokens(word, vocabulary)


def test_token_counts_match_wordpiece_tokenizer(spark, tiny_dir, tmp_path):
    pieces = WordPieces.from_file(get_tokenizer_path(jobs.COUNTING_VOCABULARY))
    vocabulary = [
        "[UNK]",
        *(p for p in pieces.starting if not p.startswith("#")),
        *(f"##{p}" for p in pieces.continuing),
    ]
    (tmp_path / "vocab.txt").write_text(
        "\n".join(piece for piece in vocabulary if "\r" not in piece)
    )
    tokenizer = Tokenizer(
        models.WordPiece(
            {p: n for n, p in enumerate(vocabulary)}, max_input_chars_per_word=10**6
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    rows = [
        (doc_id, text.replace("#", "%"))
        for doc_id, text in read_table_rows(tiny_dir, "documents")
    ]
    counts_df = jobs.word_piece_counts(
        spark, write_table(tmp_path, "documents", rows), f"{tmp_path}/vocab.txt"
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens").collect(),
        [(i, len(tokenizer.encode(t))) for i, t in rows],
    )


def test_counts_tokens_in_edge_case_documents(spark, tmp_path):
    pieces = WordPieces.from_file(get_tokenizer_path(jobs.COUNTING_VOCABULARY))
    expected = []
    rows = [*make_edge_case_documents(), (1, huge_text())]
    for doc_id, text in rows:
        counts_by_word = {
            word: count_greedy_tokens(word, pieces) for word in set(words(text))
        }
        counts = [counts_by_word[word] for word in words(text)]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    data_dir = write_table(tmp_path, "documents", rows)
    assert_same_rows(jobs.word_piece_counts(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 262_144, 600_001])
def test_rans_round_trips_and_compresses_near_entropy(count):
    ids = np.random.default_rng(count).zipf(1.4, count) % 50_000
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    encoded = table.encode(ids)
    assert table.frequencies.sum() == 2**PRECISION_BITS
    assert np.array_equal(table.decode(encoded), ids)
    assert np.array_equal(table.decode(encoded, count - 1, count), ids[-1:])
    assert 32 * len(encoded.words) <= -1.02 * np.log2(counts[ids] / count).sum()


def test_segment_decodes_from_checkpoint_when_another_is_corrupt():
    ids = np.random.default_rng(0).integers(100, size=600_000)
    table = FrequencyTable.from_counts(np.bincount(ids))
    encoded = table.encode(ids)
    encoded.words[10] ^= 1
    assert np.array_equal(table.decode(encoded, 300_000, 590_000), ids[300_000:590_000])
    with pytest.raises(CorruptBlockError, match="Segment 0"):
        table.decode(encoded)
    with pytest.raises(ValueError, match="no slot"):
        FrequencyTable.from_counts(np.array([5, 0])).encode(np.array([1]))


def test_edge_case_documents_round_trip_in_id_order(spark, tiny_dir, tmp_path):
    rows = [
        *read_table_rows(tiny_dir, "documents"),
        *make_edge_case_documents(),
        (8000, huge_text()),
    ]
    actual = (
        jobs.stored_tokens(spark, write_table(tmp_path, "documents", rows))
        .orderBy("start")
        .collect()
    )
    expected = [
        (doc_id, reference_token_ids(jobs.STORAGE_TOKENIZER, text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row[0], *row[2:]) for row in actual],
        [(doc_id, len(ids), token_checksum(ids)) for doc_id, ids in expected],
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=age
    )
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_range_read_skips_corrupt_file_and_full_read_fails_checksum(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id, 200)) for doc_id in range(300)]
    token_dir = f"{tmp_path}/token files"
    documents_df = create_dataframe(spark, tmp_path, rows)
    tokenizer = TOKENIZERS[jobs.STORAGE_TOKENIZER]
    index = (
        write_token_files(documents_df, tokenizer, token_dir, block_tokens=5000)
        .orderBy("start")
        .collect()
    )
    assert len(index) > len({block.file for block in index}) > 1
    assert sum(block.bytes for block in index) < 1.2 * sum(
        block.tokens for block in index
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, tokenizer, token_dir)

    # Deliberately corrupt the first file.
    corrupt_path = tmp_path / "token files" / index[0].file
    corrupt_path.write_bytes(
        bytes(
            byte ^ (offset == 900)
            for offset, byte in enumerate(corrupt_path.read_bytes())
        )
    )
    range_rows = read_token_files(spark, token_dir, (250, 260)).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in range_rows}
    assert actual == {
        doc_id: reference_token_ids(jobs.STORAGE_TOKENIZER, text)
        for doc_id, text in rows[250:261]
    }
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, token_dir).collect()
