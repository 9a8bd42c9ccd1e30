"""Test the encoder, decoder and token counter against the ``tokenizers`` reference library."""

import json
import random
import struct
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from driptide.llm import bpe, queries
from driptide.llm.token_counts import TokenCounter, count_tokens
from driptide.llm.transducers import prefix_scan
from driptide.llm.vocabulary import Vocabulary, bytes_to_unicode, read_tokenizer
from driptide.sources.tables import from_rows
from tests.llm.texts import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    make_documents_df,
    read_stored_rows,
    sort_canonically,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
FRAGMENTS = [
    *"  \n\t'''srtelvmdaA1.é\xa0İΣ😀",
    "the",
    "ing",
    "<|endoftext|>",
    "=" * 9,
    "</w>",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@cache
def built(kind, name, **options):
    return kind(read_tokenizer(None, name), **options)


def expected_ids(name, text):
    return (
        built(Tokenizer.from_str, name).encode(text or "", add_special_tokens=False).ids
    )


def expected_text(name, ids):
    return built(Tokenizer.from_str, name).decode(ids, skip_special_tokens=False)


def generate_edge_case_texts():
    """Return edge-case texts, long random words and a broad sample of Unicode characters in context."""
    rng = random.Random(1)
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 11),
        *range(0xE000, 0x34000, 37),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(alphabet, k=5000))
            for alphabet in ("ab", "etaoin", "01", "-=*", "é日")
        ),
        *(f"a{c}{c} {c}1 {c}'s{c}. {c}" for c in map(chr, code_points)),
    ]


@parametrize_tokenizers
def test_encoding_and_decoding_match_reference_on_edge_cases(name):
    texts = generate_edge_case_texts()
    ids = built(bpe.Encoder, name).encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(name, text) for text in texts]
    decoded = built(bpe.Decoder, name).decode(ids)
    assert decoded.to_pylist() == [expected_text(name, row) for row in ids.to_pylist()]


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 3, "max_transitions": 2000}])
def test_edge_case_token_counts_match_reference_regardless_of_chunking(options):
    texts = generate_edge_case_texts()
    counts = built(TokenCounter, BYTE_TOKENIZER, **options).count(pa.array(texts))
    assert counts.tolist() == [
        len(expected_ids(BYTE_TOKENIZER, text)) for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_encoding_and_token_counts_match_reference_on_arbitrary_text(texts):
    for name in (WORD_TOKENIZER, BYTE_TOKENIZER):
        expected = [expected_ids(name, text) for text in texts]
        assert built(bpe.Encoder, name).encode(pa.array(texts)).to_pylist() == expected
    counts = built(TokenCounter, BYTE_TOKENIZER, chunk_bytes=5).count(pa.array(texts))
    assert counts.tolist() == list(map(len, expected))


def test_encoder_backtracks_from_longest_match_and_skips_unreachable_tokens():
    merges = [["b", "c"], ["a", "b"], ["ab", "c"]]
    token_strings = [*bytes_to_unicode(), *map("".join, merges)]
    vocab = {token: token_id for token_id, token in enumerate(token_strings)}
    model = {
        "type": "BPE",
        "end_of_word_suffix": None,
        "vocab": vocab,
        "merges": merges,
    }
    vocabulary = Vocabulary(json.dumps({"model": model, "added_tokens": []}))
    token_ids = bpe.BacktrackingEncoder(vocabulary).tokens("ababc")
    assert [vocabulary.spellings[token_id] for token_id in token_ids] == [
        "ab",
        "a",
        "bc",
    ]


@pytest.mark.parametrize("n_chunks", [1, 2, 7, 64])
def test_prefix_scan_matches_sequential_execution(n_chunks):
    exit_states, counts = np.random.default_rng(1).integers(0, 5, (2, n_chunks, 5))
    states, totals = np.arange(5), 0
    for chunk, composed in enumerate(zip(*prefix_scan(exit_states, counts))):
        states, totals = exit_states[chunk, states], totals + counts[chunk, states]
        assert np.array_equal(composed, [states, totals])


def test_counter_rejects_tokenizer_without_byte_level_pattern():
    with pytest.raises(ValueError, match="byte-level pattern"):
        built(TokenCounter, WORD_TOKENIZER)


def test_edge_case_rows_round_trip_and_preserve_extra_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (1, "a long text. " * 200_000),
    ]
    extra_columns = {
        name: lit("old") for name in ("c1", "a.b", "N_TOKENS", "token_ids", "decoded")
    }
    docs_df = make_documents_df(spark, rows).withColumns(extra_columns)
    result_df = bpe.decode(bpe.encode(docs_df, BYTE_TOKENIZER), BYTE_TOKENIZER)
    assert result_df.columns == [
        "doc_id",
        "text",
        "c1",
        "a.b",
        "token_ids",
        "n_tokens",
        "decoded",
    ]
    assert sort_canonically(result_df.select("doc_id", "decoded")) == sort_canonically(
        (doc_id, text or "") for doc_id, text in rows
    )
    counts_df = count_tokens(docs_df, BYTE_TOKENIZER).select("doc_id", "c1", "n_tokens")
    assert sort_canonically(counts_df) == sort_canonically(
        result_df.select(*counts_df.columns)
    )


def test_decoder_skips_null_and_unknown_ids(spark):
    rows = [(None,), ([],), ([320, None, -4, 10**6, 321],)]
    token_ids_df = from_rows(spark, rows, "token_ids array<int>")
    decoded_df = bpe.decode(token_ids_df, WORD_TOKENIZER).select("decoded")
    assert sort_canonically(decoded_df) == [("",), ("",), ("a</w> b</w>",)]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        bpe.decode(bpe.encode(docs_df, WORD_TOKENIZER), WORD_TOKENIZER).collect() == []
    )
    assert count_tokens(docs_df, BYTE_TOKENIZER).collect() == []


def test_reports_match_reference(spark, small_dir):
    expected_round_trip, expected_lengths = [], []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = expected_ids(WORD_TOKENIZER, text)
        n_tokens = len(expected_ids(BYTE_TOKENIZER, text))
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            expected_text(WORD_TOKENIZER, ids).encode(),
        )
        expected_round_trip.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
        expected_lengths.append((doc_id, len(text.encode()), n_tokens, n_tokens > 1024))
    assert sort_canonically(
        queries.bpe_round_trip(spark, small_dir)
    ) == sort_canonically(expected_round_trip)
    assert sort_canonically(
        queries.token_lengths(spark, small_dir)
    ) == sort_canonically(expected_lengths)
