from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from axlework.llm import queries, token_counts
from axlework.llm.tasks import resolve_vocabulary_path
from axlework.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    count_prefix_tokens,
    tokens_in_prefix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_texts,
)
from tests.support import assert_same_rows, collect_tuples

FRAGMENTS = [*" ▁\n\r;a=é語🜁1", "  ", "aa", "----", "the", "re", "ing", "tion", "Th"]
WORD_BOUNDARY_FRAGMENTS = [
    *FRAGMENTS,
    *"'.ls\t\xa0\x1c\u2028",
    "'re",
    "'ll",
    "\n\n",
    "<|",
    "<|endoftext|>",
]
BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def model_path():
    return resolve_vocabulary_path(queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(library):
    return PrefixCounter(library.serialized_model_proto())


@pytest.fixture(scope="module")
def byte_level():
    tokenizer_json = Path(resolve_vocabulary_path(BYTE_BPE_FILE)).read_bytes()
    return token_counts.BytePrefixCounter(tokenizer_json), Tokenizer.from_buffer(
        tokenizer_json
    )


def reference_prefix_token_counts(library, text):
    return [len(library.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    strategies.text(max_size=40)
    | strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=40).map("".join)
)
def test_prefix_counts_match_sentencepiece(counter, library, text):
    assert counter.counts(text).tolist() == reference_prefix_token_counts(library, text)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    strategies.text(max_size=40)
    | strategies.lists(
        strategies.sampled_from(WORD_BOUNDARY_FRAGMENTS), max_size=40
    ).map("".join)
)
def test_prefix_counts_match_byte_level_bpe(byte_level, text):
    counter, library = byte_level
    assert counter.counts(text).tolist() == reference_prefix_token_counts(library, text)


def test_json_vocabulary_counts_edge_case_texts_and_rejects_normalizers(
    spark, byte_level
):
    _, library = byte_level
    counts_df = count_prefix_tokens(
        make_documents_df(spark, EDGE_CASE_TEXTS),
        resolve_vocabulary_path(BYTE_BPE_FILE),
    ).select("doc_id", "n_tokens")
    assert sorted(collect_tuples(counts_df)) == [
        (n, len(library.encode(text or ""))) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    with pytest.raises(ValueError):
        token_counts.BytePrefixCounter(
            Path(resolve_vocabulary_path(queries.PACKING_VOCABULARY)).read_bytes()
        )


def test_long_runs_are_counted_correctly_under_cache_eviction(
    counter, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MAX_FRONTIERS", 5)
    monkeypatch.setattr(token_counts, "_CHARACTERS_AT_ONCE", 7)
    for text in (
        " " * 70 + "x",
        "a" * 200,
        "=" * 150,
        generate_text(1).replace(" ", ""),
    ):
        assert counter.counts(text).tolist() == reference_prefix_token_counts(
            library, text
        )


def test_counts_edge_case_and_duplicate_rows_without_truncation(
    spark, model_path, library
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    counts_df = count_prefix_tokens(make_documents_df(spark, texts, ids), model_path)
    non_null_texts = [text or "" for text in texts]
    expected = [
        (n, len(text.encode()), len(library.encode(text)), len(text) + 1)
        for n, text in zip(ids, non_null_texts)
    ]
    assert_same_rows(
        collect_tuples(
            counts_df.selectExpr("doc_id", "n_bytes", "n_tokens", "size(prefix_tokens)")
        ),
        expected,
    )
    assert count_prefix_tokens(make_documents_df(spark, []), model_path).count() == 0


def test_prefix_lookups_handle_non_monotonic_counts(spark, model_path, library):
    text = "The international 🜁 understanding of everything"
    counts = reference_prefix_token_counts(library, text)
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(
        make_documents_df(spark, [text]), model_path
    ).selectExpr("*", "explode(sequence(0, 60)) as n")
    lookup_cols = (
        lookup("prefix_tokens", counts_df.n)
        for lookup in (longest_prefix_within, tokens_in_prefix)
    )
    result_df = counts_df.select("n", *lookup_cols)
    for n, prefix_length, token_count in collect_tuples(result_df):
        assert prefix_length == max(
            end for end, count in enumerate(counts) if count <= n
        )
        assert token_count == len(library.encode(text[:n]))


def test_document_tokens_query_matches_sentencepiece(spark, medium, library):
    texts = read_texts(medium)
    rows = queries.document_tokens(spark, medium).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.over_limit for row in rows
    )
    for row in rows:
        text = texts[row.doc_id]
        token_count = len(library.encode(text))
        assert row[1:4] == (len(text.encode()), token_count, token_count > 4096)
        assert len(library.encode(text[: row.fitting_chars])) == min(token_count, 4096)
