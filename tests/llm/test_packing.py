import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from axlework.errors import DataError
from axlework.execution import create_local_df
from axlework.llm import queries
from axlework.llm.packing import PackingPlan, assemble_sequences, pack_pieces
from axlework.llm.tasks import resolve_vocabulary_path
from axlework.llm.tokenizing import tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_texts,
)


def reference_packed_lengths(lengths, capacity):
    """Return sorted sequence lengths after pairing large pieces and packing the rest with best-fit decreasing."""
    large_pieces = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_pieces:
        bins.append(large_pieces.pop())
        if paired_length := max(
            (length for length in large_pieces if bins[-1] + length <= capacity),
            default=0,
        ):
            large_pieces.remove(paired_length)
            bins[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (used for used in bins if used + length <= capacity), default=0
        ):
            bins.remove(best_fit)
        bins.append(best_fit + length)
    return sorted(bins)


def get_validated_sequence_lengths(placements):
    """Return sorted sequence lengths, asserting that each sequence's pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


@pytest.mark.parametrize("seed", range(60))
def test_histogram_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 3, 12, 30, 100])
    length_pool = rng.choices(range(1, capacity + 1), k=rng.randint(1, 30))
    lengths = rng.choices(length_pool, k=rng.randint(0, 300))
    placements = PackingPlan(Counter(lengths), capacity).placements
    ranks = sorted(
        (run.length, rank)
        for run in placements
        for rank in range(run.first_rank, run.end_rank)
    )
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    piece_placements = [
        (
            run.first_sequence + n // run.each,
            run.offset + n % run.each * run.length,
            run.length,
        )
        for run in placements
        for n in range(run.end_rank - run.first_rank)
    ]
    assert get_validated_sequence_lengths(piece_placements) == reference_packed_lengths(
        lengths, capacity
    )


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(0)
    plan = PackingPlan(
        {length: rng.randint(1, 10**10) for length in range(1, 2049)}, 2048
    )
    assert len(plan.placements) < 5 * 2048


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_and_duplicate_documents_round_trip_through_packing(
    spark, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        "| x | y",
        *(generate_text(n, n) for n in range(80)),
        "twice",
        "twice",
    ]
    ids = [*range(len(texts) - 2), None, None]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts, ids),
        resolve_vocabulary_path(vocabulary),
        128,
        0,
    )
    actual = []
    for sequence in assemble_sequences(
        pack_pieces(pieces_df.selectExpr("*", "'mine' as rank", "7 as offset"), 128)
    ).collect():
        tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(tokens) == sequence.length <= 128
        actual += [
            (p.doc_id, p.piece, *tokens[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    expected = []
    for doc_id, text in zip(ids, texts):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 128, *tokens[start : start + 128])
            for start in range(0, len(tokens), 128)
        ]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark):
    assert queries.plan_sequences(make_documents_df(spark, [])).count() == 0
    for length in (None, 0, 9):
        with pytest.raises(DataError):
            pack_pieces(
                create_local_df(
                    spark, [(1, 0, length)], "doc_id long, piece int, length long"
                ),
                8,
            )


def test_packed_pieces_query_matches_reference_tokenizer_with_minimal_padding(
    spark, medium
):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_VOCABULARY))
    expected = []
    for doc_id, text in read_texts(medium).items():
        tokens = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(tokens), 2048):
            piece = tokens[start : start + 2048]
            expected.append(
                (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
            )
    rows = queries.packed_pieces(spark, medium).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = get_validated_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert lengths == reference_packed_lengths([row.length for row in rows], 2048)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)
