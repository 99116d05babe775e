from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as parquet
import pytest

from axlework.execution import create_local_df
from axlework.llm import queries
from axlework.llm.hilbert import hilbert_keys
from axlework.llm.neighbours import CurveSettings, find_nearest_neighbours
from tests.support import assert_same_rows, collect_tuples

FEW_CURVES = CurveSettings(curves=4)


def make_vectors_df(spark, records):
    df = create_local_df(spark, records, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'mine' as id", "'mine' as vector", "'mine' as role")


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(((matrix - vectors[query_id]) ** 2).sum(axis=1))
        neighbour_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(neighbour_indices, 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {
        0: [1.0, 0.0],
        5: [1.0, 1.0],
        3: [1.0, -1.0],
        9: [1.0, 0.0],
        -2: [4.0, 4.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_vectors_df(
        spark,
        [*valid.items(), (5, valid[5]), (None, valid[0]), *enumerate(invalid, 20)],
    )
    assert_same_rows(
        collect_tuples(find_nearest_neighbours(vectors_df, vectors_df, 10, FEW_CURVES)),
        brute_force_knn(valid, valid, 10),
    )


def test_returns_no_neighbours_without_candidates_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert (
            find_nearest_neighbours(vectors_df, queries_df, 3, FEW_CURVES).count() == 0
        )


def test_narrow_window_has_high_recall_on_low_rank_vectors_regardless_of_page_size(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate((rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 32))).tolist())
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    settings = CurveSettings(curves=8, window=30)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    actual = collect_tuples(
        find_nearest_neighbours(vectors_df, queries_df, 10, settings)
    )
    assert recall(actual, brute_force_knn(vectors, range(0, 6000, 50), 10)) > 0.95
    assert_same_rows(
        collect_tuples(
            find_nearest_neighbours(
                vectors_df,
                queries_df,
                10,
                replace(settings, page_rows=100, batch_rows=7),
            )
        ),
        actual,
    )


def test_heavily_duplicated_vector_returns_duplicates_with_smallest_ids(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: [1.0, 2.0, 3.0] if n % 3 == 0 else rng.normal(size=3).tolist()
        for n in range(1500)
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    settings = replace(FEW_CURVES, page_rows=128, batch_rows=64)
    actual = collect_tuples(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 3 = 0"), 5, settings
        )
    )
    assert_same_rows(actual, brute_force_knn(vectors, range(0, 1500, 3), 5))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_embedding_neighbours_query_reaches_90_percent_recall_with_exact_distances(
    spark, data_root, tables
):
    embeddings = parquet.read_table(f"{data_root}/{tables}/embeddings.parquet")
    vectors = dict(
        zip(embeddings["vec_id"].to_pylist(), embeddings["embedding"].to_pylist())
    )
    actual = sorted(
        collect_tuples(queries.embedding_neighbours(spark, f"{data_root}/{tables}"))
    )
    expected = brute_force_knn(vectors, sorted(n for n in vectors if n % 100 == 0), 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[neighbour_id])),
            rel=1e-12,
        )
