import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from axlework.execution import create_local_df
from axlework.llm import cube, mixing, queries
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_tuples

SIZES_SCHEMA = "doc_id long, text_hash long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mixture_targets(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining = budget - sum(max_epochs * sizes[source] for source in capped)
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source
            for source in sizes
            if source not in capped
            and scale * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    max_epochs * sizes[source]
                    if source in capped
                    else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


@pytest.mark.parametrize(
    "sizes", [[900, 40, 33, 20, 20, 9, 5, 1, 0, 0], [7] * 10, [50, *[3] * 9]]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probabilities, rng = (
        np.array(sizes, float),
        np.linspace(0.15, 0.8, 10),
        np.random.default_rng(0),
    )
    samples = np.array(
        [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(3000)]
    )
    assert np.allclose(samples @ sizes, probabilities @ sizes) and np.allclose(
        samples.sum(axis=1), probabilities.sum()
    )
    assert max(len(cube.fractional_indices(sample)) for sample in samples) <= 2
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.035


def test_landing_phase_minimizes_total_size_error():
    assert cube.run_landing_phase(
        np.array([1, 0.4, 0.4, 0]), np.array([500.0, 100, 60, 5])
    ).tolist() == [1, 0, 1, 0]


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes_df = create_local_df(
        spark,
        [(0, 0, "a", 10), (1, 0, "B", 300), (2, 0, "é", 90), (3, 0, None, 600)],
        SIZES_SCHEMA,
    )
    weights_df = mixing.assign_cyclic_weights(sizes_df, (3, 1, 2))
    assert dict(collect_tuples(weights_df)) == {"B": 3, "a": 1, "é": 2, None: 3}
    targets = dict(
        collect_tuples(
            mixing.compute_source_targets(sizes_df, weights_df, 1.5, 2).select(
                "source", "target"
            )
        )
    )
    assert targets == pytest.approx({"a": 20, "é": 180, "B": 600, None: 700})


def test_balances_skewed_source_across_blocks_and_levels_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    records = [
        (n, 0, rng.choice(["hot", "hot", "b", None, "unweighted"]), rng.randint(0, 200))
        for n in range(4000)
    ]
    sizes_df = create_local_df(spark, records, SIZES_SCHEMA)
    weights = [("hot", 1.0), ("b", 1.0), (None, 1.3)]

    def collect_mix_plan(df):
        return mixing.plan_balanced_mix(
            df,
            create_local_df(spark, weights, WEIGHTS_SCHEMA),
            0.8,
            2,
            block_documents=32,
        ).collect()

    plan_rows = collect_mix_plan(sizes_df)
    assert sorted(row.doc_id for row in plan_rows) == list(range(4000))
    for rows in group_by_source(plan_rows).values():
        epochs = rows[0].target / rows[0].source_size
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 100
        assert abs(sum(row.copies for row in rows) - epochs * len(rows)) < 2
        assert all(abs(row.copies - epochs) < 1 for row in rows)
    assert not any(row.copies for row in group_by_source(plan_rows)["unweighted"])
    assert set(collect_mix_plan(sizes_df.repartition(5))) == set(plan_rows)


def test_apply_mix_emits_planned_copies_of_edge_case_and_duplicate_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "a b", "c d e"]
    ids = [*range(8), 20, 20, None]
    source_expr = "nullif(if(doc_id < 3, 'blank', string(doc_id % 2)), '0') as source"
    docs_df = make_documents_df(spark, texts, ids).selectExpr("*", source_expr)
    plan_df = queries.plan_mix(docs_df)
    rows = plan_df.collect()
    word_counts = [0, 0, 0, 1, 2, 6, 7, 150_000, 2, 2, 3]
    assert Counter((row.doc_id, row["size"]) for row in rows) == Counter(
        zip(ids, word_counts)
    )
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    planned_copies = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert (
        Counter(doc_id for (doc_id,) in collect_tuples(mixed_df.select("doc_id")))
        == planned_copies
    )
    assert (planned_copies[0], planned_copies[20]) == (0, 4)


def test_empty_input_returns_empty_mix(spark):
    assert (
        queries.plan_mix(
            make_documents_df(spark, []).selectExpr("*", "'a' as source")
        ).count()
        == 0
    )


def test_source_mix_query_approximates_source_targets(spark, medium):
    rows_by_source = group_by_source(queries.source_mix(spark, medium).collect())
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in reference_mixture_targets(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(row.taken <= 2 * row["size"] for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
