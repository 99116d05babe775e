import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from axlework.execution import create_local_df
from axlework.operators import ranking
from axlework.operators.ordering import (
    BLOCK_COLUMN,
    OrderedRows,
    estimate_max_group_size,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def groups():
    """Return records for a hot key, a sparse key with mostly null values, and a single-row key."""
    rng = random.Random(3)
    return {
        "hot": [
            (position, rng.randint(-9, 9))
            for position in sorted(rng.sample(range(-200, 300), 350))
        ],
        "sparse": [
            (position * 97, 5 if position == 3 else None) for position in range(8)
        ],
        "single": [(0, 1)],
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (key, *record)
        for key, group_records in groups.items()
        for record in group_records
    ]
    return create_local_df(
        spark, records, "key string, place int, value int"
    ).repartition(5)


def _accumulate_ignoring_nulls(agg_func, values):
    return list(
        accumulate(
            values,
            lambda acc, x: (
                x if acc is None else acc if x is None else agg_func((acc, x))
            ),
        )
    )


@pytest.mark.parametrize("by_position", [True, False])
def test_running_aggregates_cross_block_boundaries(
    rows, groups, both_plans, by_position
):
    if by_position:
        ordered = OrderedRows.by_position(
            rows, ["key"], "place", estimate_max_group_size(rows, ["key"], "place")
        )
    else:
        ordered = OrderedRows.by_value(rows, ["key"], [F.col("place")])
    value = F.col("value")
    running = ordered.running(total=(F.sum, value), most=(F.max, value))
    result = running.earlier(least=(F.min, value)).overall(n=F.count(value))
    expected = []
    for key, group_records in groups.items():
        positions, values = zip(*group_records)
        aggregates = [
            _accumulate_ignoring_nulls(sum, values),
            _accumulate_ignoring_nulls(max, values),
            [None, *_accumulate_ignoring_nulls(min, values)],
        ]
        expected += [
            (key, *row, sum(v is not None for v in values))
            for row in zip(positions, *aggregates)
        ]
    assert sorted(
        collect_tuples(
            result.rows.select("key", "place", "total", "most", "least", "n")
        )
    ) == sorted(expected)


def test_lag_and_lead_cross_block_boundaries(rows, groups, both_plans):
    ordered = OrderedRows.by_position(
        rows, ["key"], "place", estimate_max_group_size(rows, ["key"], "place")
    )
    result = (
        ordered.previous(before=F.col("place")).following(after=F.col("place")).rows
    )
    expected = []
    for key, group_records in groups.items():
        positions = [position for position, _ in group_records]
        expected += [
            (key, *row)
            for row in zip(positions, [None, *positions], [*positions[1:], None])
        ]
    assert sorted(
        collect_tuples(result.select("key", "place", "before", "after"))
    ) == sorted(expected)


def test_hot_key_is_split_across_blocks(rows, tight_limits):
    block_counts_df = (
        OrderedRows.by_value(rows, ["key"], [F.col("place")])
        .rows.groupBy(BLOCK_COLUMN)
        .count()
    )
    assert max(count for _, count in block_counts_df.collect()) < 100


def test_random_orders_are_permutations_independent_of_partitioning(spark):
    def collect_row_numbers(num_partitions):
        replicated_df = spark.range(0, 500, 1, num_partitions).selectExpr(
            "id", "explode(array(0, 1)) AS copy"
        )
        numbered_df = (
            OrderedRows.at_random(replicated_df, ["copy"], "id", 500, 42)
            .numbered("seat")
            .result()
        )
        return [
            row_number
            for *_, row_number in sorted(
                collect_tuples(numbered_df.select("copy", "id", "seat"))
            )
        ]

    row_numbers = collect_row_numbers(3)
    assert row_numbers == collect_row_numbers(7)
    assert sorted(row_numbers[:500]) == sorted(row_numbers[500:]) == list(range(1, 501))
    assert sum(a == b for a, b in zip(row_numbers[:500], row_numbers[500:])) < 10


def test_top_k_per_group_handles_large_k(spark):
    df = spark.range(3000).selectExpr("id", "id % 2 AS key")
    top_k_df = ranking.top_k_per_group(df, ["key"], [F.desc("id")], 1200)
    assert sorted(row.id for row in top_k_df.collect()) == list(range(600, 3000))


def test_balanced_sample_fills_shortfall_with_correct_predictions(spark):
    sizes = {"plenty": (30, 30), "few_wrong": (2, 30), "few_right": (30, 3)}
    records = [
        (model, item, item >= num_incorrect)
        for model, (num_incorrect, num_correct) in sizes.items()
        for item in range(num_incorrect + num_correct)
    ]
    df = create_local_df(spark, records, "model string, item int, correct boolean")
    sample_df = ranking.sample_balanced_per_group(df, ["model"], "item", 12)
    counts_df = sample_df.groupBy("model").agg(
        F.expr("count_if(NOT correct)"), F.expr("count_if(correct)")
    )
    assert sorted(collect_tuples(counts_df)) == [
        ("few_right", 6, 3),
        ("few_wrong", 2, 10),
        ("plenty", 6, 6),
    ]
    assert sorted(collect_tuples(sample_df)) == sorted(
        collect_tuples(
            ranking.sample_balanced_per_group(df.repartition(7), ["model"], "item", 12)
        )
    )
