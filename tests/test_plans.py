"""Tests for physical plan properties that jobs need in order to scale to large tables."""

import re

import numpy as np
import pytest

from axlework import jobs
from axlework.execution import broadcast_if_small, find_oversized_groups
from axlework.plans.listings.features import deduplicate_listings
from axlework.sources.tables import load


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_plan_operators(plan):
    """Return the plan's operator names in execution order, excluding Project and AdaptiveSparkPlan."""
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    return [
        operator
        for operator in operators
        if operator not in ("Project", "AdaptiveSparkPlan")
    ]


def test_deduplication_uses_partial_hash_aggregate_and_single_shuffle(
    spark, small, plan_of
):
    operators = get_plan_operators(
        plan_of(deduplicate_listings(load(spark, small, "car_listings")))
    )
    assert operators == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]


def test_top_values_apply_partial_limit_before_shuffle(spark, small, plan_of):
    assert re.search(
        r"row_number\(\), 8, Partial", plan_of(jobs.listing_top_values(spark, small))
    )


def test_sign_decisions_require_no_shuffle(spark, small, plan_of):
    assert "Exchange" not in plan_of(jobs.sign_decisions(spark, small))


def test_route_resampling_windows_share_one_shuffle(spark, small, plan_of):
    assert (
        get_plan_operators(plan_of(jobs.route_resampling(spark, small))).count(
            "Exchange"
        )
        == 1
    )


def test_join_side_is_broadcast_only_within_size_limit(spark, tight_limits, plan_of):
    df = spark.range(100).selectExpr("id % 10 AS id")
    right_dfs_by_strategy = {
        "BroadcastHashJoin": [
            broadcast_if_small(spark.range(3)),
            find_oversized_groups(df.where("id < 3"), ["id"], 9),
        ],
        "SortMergeJoin": [
            broadcast_if_small(spark.range(4)),
            find_oversized_groups(df, ["id"], 9),
        ],
    }
    for join_strategy, right_dfs in right_dfs_by_strategy.items():
        assert all(
            join_strategy in plan_of(df.join(right_df, "id")) for right_df in right_dfs
        )
    assert find_oversized_groups(df, ["id"], 10) is None
