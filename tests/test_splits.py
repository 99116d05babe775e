import hashlib
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from axlework import jobs
from axlework.errors import DataError
from axlework.operators import splits
from tests.support import source, run_specification, collect_tuples


def _seeded_md5(row_id):
    return hashlib.md5(f"{row_id}|42".encode()).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 2, 7, 1003])
def test_holdout_selects_lowest_hashes_and_assigns_balanced_folds(spark, size):
    split = splits.split_holdout(spark.range(size).repartition(3), "id", folds=5)
    rows = sorted(split.rows.collect(), key=lambda row: _seeded_md5(row.id))
    test_size = ceil(size / 5)
    assert split.sizes == {"train": size - test_size, "test": test_size}
    assert [row.split for row in rows] == ["test"] * test_size + ["train"] * (
        size - test_size
    )
    fold_sizes = Counter(row.fold for row in rows)
    assert [fold_sizes[fold] for fold in range(5)] == [
        len(part) for part in np.array_split(range(size - test_size), 5)
    ]


def test_split_sizes_are_exact_when_cutoff_search_needs_multiple_passes(spark):
    split = splits.split_holdout(spark.range(1_200_001), "id", Fraction(1, 3))
    assert dict(collect_tuples(split.rows.groupBy("split").count())) == {
        "test": 400_001,
        "train": 800_000,
    }


def test_stratified_split_is_proportional_with_balanced_folds(spark):
    df = spark.range(997).selectExpr("id", "int(sqrt(id) / 5) AS class")
    assignments = splits.split_holdout(
        df, "id", stratum="class", folds=5
    ).rows.toPandas()
    for _, stratum_rows in assignments.groupby("class"):
        assert (
            abs((stratum_rows.split == "test").sum() - 200 * len(stratum_rows) / 997)
            < 1
        )
    assert list(assignments.fold.value_counts().sort_index()) == [
        160,
        160,
        159,
        159,
        159,
    ]


def test_proportional_allocation_breaks_ties_by_entry_order():
    assert splits.allocate_proportionally(3, {1: 5, 0: 5}) == {1: 2, 0: 1}
    assert splits.allocate_proportionally(0, {}) == {}


def test_require_disjoint_rejects_id_in_both_splits(spark):
    df = spark.range(2).select(
        F.lit(7).alias("id"), F.expr("if(id = 0, 'train', 'test') AS split")
    )
    with pytest.raises(DataError, match="id 7 is on both sides"):
        splits.require_disjoint(splits.Split(df, {}), "id")


def test_listing_split_covers_all_priced_listings(spark, small):
    assignments = jobs.listing_holdout_folds(spark, small).toPandas()
    priced_listings = (
        run_specification(small, "listing_features")
        .to_pandas()
        .query("selling_price > 0")
    )
    assert sorted(assignments.listing_id) == sorted(priced_listings.listing_id)
    assert list(assignments.fold.isna()) == list(assignments.split == "test")
    assert (assignments.split == "test").sum() == ceil(len(priced_listings) / 5)
