"""Skew-resistant join that salts hot keys to spread them across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.execution import get_shuffle_partitions
from axlework.operators.lookup import with_lookup_column

# Keys with fewer rows than this are not worth salting.
MIN_ROWS_PER_SALT = 100


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_column: str,
    sizes: str | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup_df`` that has few rows per key, using null-safe equality.

    A key with more than one partition's share of the rows is salted with a hash of ``salt_column``, and its
    lookup rows are replicated for each salt. There are fewer hot keys than partitions, which bounds the data
    collected to the driver. Counting keys takes an extra scan of ``df``, unless ``sizes`` names a column of
    ``lookup_df`` that already holds those counts.
    """
    key_hash = F.xxhash64(*keys)
    counts_df = (
        lookup_df.select(key_hash, sizes) if sizes else df.select(key_hash, F.lit(1))
    )
    salt_counts = _compute_hot_key_salts(counts_df.toDF("key", "rows"))
    join_keys = list(keys)
    if salt_counts:
        num_salts = F.coalesce("_part", F.lit(1))
        df, lookup_df = (
            with_lookup_column(side, key_hash, "_part", salt_counts, "long", "long")
            for side in (df, lookup_df)
        )
        df = df.withColumn("_part", F.pmod(F.xxhash64(salt_column), num_salts))
        lookup_df = lookup_df.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys.append("_part")
    key_aliases = {name: f"_their_{name}" for name in join_keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_part", *key_aliases.values())


def _compute_hot_key_salts(counts_df: DataFrame) -> list[tuple[int, int]]:
    num_partitions = get_shuffle_partitions(counts_df.sparkSession)
    totals_df = counts_df.rollup("key").agg(F.sum("rows").alias("rows"))
    top_counts = (
        totals_df.orderBy(F.desc("rows"), F.asc_nulls_first("key"))
        .limit(num_partitions + 1)
        .collect()
    )
    if not top_counts:
        return []
    (_, total_rows), *key_counts = top_counts
    rows_per_salt = max(total_rows / num_partitions, MIN_ROWS_PER_SALT)
    return [
        (key, math.ceil(row_count / rows_per_salt))
        for key, row_count in key_counts
        if row_count > rows_per_salt
    ]
