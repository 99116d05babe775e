"""Key-value lookups against small lists and large tables."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.execution import (
    broadcast_if_small,
    create_local_df,
    materialize,
    materialize_and_count,
)

# Lookup lists up to this size are inlined as array literals; larger ones are joined.
MAX_INLINE_ENTRIES = 256

# A list of (key, value) pairs, or a materialized DataFrame with those two columns.
KeyValuePairs = Sequence[Sequence] | DataFrame


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array column from a single JSON string, which Spark constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def to_lookup_pairs(df: DataFrame) -> KeyValuePairs:
    """Return a key-value DataFrame as a sorted list if it is small enough to inline, otherwise materialized."""
    materialized_df = materialize(df)
    head_rows = materialized_df.limit(MAX_INLINE_ENTRIES + 1).collect()
    return (
        sorted(map(list, head_rows))
        if len(head_rows) <= MAX_INLINE_ENTRIES
        else materialized_df
    )


def with_lookup_column(
    df: DataFrame,
    key: Column,
    output_column: str,
    pairs: KeyValuePairs,
    key_type: str,
    value_type: str,
) -> DataFrame:
    """Add ``output_column`` with the value for ``key`` in ``pairs``, or null. Supports streaming DataFrames."""
    if isinstance(pairs, DataFrame):
        pairs_df, row_count = pairs, pairs.count()
    elif len(pairs) > MAX_INLINE_ENTRIES:
        pairs_df = create_local_df(
            df.sparkSession, pairs, f"key {key_type}, value {value_type}"
        )
        row_count = len(pairs)
    else:
        position = F.array_position(
            literal_array([pair[0] for pair in pairs], key_type), key
        )
        values = literal_array([pair[1] for pair in pairs], value_type)
        return df.withColumn(output_column, F.get(values, position.cast("int") - 1))
    lookup_df = broadcast_if_small(
        pairs_df.toDF("_mapped_key", output_column), row_count
    )
    return df.join(lookup_df, key == F.col("_mapped_key"), "left").drop("_mapped_key")


def left_join_details(
    small_df: DataFrame, details_df: DataFrame, join_key: str
) -> DataFrame:
    """Left-join ``small_df`` to a large table in which rows with the same ``join_key`` are exact duplicates.

    A left join cannot broadcast its left side, so it would shuffle the large table. To avoid that, the large
    table is first filtered to the keys of ``small_df`` with a semi join.
    """
    small_df, row_count = materialize_and_count(small_df)
    matched_df = details_df.join(
        broadcast_if_small(small_df.select(join_key), row_count), join_key, "left_semi"
    )
    return small_df.join(matched_df.distinct(), join_key, "left")
