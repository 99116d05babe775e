"""Deduplication that uses partial aggregation to combine duplicates before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], id_column: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the lowest ID and adding each key's row count as ``copies``.

    Columns in ``carry`` are taken from the retained row.
    """
    return df.groupBy(*keys).agg(
        F.min(id_column).alias(id_column),
        *(F.min_by(name, id_column).alias(name) for name in carry),
        F.expr("count(1) AS copies"),
    )


def merge_deduplicated(
    partials_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Merge the ``deduplicate_keep_first`` results for subsets of a table into the result for the whole table."""
    return partials_df.groupBy(*keys).agg(
        F.min(id_column).alias(id_column), F.expr("sum(copies) AS copies")
    )


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its total number of occurrences as ``copies``."""
    return df.groupBy(*df.columns).agg(F.expr("count(1) AS copies"))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``duplicate_rows``, which excludes first occurrences."""
    return distinct_with_counts(df).selectExpr(
        "coalesce(sum(copies), 0) AS n_rows",
        "coalesce(sum(copies - 1), 0) AS duplicate_rows",
    )
