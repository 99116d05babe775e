"""Exact deduplication using salted aggregation to handle skew.

Identical texts are aggregated in three stages: within each task, then by digest and salt, then across salts. The
text itself is part of the grouping key at every stage, so the digest only partitions rows and hash collisions
cannot cause false matches. Even a text that makes up a third of the corpus produces only one row per map task,
and one row per salt in the final stage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlework.execution import broadcast_if_small, materialize
from axlework.llm.documents import filter_kept_documents, text_hash, select_texts
from axlework.llm.skew import salted_join

NUM_SALTS = 64

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` for each row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space;
    null text is treated as empty. Each group keeps the document with the smallest id, with null ids sorted last.
    Repeated rows each count towards ``group_size`` and get the same result. Empty input returns an empty result.
    """
    normalized_df = (
        select_texts(docs_df, id_column, text_column)
        .select(
            "doc_id",
            text_hash("text"),
            F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
                "content"
            ),
        )
        .withColumn("digest", digest(F.col("content")))
    )
    groups_df = materialize(
        _deduplicate_across_salts(_deduplicate_within_salts(normalized_df, salts))
    )

    # A digest without collisions uniquely identifies its text, so only colliding texts are shuffled again.
    collisions_df = groups_df.where("collides").select("digest", "collides")
    members_df = (
        normalized_df.join(
            broadcast_if_small(collisions_df.distinct(), collisions_df.count()),
            "digest",
            "left",
        )
        .withColumn("content", F.when(F.col("collides"), F.col("content")))
        .drop("collides")
    )
    joined_df = salted_join(
        members_df,
        groups_df,
        ["digest", "content"],
        "left",
        "doc_id",
        sizes="group_size",
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all their columns; repeated rows appear once."""
    return filter_kept_documents(
        docs_df,
        find_exact_duplicates(docs_df, id_column, text_column),
        id_column,
        text_column,
    )


def _deduplicate_within_salts(df: DataFrame, salts: int) -> DataFrame:
    """Run the first two stages. All rows in a task share a salt, so partial aggregation emits one row per text."""
    salt = (F.spark_partition_id() % salts).alias("salt")
    return df.groupBy("digest", salt, "content").agg(
        F.min("doc_id").alias("winner"), F.count("*").alias("rows")
    )


def _deduplicate_across_salts(salted_groups_df: DataFrame) -> DataFrame:
    """Run the final stage, omitting texts that occur only once and have no digest collision."""
    return (
        salted_groups_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("keep_id"), F.sum("rows").alias("group_size"))
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1)
        .where("group_size > 1 or collides")
        .withColumn("content", F.when(F.col("collides"), F.col("content")))
    )
