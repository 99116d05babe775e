"""Helpers for reading an operator's input documents and applying its filtering or replication decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import materialize, ensure_parallelism
from axlework.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_hash(text: Column | str) -> Column:
    """Hash the text to distinguish rows that share an id when decisions are joined back to documents."""
    return F.xxhash64(text_or_empty(text)).alias("text_hash")


def select_texts(
    docs_df: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_columns``, partitioned to use all cores."""
    texts_df = docs_df.select(
        docs_df[id_column].cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        *extra_columns
    )
    return ensure_parallelism(texts_df, "doc_id")


def replicate_documents(
    docs_df: DataFrame,
    decisions_df: DataFrame,
    copies: Column,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each document ``copies`` times, preserving all its columns.

    ``decisions_df`` holds the ``doc_id`` and ``text_hash`` of each row in ``docs_df``. Rows with the same composite
    key are treated as one document, and ``copies`` is an aggregate expression evaluated over their decisions.
    """
    changes_df = materialize(
        decisions_df.groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("rows"), copies.cast("int").alias("copies"))
        .where("rows != 1 or copies != 1")
    )
    keyed_changes_df = changes_df.select(
        F.struct("doc_id", "text_hash").alias("key"), "rows", "copies"
    )
    join_key = F.struct(
        docs_df[id_column].cast("long").alias("doc_id"), text_hash(text_column)
    )
    keyed_docs_df = docs_df.select(
        join_key.alias("key"), F.struct("*").alias("document")
    )

    unique_docs_df = keyed_docs_df.join(keyed_changes_df, "key", "left").where(
        "coalesce(rows, 1) = 1"
    )
    duplicate_keys_df = keyed_changes_df.where("rows > 1 and copies > 0")
    if not duplicate_keys_df.isEmpty():
        unique_docs_df = unique_docs_df.unionByName(
            keyed_docs_df.join(duplicate_keys_df, "key").dropDuplicates(["key"])
        )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))
    )
    return unique_docs_df.select("document", exploded_copies).select("document.*")


def filter_kept_documents(
    docs_df: DataFrame, decisions_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row for each document marked as ``kept`` in ``decisions_df``."""
    return replicate_documents(
        docs_df, decisions_df, F.max("kept"), id_column, text_column
    )
