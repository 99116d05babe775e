"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the document schema. Null text is treated as empty, duplicate input rows are dropped, ties are
broken by the lowest ID, and empty input produces no sequences.

Run ``python corpus_pipeline.py TABLES OUTPUT`` to write the training sequences with their token IDs.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from axlework.execution import new_scratch_path, scratch_scope, ensure_parallelism
from axlework.llm.documents import read_table
from axlework.llm.exact_dedup import drop_exact_duplicates
from axlework.llm.mixing import apply_mix
from axlework.llm.queries import (
    plan_mix,
    plan_sequences,
    train_toxicity_model,
    build_training_sequences,
)
from axlework.llm.simhash import drop_near_duplicates
from axlework.llm.toxicity import drop_toxic
from axlework.session import build_session
from axlework.sources.filesystem import remove_temp_directory


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the ``labels`` table and drop documents classified as toxic."""
    return drop_toxic(
        ensure_parallelism(docs, "doc_id"),
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each cluster of near-duplicates (SimHash Hamming distance <= 2)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target by dropping, keeping or emitting each document twice with the same ID."""
    return apply_mix(docs, plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents, including upsampled copies, and assign each chunk a sequence and offset."""
    return plan_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run stages in order, deleting each one's scratch tables and the previous output once its result is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in stages:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        if previous_path:
            remove_temp_directory(spark, previous_path)
        docs = spark.read.parquet(stage_path)
        previous_path = stage_path
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the sequences planned by ``run``, including their token IDs, to a new Parquet table."""
    with scratch_scope(spark):
        build_training_sequences(_run_stages(STAGES[:-1], spark, sf_dir)).write.parquet(
            output
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to write the sequences")
    arguments = parser.parse_args()
    write_sequences(
        build_session("corpus_pipeline"), arguments.tables, arguments.output
    )
