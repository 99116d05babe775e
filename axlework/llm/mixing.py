"""Mix data sources to target weights using balanced sampling.

If a source is sampled for 1.4 epochs, each of its documents gets one copy, plus a second with probability 0.4. The
cube method rounds these inclusion probabilities to 0 or 1 while preserving the source's word and document totals.
The flight phase runs on hash-partitioned blocks and leaves at most two documents undecided per block. These are
merged into progressively fewer blocks until one per source remains for the landing phase, so a source of any size
deviates from its target by at most half of one document.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.execution import collect_aggregates, materialize
from axlework.functions.hashing import SEED
from axlework.llm import cube
from axlework.llm.documents import text_hash, select_texts, replicate_documents
from axlework.llm.skew import salted_join
from axlework.operators.lookup import literal_array
from axlework.operators.ordering import OrderedRows

DOCUMENTS_PER_BLOCK = 512


def compute_document_sizes(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Materialize ``doc_id``, ``text_hash``, ``source`` and ``size`` (word count, split on ASCII whitespace)."""
    texts_df = select_texts(
        docs_df, id_column, text_column, docs_df[source_column].alias("source")
    )
    word_count = F.regexp_count("text", F.lit(r"\S+")).cast("long")
    return materialize(
        texts_df.select("doc_id", text_hash("text"), "source", word_count.alias("size"))
    )


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    ordered_sources = OrderedRows.by_value(
        sizes_df.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.get(
        literal_array(weight_cycle, "double"),
        ((F.col("place") - 1) % len(weight_cycle)).cast("int"),
    )
    return (
        ordered_sources.numbered("place")
        .result()
        .select("source", weight.alias("weight"))
    )


def compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Return ``documents``, ``source_size`` and ``target`` for each ``source``.

    A budget of ``volume`` times the total size is allocated to the sources in proportion to their weights. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources. A source without a positive weight gets a target of 0.
    """
    totals_df = sizes_df.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights_df = weights_df.groupBy(F.col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.col("weight")
    size_cap = F.col("source_size") * float(max_epochs)
    sources_df = totals_df.join(
        source_weights_df, F.col("source").eqNullSafe(F.col("weighted")), "left"
    )
    sources_df = sources_df.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )

    # Water-filling: sources reach their caps in this order. Treating a prefix as capped gives the words per unit
    # of weight for the rest. Every incorrect prefix underestimates this rate, so the true rate is the maximum.
    ordered_sources = OrderedRows.by_value(
        sources_df,
        [],
        [F.try_divide(size_cap, weight).asc_nulls_last(), F.col("source")],
    )
    grand_totals = collect_aggregates(
        ordered_sources.rows, size=F.sum("source_size"), weight=F.sum(weight)
    )
    prefix_sums_df = (
        ordered_sources.earlier(
            full_size=(F.sum, size_cap), full_weight=(F.sum, weight)
        )
        .where(weight > 0)
        .result()
    )
    remaining_words = F.lit(grand_totals["size"]) * float(volume) - F.zeroifnull(
        "full_size"
    )
    remaining_weight = F.lit(grand_totals["weight"]) - F.zeroifnull("full_weight")
    words_per_weight = (
        collect_aggregates(
            prefix_sums_df, level=F.max(F.try_divide(remaining_words, remaining_weight))
        )["level"]
        or 0.0
    )
    return ordered_sources.rows.select(
        "source",
        "documents",
        "source_size",
        F.least(weight * words_per_weight, size_cap).alias("target"),
    )


def plan_balanced_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = SEED,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled) to ``compute_document_sizes`` output.

    ``weights_df`` holds a ``weight`` for each ``source``; see ``compute_source_targets``. A null source forms its
    own group. Null or blank texts have size 0, and a source with only such texts gets no copies. Duplicate rows
    are treated as separate documents. The result is deterministic for the same rows and seed. Empty input returns
    an empty result.
    """
    if block_documents < 4:
        raise ValueError(
            "A block needs at least 4 documents to leave fewer undecided than it was given."
        )
    sizes_df = sizes_df.select(
        "doc_id", "text_hash", "source", F.zeroifnull("size").alias("size")
    )
    targets_df = compute_source_targets(sizes_df, weights_df, volume, max_epochs)
    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    num_blocks = F.ceil(F.col("documents") / block_documents)
    pending_df = salted_join(
        sizes_df, targets_df, ["source"], "inner", "doc_id", sizes="documents"
    ).withColumns(
        {
            "whole": F.floor(epochs),
            "chance": epochs % 1,
            "draw": doc_hash,
            "blocks": num_blocks,
            "block": F.pmod(doc_hash, num_blocks),
        }
    )

    def sample_group(block: pa.Table) -> pa.Table:
        return _sample_block(block, block_documents)

    is_decided = F.col("chance").isin(0.0, 1.0)
    merge_factor = block_documents // 2
    decided_dfs = []
    while not decided_dfs or not pending_df.isEmpty():
        sampled_df = materialize(
            pending_df.groupBy("source", "block").applyInArrow(
                sample_group, pending_df.schema
            )
        )
        decided_dfs.append(sampled_df.where(is_decided))
        pending_df = sampled_df.where(~is_decided).withColumns(
            {
                "blocks": F.ceil(F.col("blocks") / merge_factor),
                "block": F.floor(F.col("block") / merge_factor),
            }
        )
    plan_df = reduce(DataFrame.union, decided_dfs).withColumn(
        "copies", F.col("whole") + F.col("chance").cast("long")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        *sizes_df.columns, "source_size", "target", "copies", sampled_words
    )


def apply_mix(
    docs_df: DataFrame,
    plan_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each document, with all its columns, as many times as ``plan_balanced_mix`` specifies."""
    return replicate_documents(
        docs_df, plan_df, F.sum("copies"), id_column, text_column
    )


def _sample_block(block: pa.Table, chunk_size: int) -> pa.Table:
    """Run the flight phase on one block, followed by the landing phase if it is the source's only block."""
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    probs = block["chance"].to_numpy().copy()
    sizes = block["size"].to_numpy().astype(float)
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([num_blocks, abs(block["draw"][0].as_py())])
    # Hash partitioning produces uneven blocks, so process oversized ones in chunks to keep the runtime linear.
    undecided_indices = np.empty(0, int)
    for chunk in np.array_split(
        np.arange(len(probs)), max(len(probs) // chunk_size, 1)
    ):
        indices = np.concatenate([undecided_indices, chunk])
        probs[indices] = cube.run_flight_phase(probs[indices], sizes[indices], rng)
        undecided_indices = indices[cube.fractional_indices(probs[indices])]
    if num_blocks == 1:
        probs = cube.run_landing_phase(probs, sizes)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
