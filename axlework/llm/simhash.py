"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some value is within r/2 of both. Each distinct
fingerprint therefore emits all its variants within half the radius, and fingerprints that share a variant are
compared. A bucket holds at most as many fingerprints as a Hamming ball has values (65 for r = 2), so there are
no hot keys.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlework.execution import materialize, get_shuffle_partitions
from axlework.llm.components import connected_components
from axlework.llm.documents import filter_kept_documents, text_hash, select_texts
from axlework.llm.skew import salted_join
from axlework.llm.tasks import iter_text_slices
from axlework.operators.lookup import literal_array

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Maximum number of shingles whose bits can be summed at once without overflowing the 16-bit counters.
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)


def compute_fingerprints(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint`` for each row.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts.
    Text shorter than one shingle is treated as a single shingle, and null or blank text has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts_df = select_texts(docs, id_column, text_column, text_hash(text_column))
    return texts_df.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def find_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that transitively connect all fingerprints within ``max_distance`` bits.

    Fingerprints that share a variant are paired only with the hub, the fingerprint nearest to that variant,
    rather than with each other. If two fingerprints are within ``max_distance``, the hub of their midpoint
    variant is within ``max_distance`` of both, so connectivity is preserved.
    """
    flip_masks = literal_array(_bit_masks((max_distance + 1) // 2), "long")
    variants_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        # Repartition explicitly, or Spark would size these tasks by the input rather than the exploded variants.
        .repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession),
            F.xxhash64("fingerprint"),
        )
        .select("fingerprint", F.explode(flip_masks).alias("flipped"))
        .select(_xor_columns("fingerprint", "flipped").alias("variant"), "flipped")
    )
    variant_window = Window.partitionBy("variant").orderBy(
        F.bit_count("flipped"), "flipped"
    )
    hub_mask = F.first("flipped").over(
        variant_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        variants_df.withColumn("hub", hub_mask)
        .where("flipped != hub")
        .select(
            _xor_columns("variant", "hub").alias("a"),
            _xor_columns("variant", "flipped").alias("b"),
        )
        .where(F.bit_count(_xor_columns("a", "b")) <= max_distance)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``component_size``, ``kept`` and ``text_hash`` per row.

    Documents are grouped into connected components, linking fingerprints within ``max_distance`` bits. The
    smallest document id is the component id and identifies the document to keep; null ids sort last. Null and
    blank texts are linked like any other. Duplicate rows each count towards the size and get the same result.
    Empty input returns an empty result.
    """
    fingerprints_df = materialize(
        compute_fingerprints(docs, id_column, text_column, shingle_words)
    )
    roots_df = connected_components(
        find_fingerprint_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    members_df = salted_join(
        fingerprints_df, roots_df, ["fingerprint"], "left", "doc_id"
    )
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    labelled_df = salted_join(members_df, components_df, ["root"], "inner", "doc_id")
    return labelled_df.select(
        "doc_id", "fingerprint", "component_id", "component_size", is_kept, "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document of each component, with all its columns. Duplicate rows are kept once."""
    decisions_df = find_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return filter_kept_documents(docs, decisions_df, id_column, text_column)


def _xor_columns(left: str, right: str) -> Column:
    return F.col(left).bitwiseXOR(F.col(right))


def _bit_masks(max_bits: int) -> list[int]:
    """Return all signed 64-bit integers with at most ``max_bits`` bits set."""
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    return [
        sum(set_bits)
        for count in range(max_bits + 1)
        for set_bits in combinations(bits, count)
    ]
