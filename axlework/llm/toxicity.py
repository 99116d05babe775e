"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

This is the NB-LR of Wang and Manning, "Baselines and Bigrams". Scaling each feature by its ratio weakens the
regularization on n-grams that naive Bayes finds discriminative. The term weight is 1 + ln(count) over a text's
distinct words, with no length normalization: an insult is not diluted in a long document, several variants of it
outweigh one accidental match, and subword features generalize to inflections not seen in training.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axlework.execution import (
    broadcast_if_small,
    collect_aggregates,
    materialize,
    materialize_and_count,
    ensure_parallelism,
)
from axlework.functions.hashing import SEED
from axlework.llm.documents import text_or_empty, select_texts
from axlework.llm.sampling import bounded_sample
from axlework.llm.tasks import iter_text_slices

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
MAX_FEATURES = 10_000

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 8
BUCKET_BITS = 22

# G-test critical value: an n-gram's counts differ between the classes with p < 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_PATTERN = re.compile(r"\w+")
_LABELLED_VECTOR_SCHEMA = (
    StructType().add("label", "integer").add("features", VectorUDT())
)


class NgramCounts(NamedTuple):
    """Sorted, distinct hash ``buckets`` and their ``counts``."""

    buckets: np.ndarray
    counts: np.ndarray


def count_ngrams(text: str) -> NgramCounts:
    """Count the hashed character n-grams of a text's distinct words, each lowercased and padded with spaces."""
    padded = f" {' '.join(set(_WORD_PATTERN.findall(text.lower())))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_word_char = code_points != ord(" ")
    hashes = code_points * _HASH_MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    ngram_hashes = []
    for length in range(2, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        within_word = within_word[:-1]
        if length >= SHORTEST_NGRAM:
            ngram_hashes.append(hashes[within_word])
        within_word = within_word & is_word_char[length - 1 :]
    buckets = np.sort(
        (np.concatenate(ngram_hashes) >> (64 - BUCKET_BITS)).astype(np.int32)
    )
    run_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return NgramCounts(buckets[run_starts], np.diff(run_starts, append=len(buckets)))


def _compute_term_weights(
    feature_buckets: np.ndarray, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and term weights of the sorted ``feature_buckets`` that occur in ``text``."""
    buckets, counts = count_ngrams(text)
    buckets = buckets[buckets <= feature_buckets.max(initial=-1)]
    indices = np.searchsorted(feature_buckets, buckets)
    matched = np.flatnonzero(feature_buckets[indices] == buckets)
    return indices[matched], 1 + np.log(counts[matched])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted NB-LR model: sorted ``buckets``, their log-count ratios and the scaled features' coefficients."""

    buckets: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the intercept alone."""
        buckets = self.buckets
        weights = self.ratios * self.coefficients
        intercept = self.intercept

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            term_weights = (
                _compute_term_weights(buckets, text.as_py()) for text in texts
            )
            margins = (
                np.array(
                    [weights[indices] @ values for indices, values in term_weights]
                )
                + intercept
            )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return toxicity(text_or_empty(text))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    penalty: float = 1.0,
    seed: int = SEED,
) -> ToxicityModel:
    """Train a model on a seeded sample of at most ``max_examples`` documents labelled 0 or 1.

    Other labels, including null, and labels without a document are ignored. Texts are deduplicated, and count as
    toxic if any duplicate is labelled toxic. The features are the n-grams that are significantly more common in
    toxic texts, limited to the ``max_features`` most significant. If there are none, for example with no training
    data or a single class, the model scores every text 0.5.
    """
    examples = _sample_examples(
        docs,
        labels.select(id_column, label_column),
        id_column,
        text_column,
        max_examples,
        seed,
    )
    buckets, ratios = _select_features(examples, max_features)
    if not len(buckets):
        return ToxicityModel(buckets, ratios, np.zeros(0), 0.0)

    vectors, num_examples = materialize_and_count(
        _vectorize_examples(examples, buckets, ratios)
    )
    lr_model = LogisticRegression(
        regParam=penalty / num_examples, standardization=False, tol=1e-5
    ).fit(vectors)
    return ToxicityModel(
        buckets, ratios, lr_model.coefficients.toArray(), lr_model.intercept
    )


def score_documents(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above ``threshold``) per row, including duplicates."""
    scored = select_texts(docs, id_column, text_column).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns. Requires no shuffle."""
    return docs.where(model.score(text_column) < threshold)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    size: int,
    seed: int,
) -> DataFrame:
    """Return sampled ``text`` and ``label`` rows. Sampling uses only ids, to avoid shuffling the corpus text."""
    doc_ids = docs.select(docs[id_column].alias("doc_id"))
    valid_labels = (
        labels.toDF("doc_id", "label")
        .where("double(label) in (0, 1)")
        .join(doc_ids, "doc_id", "left_semi")
    )
    doc_labels, count = materialize_and_count(
        valid_labels.groupBy("doc_id").agg(
            F.max(F.col("label").cast("int")).alias("label")
        )
    )
    sample = broadcast_if_small(
        bounded_sample(doc_labels, count, size, "doc_id", seed), min(count, size)
    )
    texts = select_texts(docs, id_column, text_column).join(sample, "doc_id")
    return ensure_parallelism(
        materialize(texts.groupBy("text").agg(F.max("label").alias("label"))), "text"
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets significantly associated with toxic text, and their log-count ratios."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in iter_text_slices(batches):
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                doc_freqs[label, count_ngrams(text).buckets] += 1
        seen = np.flatnonzero(doc_freqs.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}
        )

    partial_counts = examples.mapInArrow(
        count_doc_freqs, "bucket long, clean int, toxic int"
    )
    counts = materialize(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    totals = collect_aggregates(counts, clean=F.sum("clean"), toxic=F.sum("toxic"))
    if not all(totals.values()):
        return np.zeros(0, np.int32), np.zeros(0)

    # Smooth with one pseudo-count split in proportion to the class totals, so an uninformative n-gram has ratio zero.
    priors = {name: total / sum(totals.values()) for name, total in totals.items()}
    log_counts = {
        name: F.log(F.col(name) + prior) - math.log(prior)
        for name, prior in priors.items()
    }
    doc_freq = F.col("clean") + F.col("toxic")
    g_stat = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(F.col(name) / (doc_freq * prior)))
        for name, prior in priors.items()
    )
    ratio = log_counts["toxic"] - log_counts["clean"]
    significant = (
        counts.where((g_stat >= _SIGNIFICANCE_THRESHOLD) & (ratio > 0))
        .orderBy(g_stat.desc(), "bucket")
        .limit(max_features)
    )
    selected = (
        significant.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return selected["bucket"].to_numpy().astype(np.int32), selected["ratio"].to_numpy()


def _vectorize_examples(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return ``label`` and a sparse ``features`` vector of each bucket's term weight times its log-count ratio."""

    def to_sparse_vector(text: str) -> dict:
        indices, values = _compute_term_weights(buckets, text)
        return {
            "type": 0,
            "size": len(buckets),
            "indices": indices,
            "values": values * ratios[indices],
        }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_LABELLED_VECTOR_SCHEMA)
        for batch in iter_text_slices(batches):
            yield pa.record_batch(
                [
                    batch["label"],
                    list(map(to_sparse_vector, batch["text"].to_pylist())),
                ],
                schema=schema,
            )

    return examples.mapInArrow(encode_batches, _LABELLED_VECTOR_SCHEMA)
