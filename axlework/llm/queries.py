"""Queries that run each operator on its full input table with the corpus build settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.llm import mixing, packing, secret_scan, toxicity
from axlework.llm.documents import read_table
from axlework.llm.exact_dedup import find_exact_duplicates
from axlework.llm.neighbours import find_nearest_neighbours
from axlework.llm.simhash import find_near_duplicates
from axlework.llm.tasks import resolve_vocabulary_path
from axlework.llm.token_counts import longest_prefix_within, count_prefix_tokens
from axlework.llm.tokenizing import tokenize_into_pieces

NUM_NEIGHBOURS = 10
QUERY_ID_MODULUS = 100

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
CONTEXT_TOKENS = 4096

SCAN_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours, excluding itself, of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings,
        embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        NUM_NEIGHBOURS,
    )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return a predicate for the deterministic third of documents whose labels are held out for evaluation."""
    return (F.crc32(F.col(id_column).cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels that are not held out."""
    return toxicity.train(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and prediction (score of at least 0.7)."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_documents(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first id and the size of each document's exact-duplicate group, after whitespace normalisation."""
    groups_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern-matched spans, and all its spans.

    The span of an assignment runs from the credential's name to the end of its value.
    """
    docs = read_table(spark, data_dir, "documents")
    patterns = [
        pattern._replace(whole_match=True) for pattern in secret_scan.SECRET_PATTERNS
    ]
    findings_df = secret_scan.find_secrets(
        docs, resolve_vocabulary_path(SCAN_VOCABULARY, tokenizer_dir), shapes=patterns
    )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = F.filter(
        "secrets", lambda span: span.kind != secret_scan.RANDOM_KIND
    )
    return findings_df.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in secret_scan.SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def plan_mix(docs: DataFrame) -> DataFrame:
    """Plan the copies of each document for a mix of 1.5x the corpus word count, with at most two epochs per source."""
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.plan_balanced_mix(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and the words it adds to the mix."""
    mix_df = plan_mix(read_table(spark, data_dir, "documents"))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_pieces(
        docs,
        resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a sequence and offset, replacing its token ids with a checksum."""
    checksummed_df = (
        _pieces(docs, tokenizer_dir).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packing.pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences described by ``plan_sequences``, one row per sequence, including token ids."""
    return packing.assemble_sequences(
        packing.pack_pieces(_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens; see ``plan_sequences``."""
    return plan_sequences(read_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking fingerprints within Hamming distance 2."""
    groups_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups_df.select("doc_id", hex_fingerprint, "component_id", "kept")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, a context overflow flag, and how many characters fit."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_prefix_tokens(
        docs, resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    truncated_length = longest_prefix_within("prefix_tokens", CONTEXT_TOKENS)
    full_length = F.size("prefix_tokens") - 1
    fitting_chars = (
        F.when(over_limit, truncated_length)
        .otherwise(full_length)
        .cast("long")
        .alias("fitting_chars")
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), fitting_chars
    )
