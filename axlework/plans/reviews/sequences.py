"""Split the review corpus and encode it with a vocabulary built from the training set only."""

from pyspark.sql import Column, DataFrame, SparkSession

from axlework.execution import materialize
from axlework.functions import text
from axlework.operators import splits, vocabulary
from axlework.plans.reviews.corpus import load_corpus
from axlework.sources.output import RunOutput, job_output
from axlework.sources.tables import Source

# Exclusive upper bound on token ids, including the padding and unknown tokens.
VOCABULARY_SIZE = 12_000
SEQUENCE_LENGTH = 120

VOCABULARY_TABLE = "vocabulary"


def tokenize_text(column: str) -> Column:
    """Normalise and tokenize raw text. Training and scoring share this function and the same truncation."""
    return text.tokens(text.normalize(column))


def split_and_tokenize(corpus: DataFrame) -> splits.Split:
    """Tokenize each review into ``words`` and split the corpus into train, validation and test sets."""
    tokenized = corpus.select(
        "review_id", "sentiment", tokenize_text("text").alias("words")
    )
    return splits.split_train_validation_test(
        materialize(tokenized), "review_id", "sentiment"
    )


def write_vocabulary(split: splits.Split, out: RunOutput) -> DataFrame:
    vocab_df = vocabulary.learn(
        split.side("train"), "review_id", split.rows["words"], VOCABULARY_SIZE
    )
    return out.table(VOCABULARY_TABLE, vocab_df)


def encode(split: splits.Split, vocab_words: list[str]) -> DataFrame:
    encoded = vocabulary.encode(
        split.rows, split.rows["words"], vocab_words, SEQUENCE_LENGTH
    )
    return encoded.select(
        "review_id", "split", "sentiment", "n_tokens", "n_unknown", "token_ids"
    )


def review_three_way_split(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each review to 'train', 'validation' or 'test' in an 80/10/10 split stratified by sentiment.

    The assignment is based on a hash of the review id, so all text jobs use the same splits.
    """
    labels = materialize(load_corpus(spark, source).select("review_id", "sentiment"))
    return splits.split_train_validation_test(labels, "review_id", "sentiment").rows


def review_vocabulary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and save a vocabulary of the most frequent words in the training set.

    Word ids start at 2, after the padding and unknown tokens. Frequency ties are broken by first occurrence.
    """
    with job_output(spark, output) as out:
        return write_vocabulary(split_and_tokenize(load_corpus(spark, source)), out)


def review_sequences(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each review as a sequence of 120 token ids, partitioned by split, along with the vocabulary.

    Short reviews are left-padded and long ones are left-truncated. ``n_tokens`` and ``n_unknown`` are counted
    before truncation.
    """
    split = split_and_tokenize(load_corpus(spark, source))
    with job_output(spark, output) as out:
        vocab_words = vocabulary.collect_words(write_vocabulary(split, out))
        ids_in_use = len(vocab_words) + vocabulary.FIRST_WORD_ID
        out.json(
            "sequences",
            {
                "rows": split.sizes,
                "sequence_length": SEQUENCE_LENGTH,
                "ids_in_use": ids_in_use,
            },
        )
        return out.table(
            "sequences", encode(split, vocab_words), partition_by=["split"]
        )
