"""Build a labelled, deduplicated corpus from raw reviews."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import run_concurrently, create_local_df, materialize
from axlework.functions import text
from axlework.operators import charts
from axlework.operators.dedup import deduplicate_keep_first
from axlework.operators.order_statistics import MEDIAN, compute_column_quantiles
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

NEUTRAL_RATING = 3
MIN_POSITIVE_RATING = 4

P95 = Fraction(95, 100)
LENGTH_BINS = 40
# Clip word counts to this value so that a few very long reviews do not stretch the histogram range.
MAX_PLOTTED_LENGTH = 400


def load_reviews(spark: SparkSession, source: Source) -> DataFrame:
    return load(
        spark,
        source,
        "product_reviews",
        require=["review_id", "review_text", "overall"],
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop blank, unrated and neutral reviews, prepend the title, and deduplicate by text, keeping the lowest ID."""
    title = (
        F.coalesce(text.strip("summary"), F.lit(""))
        if "summary" in reviews.columns
        else F.lit("")
    )
    full_text = text.strip(
        F.concat(title, F.lit(" . "), text.strip("review_text")), " ."
    )
    valid_df = reviews.where(
        (F.col("overall") != NEUTRAL_RATING) & ~text.is_blank("review_text")
    )
    deduplicated_df = deduplicate_keep_first(
        valid_df.withColumn("text", full_text), ["text"], "review_id", carry=["overall"]
    )
    return deduplicated_df.selectExpr(
        "review_id",
        "text",
        "overall",
        f"int(overall >= {MIN_POSITIVE_RATING}) AS sentiment",
    )


def load_corpus(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned corpus without materializing it."""
    return clean_reviews(load(spark, source, "product_reviews"))


def compute_cleaning_statistics(
    reviews: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Return one row of statistics covering all ``reviews``; ``word_counts`` holds the corpus's ``sentiment`` and ``words``."""
    spark = reviews.sparkSession
    quality_counts_df = reviews.select(
        text.is_blank("review_text").alias("no_text"),
        F.expr("overall IS NULL AS no_rating"),
        F.expr(f"overall <=> {NEUTRAL_RATING} AS neutral"),
    ).selectExpr(
        "count(1)",
        "count_if(no_text)",
        "count_if(no_rating)",
        "count_if(neutral)",
        "count_if(no_text OR no_rating OR neutral)",
    )
    corpus_stats_df = word_counts.selectExpr(
        "count_if(sentiment = 0)",
        "count_if(sentiment = 1)",
        "avg(sentiment)",
        "avg(words)",
    )
    quality_counts, (*class_balance, mean_words), word_stats = run_concurrently(
        spark,
        [
            quality_counts_df.first,
            corpus_stats_df.first,
            lambda: compute_column_quantiles(word_counts, ["words"], [MEDIAN, P95])[
                "words"
            ],
        ],
    )
    rows_loaded, *_, rows_dropped = quality_counts
    min_words, max_words = (
        int(word_stats.quantile(q)) if word_stats.n else None for q in (0, 1)
    )
    length_summary = (
        min_words,
        word_stats.median,
        mean_words,
        word_stats.quantile(P95),
        max_words,
    )
    return create_local_df(
        spark,
        [
            (
                *quality_counts,
                rows_loaded - rows_dropped - word_stats.n,
                word_stats.n,
                *class_balance,
                *length_summary,
            )
        ],
        """rows_loaded bigint, missing_text bigint, missing_rating bigint, neutral bigint, rows_dropped bigint,
           duplicates_removed bigint, rows_final bigint, n_negative bigint, n_positive bigint, positive_share double,
           words_min int, words_median double, words_mean double, words_p95 double, words_max int""",
    )


def _compute_word_counts(corpus: DataFrame) -> DataFrame:
    return corpus.select("sentiment", text.word_count("text").alias("words"))


def review_corpus_cleaning(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the labelled, deduplicated corpus and its cleaning statistics.

    Ratings of four stars or more are positive, three-star reviews are dropped as neutral, and the rest are negative.
    """
    reviews = load_reviews(spark, source)
    with job_output(spark, output) as out:
        corpus = out.table("corpus", clean_reviews(reviews))
        out.json(
            "cleaning_statistics",
            compute_cleaning_statistics(reviews, _compute_word_counts(corpus))
            .first()
            .asDict(),
        )
    return corpus


def review_cleaning_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Count dropped reviews by reason, and summarize the class balance and length of the remaining reviews.

    Returns one row. A review can fail several checks, so the per-reason counts may sum to more than ``rows_dropped``.
    """
    reviews = load(spark, source, "product_reviews")
    return compute_cleaning_statistics(
        reviews, materialize(_compute_word_counts(clean_reviews(reviews)))
    )


def review_text_normalization(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each corpus text by removing URLs and tags, lowercasing and collapsing whitespace.

    Nothing else is removed, because stop words such as 'not' carry sentiment.
    """
    normalized_df = load_corpus(spark, source).select(
        "review_id", text.normalize("text").alias("clean_text")
    )
    return normalized_df.withColumn("n_words", text.word_count("clean_text"))


def review_length_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram of words per review, to help choose the fixed sequence length.

    There are 40 bins, and the last one includes all reviews longer than ``MAX_PLOTTED_LENGTH``.
    """
    word_counts = materialize(
        _compute_word_counts(load_corpus(spark, source)).selectExpr(
            "'words' AS unit", "words"
        )
    )
    return charts.histogram(
        word_counts,
        ["unit"],
        F.expr(f"least(words, {MAX_PLOTTED_LENGTH})"),
        LENGTH_BINS,
    ).drop("unit")
