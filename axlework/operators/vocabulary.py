"""Build a frequency-ordered vocabulary and encode texts as sequences of token ids."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.execution import collect_bounded
from axlework.operators.ranking import with_rank

PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2

# Maximum size of a vocabulary that is shipped to the executors.
MAX_WORDS = 1_000_000


def learn(texts: DataFrame, id_column: str, words: Column, id_limit: int) -> DataFrame:
    """Return ``token_id``, ``word`` and count ``n`` for the most frequent words, breaking ties by first occurrence."""
    # Pack the text id and word position into one number, because min() over a struct would force a sort of all words.
    text_offset = F.expr(f"CAST({id_column} AS decimal(20, 0)) * {2**31}")
    word_counts = (
        texts.select(text_offset.alias("text_start"), words.alias("words"))
        .select("text_start", F.posexplode_outer("words").alias("place", "word"))
        .groupBy("word")
        .agg(
            F.expr("count(word) AS n"), F.expr("min(text_start + place) AS first_seen")
        )
        .where("n > 0")
    )
    order_by = [F.desc("n"), F.col("first_seen")]
    ranked = with_rank(
        word_counts.orderBy(*order_by).limit(id_limit - FIRST_WORD_ID), [], order_by
    )
    return ranked.selectExpr(f"rank + {FIRST_WORD_ID - 1} AS token_id", "word", "n")


def collect_words(vocabulary: DataFrame) -> list[str]:
    """Collect the vocabulary's words to the driver, ordered by token id."""
    return [
        word
        for _, word in sorted(
            collect_bounded(vocabulary.select("token_id", "word"), MAX_WORDS, "words")
        )
    ]


def encode(
    texts: DataFrame, words: Column, vocabulary_words: list[str], sequence_length: int
) -> DataFrame:
    """Add ``n_tokens``, ``n_unknown`` and ``token_ids``, which holds the last ``sequence_length`` ids, left-padded.

    Words are looked up in Arrow batches within each partition, which avoids a shuffle.
    """

    @F.arrow_udf("array<int>")
    def lookup_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(vocabulary_words, pa.string())
        for batch in batches:
            indices = pc.index_in(batch.values, value_set=vocabulary)
            ids = pc.add(indices, pa.scalar(FIRST_WORD_ID, pa.int32())).fill_null(
                UNKNOWN_ID
            )
            yield type(batch).from_arrays(batch.offsets, ids)

    output_columns = {
        "n_tokens": F.size("_ids"),
        "n_unknown": F.expr(f"size(_ids) - size(array_remove(_ids, {UNKNOWN_ID}))"),
        "token_ids": F.expr(
            f"slice(concat(array_repeat({PADDING_ID}, {sequence_length}), _ids), -{sequence_length}, {sequence_length})"
        ),
    }
    return (
        texts.withColumn("_ids", lookup_token_ids(words))
        .withColumns(output_columns)
        .drop("_ids")
    )
