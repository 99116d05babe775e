"""Top-k selection, ranking, best-row flags and seeded sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlework.functions.hashing import SEED, seeded_hash_key
from axlework.operators.ordering import OrderedRows


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank; ``order`` must have no ties.

    Up to the window group limit threshold, Spark prunes each input partition to ``k`` rows per group before
    the shuffle, so skewed groups cost no more than others. A larger ``k`` falls back to block-wise ranking.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_rank(df, keys, order, rank_col)
    else:
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    return ranked_df.where(F.col(rank_col) <= k)


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based rank within each group; ``order`` must have no ties. Materializes the input."""
    ranked_df = OrderedRows.by_value(df, keys, order).numbered(rank_col).result()
    return ranked_df.select(*df.columns, F.col(rank_col).cast("int"))


def flag_best(
    df: DataFrame, order: Sequence[Column], flag_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a boolean column that is true only for the first row of each group when sorted by ``order``."""
    return with_rank(df, keys, order, flag_col).withColumn(
        flag_col, F.col(flag_col) == 1
    )


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    sample_size: int,
    rank_col: str = "draw",
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows from each group, without replacement."""
    return top_k_per_group(
        df,
        keys,
        [seeded_hash_key(*keys, id_column, seed=seed), F.col(id_column)],
        sample_size,
        rank_col,
    )


def sample_balanced_per_group(
    df: DataFrame, keys: Sequence[str], id_column: str, sample_size: int
) -> DataFrame:
    """Sample up to half of ``sample_size`` from each group's incorrect rows, and the rest from its ``correct`` rows."""
    sampled_df = sample_per_group(df, [*keys, "correct"], id_column, sample_size).where(
        f"correct OR draw <= {sample_size // 2}"
    )
    incorrect_count = F.count_if(~F.col("correct")).over(Window.partitionBy(*keys))
    return (
        sampled_df.withColumn("_wrong", incorrect_count)
        .where(f"NOT correct OR draw <= {sample_size} - _wrong")
        .drop("_wrong")
    )
