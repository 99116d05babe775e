"""Fixed-size sampling for model fitting."""

from pyspark.sql import DataFrame

from axlework.functions.hashing import uniform


def bounded_sample(
    df: DataFrame, row_count: int, sample_size: int, id_column: str, seed: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest id hashes out of ``row_count`` rows, ordered by hash.

    Rows that are very unlikely to be selected are filtered out first, so the sort processes about twice
    ``sample_size`` rows in total rather than ``sample_size`` rows per task.
    """
    sample_key = uniform(id_column, "sample", seed)
    return (
        df.where(sample_key <= (2 * sample_size + 100) / max(row_count, 1))
        .orderBy(sample_key, id_column)
        .limit(sample_size)
    )
