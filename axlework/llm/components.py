"""Connected components by randomised contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.execution import broadcast_if_small, materialize, materialize_and_count


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an edge list (``a``, ``b``) with the ``root`` of its connected component.

    Each iteration relabels a node to whichever of itself and its neighbours has the lowest hash. For any graph,
    an iteration is expected to remove at least a quarter of the nodes that still have edges, so the number of
    iterations is logarithmic and each processes less data. Every iteration is materialized to truncate lineage.
    """
    label_mappings = []
    edges_df, num_edges = materialize_and_count(_distinct_edges(input_edges_df))
    while num_edges:
        label_mappings.append(
            materialize(_find_min_neighbours(edges_df, seed=len(label_mappings)))
        )
        labels_df = broadcast_if_small(label_mappings[-1], 2 * num_edges)
        edges_df, num_edges = materialize_and_count(
            _distinct_edges(
                _relabel_nodes(_relabel_nodes(edges_df, "a", labels_df), "b", labels_df)
            )
        )

    roots_df = edges_df.toDF("node", "root").limit(0)
    for labels_df in reversed(label_mappings):
        roots_df = _relabel_nodes(labels_df, "root", roots_df)
    return roots_df


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("root")
    )


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        labels_df.toDF("old_name", "new_name"),
        F.col(column) == F.col("old_name"),
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("new_name", column)).drop(
        "old_name", "new_name"
    )
