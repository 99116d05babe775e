"""Spark ML random forests and gradient-boosted trees, fitted on all examples and scored in the JVM."""

import math
import threading
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.execution import checkpoint, run_concurrently
from axlework.functions.hashing import SEED
from axlework.ml.classifiers import ProbabilityOfOne
from axlework.ml.examples import Examples, LabelStats
from axlework.ml.stage import FittedStage

MIN_LEAF_ROWS = 5

# Trees trained in one fit. Spark ML caches a sample count per row for each tree, and sends all trees to every task.
TREES_PER_SUBFOREST = 25
# Spark ML adds the partition index to the seed, so subforest seeds are spaced far apart.
_SEED_STEP = 1_000_003
_SORT_TREE_DEPTH = 10
_SORT_TREE_LEVELS = 1_000

# Memory limit for the split statistics that one random forest task aggregates per pass.
_MAX_STATS_MEMORY_MB = 16
# Beyond this depth, caching each row's node IDs is cheaper than traversing the trees on every pass.
_MOST_WALKED_DEPTH = 8
# Each forest fit uses a few hundred megabytes on the driver, and two concurrent fits keep the cores busy.
_FOREST_SEMAPHORE = threading.BoundedSemaphore(2)
# A subforest with at most one task per core leaves many cores idle during straggler tasks and between passes.
_NARROW_SUBFOREST_SEMAPHORE = threading.BoundedSemaphore(4)

# A forest's few expensive passes benefit from more partitions at far lower row counts than boosting's many cheap ones.
_FOREST_SINGLE_PARTITION_ROWS = 1_000
_BOOSTING_SINGLE_PARTITION_ROWS = 40_000


@dataclass(frozen=True)
class RandomForest:
    """Averages trees fitted on bootstrap samples; with ``classify``, predicts the probability that a 0/1 label is 1.

    Each node considers a random fraction ``input_share`` of the features. Unless the examples fit in one partition,
    the trees are trained in subforests of ``TREES_PER_SUBFOREST``, each on all examples.
    """

    trees: int
    depth: int
    input_share: float = 1.0
    classify: bool = False
    seed: int = SEED

    def fit(self, examples: Examples) -> PipelineModel:
        vectors_df, sizes = examples.dealt_vectors(_FOREST_SINGLE_PARTITION_ROWS), [
            self.trees
        ]
        spark = vectors_df.sparkSession
        num_partitions = vectors_df.rdd.getNumPartitions()
        if num_partitions > 1:
            vectors_df = sort_partitions_by_leaf(vectors_df, examples.labels)
            sizes = [
                min(TREES_PER_SUBFOREST, self.trees - offset)
                for offset in range(0, self.trees, TREES_PER_SUBFOREST)
            ]
        fit_fns = [
            partial(self._grove, vectors_df, number, size)
            for number, size in enumerate(sizes)
        ]
        # Each subforest fit caches all rows, so run them concurrently only if a single fit would leave cores idle.
        subforests = run_concurrently(
            spark,
            fit_fns,
            math.ceil(4 * spark.sparkContext.defaultParallelism / num_partitions),
        )
        return PipelineModel(
            [examples.layout, *subforests, SubforestAverager(sizes, self.classify)]
        )

    def _grove(self, vectors_df: DataFrame, number: int, num_trees: int) -> Model:
        estimator = (
            RandomForestClassifier if self.classify else RandomForestRegressor
        )(
            numTrees=num_trees,
            maxDepth=self.depth,
            featureSubsetStrategy=str(float(self.input_share)),
            minInstancesPerNode=MIN_LEAF_ROWS,
            maxMemoryInMB=_MAX_STATS_MEMORY_MB,
            cacheNodeIds=self.depth > _MOST_WALKED_DEPTH,
            checkpointInterval=-1,  # Lost node IDs can be recomputed from the checkpointed input.
            seed=self.seed + number * _SEED_STEP,
        )
        is_narrow = (
            1
            < vectors_df.rdd.getNumPartitions()
            <= vectors_df.sparkSession.sparkContext.defaultParallelism
        )
        with _NARROW_SUBFOREST_SEMAPHORE if is_narrow else _FOREST_SEMAPHORE:
            subforest = _fit_estimator(estimator, vectors_df, self.classify)
        if self.classify:
            return (
                subforest.setPredictionCol("")
                .setRawPredictionCol("")
                .setProbabilityCol(_subforest_column(number))
            )
        return subforest.setPredictionCol(_subforest_column(number))


@dataclass
class SubforestAverager(FittedStage):
    """Averages the subforest outputs into ``prediction``, weighted by the tree counts in ``sizes``."""

    sizes: list[int]
    classify: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = list(map(_subforest_column, range(len(self.sizes))))
        outputs = [
            vector_to_array(name)[1] if self.classify else F.col(name)
            for name in columns
        ]
        mean = sum(
            output * (size / sum(self.sizes))
            for output, size in zip(outputs, self.sizes)
        )
        return dataset.withColumn("prediction", mean).drop(*columns)


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted trees with learning rate ``rate``, using squared loss, or logistic loss if ``classify``."""

    trees: int
    depth: int
    rate: float
    classify: bool = False

    def fit(self, examples: Examples) -> PipelineModel:
        estimator = (GBTClassifier if self.classify else GBTRegressor)(
            maxIter=self.trees, maxDepth=self.depth, stepSize=self.rate
        )
        ensemble = _fit_estimator(
            estimator.setSeed(SEED),
            examples.dealt_vectors(_BOOSTING_SINGLE_PARTITION_ROWS),
            self.classify,
        )
        return PipelineModel(
            [
                examples.layout,
                ensemble,
                *([ProbabilityOfOne()] if self.classify else []),
            ]
        )


def sort_partitions_by_leaf(
    vectors_df: DataFrame, label_stats: LabelStats
) -> DataFrame:
    """Sort the rows within each partition by their leaf in a single decision tree.

    Consecutive rows then take similar paths through other trees too, which improves CPU cache locality. The tree
    is fitted on labels quantized to integers, whose sums are exact in any order, so the sort is deterministic.
    """
    quantized_label = F.rint(
        (F.col("label") - label_stats.low)
        / (label_stats.high - label_stats.low or 1)
        * _SORT_TREE_LEVELS
    )
    estimator = DecisionTreeRegressor(
        maxDepth=_SORT_TREE_DEPTH, leafCol="_leaf", seed=SEED
    )
    with_leaf_df = estimator.fit(
        vectors_df.withColumn("label", quantized_label)
    ).transform(vectors_df)
    return checkpoint(
        with_leaf_df.sortWithinPartitions("_leaf", "id").select(*vectors_df.columns)
    )


def _subforest_column(number: int) -> str:
    return f"_grove_{number}"


def _fit_estimator(
    estimator: Estimator, vectors_df: DataFrame, classify: bool
) -> Model:
    if classify:
        vectors_df = vectors_df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
    return estimator.setWeightCol("weight").fit(vectors_df)
