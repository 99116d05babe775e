"""Traffic sign classification with class-balanced linear models on contrast, colour and edge features."""

from dataclasses import dataclass
from fractions import Fraction
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.errors import DataError
from axlework.execution import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    create_local_df,
    materialize,
)
from axlework.functions.hashing import SEED
from axlework.ml import training
from axlework.ml.classifiers import linear_discriminants
from axlework.ml.epochs import PlateauSchedule
from axlework.ml.stage import FittedStage
from axlework.ml.store import SavedModel, load_model, save_model
from axlework.operators import multiclass_metrics, pictures, splits
from axlework.plans.evaluation.signs import get_named_confused_pairs
from axlework.plans.signs import dataset
from axlework.sources.output import RunOutput, job_output
from axlework.sources.tables import Source, load

PURPOSE = "traffic sign"
VALIDATION_FRACTION = Fraction(15, 100)
# Candidate shrinkage values, tuned on the validation set.
SHRINKAGE_GRID = (0.3, 0.1, 0.01)


@dataclass
class DescriptorFeatures(FittedStage):
    """Copies the image ``descriptor`` column to ``features``."""

    columns: ClassVar = ["descriptor"]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", F.col("descriptor"))


TASK = training.TrainingTask(
    "file_id", "class_id", DescriptorFeatures(), training.TargetType.CLASS
)


@dataclass(frozen=True)
class _TrainingResult:
    model: PipelineModel
    metadata: dict
    test: DataFrame


def _prepare_examples(
    files: DataFrame, out: RunOutput, keep_files: bool = False
) -> tuple[DataFrame, splits.Split]:
    """Return the labelled images with descriptors, and a train/validation split of the training subset.

    Images without a valid class are written to a report.
    """
    labelled = materialize(dataset.get_labelled_images(files))
    images = pictures.filter_image_files(files).drop("path")
    if keep_files:
        images = images.withColumn("file", F.col("content"))
    index = broadcast_if_small(
        dataset.build_image_index(labelled).drop("path"), labelled.count()
    )
    examples, _ = run_concurrently(
        files.sparkSession,
        [
            lambda: materialize(
                pictures.with_descriptor(images).join(index, "file_id")
            ),
            lambda: out.csv(
                "pictures_without_class", dataset.get_invalid_class_images(labelled)
            ),
        ],
    )
    train_df = examples.where("subset = 'train'")
    return examples, splits.split_holdout(
        train_df, "file_id", VALIDATION_FRACTION, stratum="class_id", name="validation"
    )


def _train_and_save(files: DataFrame, out: RunOutput) -> _TrainingResult:
    """Fit one linear discriminant model per shrinkage value and save the one with the highest validation accuracy."""
    examples, split = _prepare_examples(files, out)
    prepared = training.PreparedData.of(TASK, split.side("train"))
    lda_models = linear_discriminants(prepared.examples, SHRINKAGE_GRID)
    models = {
        f"shrinkage_{shrinkage}": prepared.pipeline(model)
        for shrinkage, model in zip(SHRINKAGE_GRID, lda_models)
    }
    val_predictions = training.predict(TASK, models, split.side("validation"))
    accuracies = dict(
        val_predictions.groupBy("model")
        .agg(F.expr("avg(int(score = actual))"))
        .collect()
    )
    best_name = max(models, key=lambda name: accuracies.get(name, 0))
    metadata = {
        "model": best_name,
        "validation_accuracy": accuracies.get(best_name),
        "rows": split.sizes,
        "class_names": dataset.read_class_names(files),
    }
    save_model(out, PURPOSE, models[best_name], metadata)
    return _TrainingResult(
        models[best_name], metadata, examples.where("subset = 'test'")
    )


def _score_images(files: DataFrame, model: str | None) -> tuple[DataFrame, SavedModel]:
    """Score every readable image with a saved model, training and saving one first if ``model`` is None."""
    if model is None:
        with job_output(files.sparkSession, None) as out:
            _train_and_save(files, out)
        model = out.location
    saved_model = load_model(files.sparkSession, model, PURPOSE)
    return (
        saved_model.pipeline.transform(
            pictures.with_descriptor(pictures.filter_image_files(files))
        ),
        saved_model,
    )


def sign_model_training(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train and save the classifier, then evaluate it once on the test set.

    Returns a single row of image counts, accuracies and F1 averages. Also writes the classification report, the
    confusion matrix and the most frequently confused class pairs.
    """
    with job_output(spark, output) as out:
        trained = _train_and_save(load(spark, source, "sign_files"), out)
        predictions = materialize(
            trained.model.transform(trained.test).selectExpr(
                "'discriminant' AS model",
                "class_id AS actual_class",
                "score AS predicted_class",
            )
        )
        reports = {
            "confusion_matrix": lambda: multiclass_metrics.confusion_matrix(
                predictions, ["model"], dataset.NUM_CLASSES
            ),
            "confused_pairs": lambda: get_named_confused_pairs(
                predictions, trained.metadata["class_names"]
            ),
        }
        class_report = multiclass_metrics.classification_report(
            predictions, ["model"], dataset.NUM_CLASSES
        )
        f1_by_label, test_counts, _ = run_concurrently(
            spark,
            [
                lambda: dict(
                    out.report("classification_report", class_report)
                    .select("label", "f1")
                    .collect()
                ),
                predictions.selectExpr(
                    "count(1)", "count_if(actual_class != predicted_class)"
                ).first,
                lambda: out.csvs(reports),
            ],
        )
        split_sizes = trained.metadata["rows"]
        val_accuracy = trained.metadata["validation_accuracy"]
        test_metrics = map(f1_by_label.get, ("accuracy", "macro", "weighted"))
        result = create_local_df(
            spark,
            [
                (
                    split_sizes["train"],
                    split_sizes["validation"],
                    *test_counts,
                    val_accuracy,
                    *test_metrics,
                )
            ],
            """n_train bigint, n_validation bigint, n_test bigint, n_incorrect bigint,
               validation_accuracy double, accuracy double, macro_f1 double, weighted_f1 double""",
        )
        out.json("metrics", result.first().asDict())
    return result


def sign_batch_scoring(
    spark: SparkSession, source: Source, model: str | None = None
) -> DataFrame:
    """Classify every readable image, training and saving a model first if ``model`` is None.

    Predictions depend only on the pixels, never on the path. Class names come from the saved model's metadata.
    """
    scored, saved_model = _score_images(load(spark, source, "sign_files"), model)
    name_col = dataset.class_name("score", saved_model.metadata["class_names"])
    return scored.select(
        "file_id",
        "path",
        F.col("score").alias("class_id"),
        name_col.alias("class_name"),
        "confidence",
    )


def sign_class_probabilities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return the 43 class probabilities for every readable image.

    If ``model`` is None, a model is trained and saved first. The probabilities are also written as a
    ``model_outputs`` table for the sign evaluation jobs. ``subset`` and ``actual`` are null for images without
    a valid label.
    """
    files = load(spark, source, "sign_files")
    scored, saved_model = _score_images(files, model)
    index = broadcast_if_small(
        dataset.build_image_index(dataset.get_labelled_images(files)).drop("path")
    )
    outputs = scored.join(index, "file_id", "left").selectExpr(
        "file_id AS item_id",
        "'sign' AS task",
        f"'{saved_model.metadata['model']}' AS model",
        "int(NULL) AS fold",
        "double(class_id) AS actual",
        "double(NULL) AS score",
        f"probabilities || array_repeat(0D, {dataset.NUM_CLASSES} - size(probabilities)) AS class_scores",
        "subset",
    )
    with job_output(spark, output) as out:
        return out.table("model_outputs.parquet", outputs).select(
            "item_id", "subset", "actual", "class_scores"
        )


def sign_augmented_training(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    augment: bool = True,
    epochs: int = PlateauSchedule.max_epochs,
    seed: int = SEED,
) -> DataFrame:
    """Train a softmax classifier with random rotation, translation and zoom augmentation resampled every epoch.

    Returns the training history, one row per epoch. Training stops early when the validation loss plateaus. The
    epoch with the highest validation accuracy is flagged ``best``; only its model is saved and evaluated on the
    test set.
    """
    files = load(spark, source, "sign_files")
    with job_output(spark, output) as out:
        examples, split = _prepare_examples(files, out, keep_files=True)
        if not all(split.sizes.values()):
            raise DataError(
                "Training needs pictures to learn from and pictures to validate with."
            )
        train_df = split.side("train").selectExpr(
            "file_id", "file AS content", "class_id AS label"
        )
        weighted = training.with_class_weights(
            train_df, "label", training.compute_class_weights(train_df, "label")
        )
        partitioned = weighted.repartition(
            spark.sparkContext.defaultParallelism, "file_id"
        ).sortWithinPartitions("file_id")
        resized = checkpoint(pictures.resize_to_tensor_size(partitioned))

        def build_epoch_features(epoch: int) -> DataFrame:
            affine_params = (
                pictures.random_affine_params(F.struct("file_id", F.lit(epoch)), seed)
                if augment
                else None
            )
            return pictures.with_descriptor(resized, affine_params).withColumnRenamed(
                "descriptor", "features"
            )

        val_df = split.side("validation").selectExpr(
            "descriptor AS features", "class_id AS label", "1D AS weight"
        )
        history = list(
            PlateauSchedule(epochs).run(
                build_epoch_features, materialize(val_df), dataset.NUM_CLASSES
            )
        )
        best = max(history, key=lambda epoch: epoch.val_accuracy)
        model = PipelineModel(
            [TASK.encoder, best.model, training.ScoreTransformer(TASK.kind)]
        )
        predictions = model.transform(examples.where("subset = 'test'"))
        test_metrics = predictions.selectExpr(
            "count(1) AS n_test", "avg(int(score = class_id)) AS accuracy"
        ).first()

        split_sizes = split.sizes["train"], split.sizes["validation"]
        history_df = create_local_df(
            spark,
            [
                (
                    e.epoch,
                    *split_sizes,
                    *e[1:-1],
                    e is best,
                    test_metrics.accuracy if e is best else None,
                )
                for e in history
            ],
            """epoch int, n_train bigint, n_validation bigint, rate double, loss double, accuracy double,
               val_loss double, val_accuracy double, best boolean, test_accuracy double""",
        )
        metadata = {
            "model": "softmax",
            "epoch": best.epoch,
            "validation_accuracy": best.val_accuracy,
        }
        class_names = dataset.read_class_names(files)
        save_model(
            out,
            PURPOSE,
            model,
            {**metadata, "rows": split.sizes, "class_names": class_names},
        )
        out.csv("history", history_df)
        out.json("metrics", {**metadata, **test_metrics.asDict()})
    return history_df.drop("rate")
