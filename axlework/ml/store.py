"""Saving and loading fitted pipelines together with their metadata."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from axlework import __version__
from axlework.errors import DataError
from axlework.ml.stage import class_name
from axlework.sources import filesystem
from axlework.sources.output import RunOutput, get_current_run_path

# Allowlist of packages from which a saved model's stages may be loaded.
_STAGE_PACKAGES = ("axlework.", "pyspark.ml.")


@dataclass(frozen=True)
class SavedModel:
    pipeline: PipelineModel
    metadata: dict
    folder: str


def save_model(
    output: RunOutput, purpose: str, pipeline: PipelineModel, metadata: Mapping
) -> str:
    """Save the pipeline and its metadata to the run directory and return the location to pass to ``load_model``."""
    for index, stage in enumerate(pipeline.stages):
        stage.save(output.path(f"model/{index}"))
    stage_classes = [class_name(type(stage)) for stage in pipeline.stages]
    run_info = {
        "purpose": purpose,
        "run_id": output.run_id,
        "app_version": __version__,
        "saved_at": datetime.now(UTC),
    }
    output.json("model_metadata", {**run_info, **metadata, "stages": stage_classes})
    return f"{output.location}/{output.run_id}"


def has_model(spark: SparkSession, location: str) -> bool:
    return filesystem.exists(
        spark,
        f"{get_current_run_path(spark, location) or location}/model_metadata.json",
    )


def load_model(spark: SparkSession, location: str, purpose: str) -> SavedModel:
    """Load a model from a run directory, or from the latest run under a training job's output location."""
    run_path = get_current_run_path(spark, location) or location
    filesystem.require_path(
        spark, f"{run_path}/model_metadata.json", f"Saved {purpose} model"
    )
    metadata = json.loads(
        filesystem.read_text(spark, f"{run_path}/model_metadata.json")
    )
    if metadata["purpose"] != purpose:
        raise DataError(
            f"{location} holds a {metadata['purpose']} model, not a {purpose} model."
        )
    stages = [
        _load_stage(stage_class, f"{run_path}/model/{index}")
        for index, stage_class in enumerate(metadata["stages"])
    ]
    return SavedModel(PipelineModel(stages), metadata, run_path)


def _load_stage(stage_class: str, path: str) -> Transformer:
    if not stage_class.startswith(_STAGE_PACKAGES):
        raise DataError(f"{path} holds a stage of the unknown kind {stage_class}.")
    return resolve_name(stage_class).load(path)
