"""Base classes and persistence for this library's pipeline stages."""

import json
from base64 import b64decode, b64encode
from dataclasses import fields

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from axlework.sources import filesystem


class Learner(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class FittedStage(Model, MLReadable, MLWritable):
    """A dataclass of fitted statistics that can be saved and loaded standalone or within a ``PipelineModel``.

    Statistics that grow with the data are held as DataFrames and saved as Parquet next to the JSON metadata.
    """

    kinds: dict[str, type] = {}

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        FittedStage.kinds[class_name(cls)] = cls

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        tables = {}

        def serialize(obj: object) -> dict:
            if not isinstance(obj, DataFrame):
                return _to_record(obj)
            tables[name := f"table-{len(tables)}"] = obj
            return {"class": class_name(DataFrame), "name": name}

        metadata_json = json.dumps(self.stage, default=serialize)
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        filesystem.write_text(self.sparkSession, f"{path}/metadata", metadata_json)


class _StageReader(MLReader):
    def load(self, path: str) -> FittedStage:
        def deserialize(record: dict) -> object:
            if record.get("class") == class_name(DataFrame):
                return self.sparkSession.read.parquet(f"{path}/{record['name']}")
            return _from_record(record)

        return json.loads(
            filesystem.read_text(self.sparkSession, f"{path}/metadata"),
            object_hook=deserialize,
        )


def class_name(cls: type) -> str:
    return f"{cls.__module__}.{cls.__name__}"


def _to_record(obj: FittedStage | np.ndarray) -> dict:
    if isinstance(obj, np.ndarray):
        payload = {
            "dtype": obj.dtype.str,
            "shape": obj.shape,
            "bytes": b64encode(obj.tobytes()).decode(),
        }
    else:
        payload = {field.name: getattr(obj, field.name) for field in fields(obj)}
    return {"class": class_name(type(obj)), **payload}


def _from_record(record: dict) -> object:
    qualified_name = str(record.get("class"))
    if qualified_name == class_name(np.ndarray):
        return np.frombuffer(b64decode(record["bytes"]), record["dtype"]).reshape(
            record["shape"]
        )
    stage_cls = FittedStage.kinds.get(qualified_name)
    return (
        stage_cls(**{name: value for name, value in record.items() if name != "class"})
        if stage_cls
        else record
    )
