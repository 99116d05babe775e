"""Helpers for building test DataFrames and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql.types import StructType

from axlework.execution import create_local_df
from axlework.sources.tables import SCHEMAS
from axlework.specifications import load_specifications


def table(spark, name, records):
    """Build a DataFrame from dictionaries using the named table's schema. Missing columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_df(
        spark,
        [tuple(record.get(column) for column in columns) for record in records],
        SCHEMAS[name],
    )


def source(spark, **tables):
    return {name: table(spark, name, records) for name, records in tables.items()}


def make_requests(kind, payloads):
    return [
        {"request_id": request_id, "kind": kind, "payload": payload}
        for request_id, payload in enumerate(payloads)
    ]


def collect_tuples(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def by(df, key):
    return {row[key]: row for row in df.collect()}


def run_specification(data_dir, name):
    """Run the named SQL specification in DuckDB over the tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(load_specifications()[name]).to_arrow_table()


def is_close(a, b, tolerance=1e-7):
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(is_close(x, y, tolerance) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that two lists of tuples are equal, ignoring row order and comparing floats within a tolerance."""

    def sort_key(row):
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_specification(df, data_dir, name):
    expected = run_specification(data_dir, name)
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_tuples(df),
        list(zip(*(column.to_pylist() for column in expected.columns))),
    )


def reference_roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]) + 1) / 2
    ).mean()


def get_published_path(output_dir):
    """Return the directory of the latest published run under ``output_dir``."""
    return Path(output_dir) / (Path(output_dir) / "CURRENT").read_text()


def list_output_names(output_dir):
    return {
        path.name
        for path in get_published_path(output_dir).iterdir()
        if not path.name.startswith(".")
    }


def read_output_json(output_dir, name):
    return json.loads((get_published_path(output_dir) / f"{name}.json").read_text())
