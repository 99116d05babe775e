"""Readers that parse raw files into the tables defined in ``axlework.sources.tables``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from axlework.execution import broadcast_if_small, materialize
from axlework.operators.ordering import OrderedRows
from axlework.operators.validation import require_columns
from axlework.sources import filesystem
from axlework.sources.tables import SCHEMAS

# CSV values that are read as null.
MISSING_MARKERS = (
    "",
    "#N/A",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maps the headers of a sensor log export to column names.
SENSOR_HEADERS = {
    "UDI": "udi",
    "Product ID": "product_id",
    "Type": "machine_type",
    "Air temperature [K]": "air_temp_k",
    "Process temperature [K]": "process_temp_k",
    "Rotational speed [rpm]": "speed_rpm",
    "Torque [Nm]": "torque_nm",
    "Tool wear [min]": "tool_wear_min",
    "Machine failure": "machine_failure",
    "TWF": "twf",
    "HDF": "hdf",
    "PWF": "pwf",
    "OSF": "osf",
    "RNF": "rnf",
}

# Maps the JSON fields of a review export to column names.
REVIEW_FIELD_MAPPING = {
    "asin": "product_code",
    "summary": "summary",
    "reviewText": "review_text",
    "overall": "overall",
}


def with_row_number(scan_df: DataFrame, id_column: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file path and then by position in the file.

    Only one summary row per file split is sorted; the data itself is not shuffled.
    """
    split_keys = ["_file", "_offset"]
    df = materialize(
        scan_df.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _offset",
            "monotonically_increasing_id() AS _serial",
        )
    )
    split_sizes = df.groupBy(*split_keys).agg(
        F.expr("count(1) AS _size"), F.expr("max(_serial) AS _last_serial")
    )
    split_ends = OrderedRows.by_value(
        split_sizes, [], [F.col(name) for name in split_keys]
    ).running(_end=(F.sum, F.col("_size")))
    return df.join(broadcast_if_small(split_ends.result()), split_keys).selectExpr(
        f"_end - _last_serial + _serial AS {id_column}",
        *(f"`{name}`" for name in scan_df.columns),
    )


def read_lines(
    spark: SparkSession, path: str, id_column: str = "line_id", column: str = "raw_line"
) -> DataFrame:
    """Read text files as numbered lines. The default column names match the ``fuel_lines`` schema."""
    filesystem.require_path(spark, path, "Input")
    return with_row_number(spark.read.text(path), id_column).withColumnRenamed(
        "value", column
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    optional: Sequence[str] = (),
    header_mapping: Mapping[str, str] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read CSV files with a header row into ``schema``, matching columns by name rather than by position.

    The first schema column is the row id, which is generated if the files lack it. Missing ``optional``
    columns are filled with nulls; any other missing column raises an error. Extra columns are kept as
    strings. Values that fail to cast become null. ``header_mapping`` maps CSV headers to column names.
    """
    filesystem.require_path(spark, path, "Input")
    target_schema = StructType.fromDDL(schema)
    id_column, *data_columns = target_schema.names
    header_mapping = header_mapping or {}
    raw_df = spark.read.csv(
        path, header=True, sep=separator, escape='"', enforceSchema=False
    )
    source_columns = [header_mapping.get(header, header) for header in raw_df.columns]
    require_columns(
        source_columns, [name for name in data_columns if name not in optional], path
    )
    if id_column not in source_columns:
        raw_df = with_row_number(raw_df, id_column)
    raw_df = raw_df.withColumnsRenamed(dict(header_mapping))
    return raw_df.select(
        *(
            _cast_field(field, field.name in raw_df.columns).alias(field.name)
            for field in target_schema
        ),
        *(f"`{name}`" for name in source_columns if name not in target_schema.names),
    )


def _cast_field(field: StructField, is_present: bool) -> Column:
    if not is_present:
        return F.lit(None).cast(field.dataType)
    raw_value = F.col(field.name).cast("string")
    value = F.when(~raw_value.isin(*MISSING_MARKERS), raw_value)
    if isinstance(field.dataType, IntegralType):
        # Exports write integers as floats ("2014.0") when the column contains nulls.
        value = F.regexp_replace(value, r"\.0*\z", "")
    return value.try_cast(field.dataType)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``car_listings`` from CSV with a header row. ``selling_price`` is optional, to allow unpriced listings."""
    return read_csv(spark, path, SCHEMAS["car_listings"], optional=["selling_price"])


def read_sensor_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ``machine_readings`` from a sensor log CSV. Scoring input needs only the machine type and sensor columns.

    Missing label and failure flag columns are dropped rather than null-filled, so jobs that require them can
    report them as missing.
    """
    label_columns = ["machine_failure", "twf", "hdf", "pwf", "osf", "rnf"]
    df = read_csv(
        spark,
        path,
        SCHEMAS["machine_readings"],
        ["product_id", "read_at", *label_columns],
        SENSOR_HEADERS,
    )
    source_columns = {
        SENSOR_HEADERS.get(header, header)
        for header in spark.read.csv(path, header=True).columns
    }
    return df.drop(*(name for name in label_columns if name not in source_columns))


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read ``product_reviews`` from plain or gzipped JSON Lines. Fails if the text or rating field is entirely null."""
    filesystem.require_path(spark, path, "Input")
    scan_df = spark.read.schema(
        "asin string, summary string, reviewText string, overall string"
    ).json(path)
    df = with_row_number(scan_df, "review_id")
    required = ["reviewText", "overall"]
    require_columns(
        [name for name in required if not df.where(F.isnotnull(name)).isEmpty()],
        required,
        path,
    )
    rating = F.nanvl(F.col("overall").try_cast("double"), F.lit(None))
    return df.withColumnsRenamed(REVIEW_FIELD_MAPPING).withColumn("overall", rating)


def read_tree(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Read ``folder`` recursively as ``file_id``, relative ``path`` and ``content`` (the ``sign_files`` schema).

    The id is a hash of the relative path, so it is stable as files are added. File contents are read only if a
    job uses them. Spark's file listing skips empty and hidden files.
    """
    filesystem.require_path(spark, folder, "Input folder")
    root = filesystem.qualify_path(spark, folder).rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter=names)
        .load(folder)
    )
    path = F.substr("path", F.lit(len(root) + 2))
    return files.select(
        F.shiftrightunsigned(F.xxhash64(path), 1).alias("file_id"),
        path.alias("path"),
        "content",
    )


def read_scene_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``scene_files`` from the parent directory of ``scenes/``. Annotations are Latin-1; images are not read."""
    text_files = read_tree(spark, folder, "*.txt").withColumn(
        "content", F.decode("content", "ISO-8859-1")
    )
    other_files = read_tree(spark, folder).where(~F.col("path").endswith(".txt"))
    return text_files.unionByName(
        other_files.withColumn("content", F.expr("string(NULL)"))
    )


_READERS = {
    "fuel_lines": read_lines,
    "car_listings": read_listings,
    "machine_readings": read_sensor_log,
    "product_reviews": read_reviews,
    "sign_files": read_tree,
    "scene_files": read_scene_tree,
    "street_files": read_tree,
}


def read_raw(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read ``table`` as Parquet if ``path`` ends in ``.parquet``, otherwise in its raw source format."""
    if path.rstrip("/").endswith(".parquet"):
        filesystem.require_path(spark, path, "Input")
        return spark.read.parquet(path)
    if table in _READERS:
        return _READERS[table](spark, path)
    if table == "model_outputs":
        filesystem.require_path(spark, path, "Input")
        return spark.read.schema(SCHEMAS[table]).json(path)
    return read_csv(spark, path, SCHEMAS[table])
