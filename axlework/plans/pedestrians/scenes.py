"""Load street-scene images and parse ground-truth bounding boxes from their annotation files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import ensure_parallelism
from axlework.functions.boxes import corners_to_xywh
from axlework.functions.text import regexp_extract_or_null
from axlework.operators.ranking import sample_per_group, top_k_per_group
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

PERSON_LABEL = "PASperson"

_ANNOTATION_PATH_PATTERN = r"\Ascenes/annotations/([^/]+)\.txt\z"
_NEGATIVE_IMAGE_PATTERN = r"\Ascenes/neg/[^/]+\.(?:png|jpg)\z"

# Only these two line types are parsed from an annotation file.
_IMAGE_LINE_PATTERN = r'Image filename\s*:\s*"([^"]*)"'
_BOX_LINE_PATTERN = (
    r'Bounding box for object [0-9]{1,9} "([A-Za-z]+)" \(Xmin, Ymin\) - \(Xmax, Ymax\) : '
    r"\(([0-9]{1,9}), ([0-9]{1,9})\) - \(([0-9]{1,9}), ([0-9]{1,9})\)"
)


def parse_annotation_boxes(content: Column) -> Column:
    """Parse the labelled boxes from annotation text in file order, keeping those with positive width and height."""

    def parse_box_line(line: Column) -> Column:
        label, *corners = (
            F.regexp_extract(line, _BOX_LINE_PATTERN, group) for group in range(1, 6)
        )
        return F.struct(
            label.alias("label"),
            F.struct(*corners_to_xywh(*(c.cast("int") for c in corners))).alias("box"),
        )

    lines = F.regexp_extract_all(
        F.coalesce(content, F.lit("")), F.lit(_BOX_LINE_PATTERN), 0
    )
    return F.filter(
        F.transform(lines, parse_box_line),
        lambda annotation: (annotation.box.w > 0) & (annotation.box.h > 0),
    )


def annotated_images(files: DataFrame) -> DataFrame:
    """Return ``image_id``, ``path`` and ``truths`` for each annotated image.

    An annotation resolves to the image it references or, if that is missing, to the image with the same file stem.
    If several annotations resolve to one image, the one with the lowest file ID is used.
    """
    stem = regexp_extract_or_null("path", _ANNOTATION_PATH_PATTERN, 1)
    candidate_paths = F.array(
        regexp_extract_or_null("content", _IMAGE_LINE_PATTERN, 1),
        *(
            F.concat(F.lit("scenes/pos/"), stem, F.lit(extension))
            for extension in (".png", ".jpg")
        ),
    )
    annotations = files.where(
        F.col("path").startswith("scenes/annotations/")
        & F.col("path").rlike(_ANNOTATION_PATH_PATTERN)
    )
    matched_df = (
        ensure_parallelism(annotations, "file_id")
        .withColumns(
            {
                "truths": parse_annotation_boxes(F.col("content")),
                "guesses": candidate_paths,
            }
        )
        .selectExpr(
            "file_id AS annotation_id",
            "truths",
            "posexplode(guesses) AS (preference, path)",
        )
        .join(files.selectExpr("file_id AS image_id", "path"), "path")
    )
    resolved_df = top_k_per_group(
        matched_df, ["annotation_id"], [F.col("preference")], 1
    )
    return top_k_per_group(
        resolved_df, ["image_id"], [F.col("annotation_id")], 1
    ).select("image_id", "path", "truths")


def get_negative_images(files: DataFrame) -> DataFrame:
    is_negative = F.col("path").startswith("scenes/neg/") & F.col("path").rlike(
        _NEGATIVE_IMAGE_PATTERN
    )
    return files.where(is_negative).selectExpr("file_id AS image_id", "path")


def get_evaluation_images(files: DataFrame) -> DataFrame:
    """Return the annotated and negative (pedestrian-free) images with ``truths`` and ``n_truths``."""
    images = annotated_images(files).join(
        get_negative_images(files), ["image_id", "path"], "full"
    )
    return images.withColumn(
        "n_truths", F.expr("bigint(coalesce(array_size(truths), 0))")
    )


def explode_ground_truth_boxes(images: DataFrame) -> DataFrame:
    """Explode ``truths`` into one row per box with ``box_idx``, ``label`` and ``box``, keeping the other columns."""
    exploded_df = images.selectExpr(
        "* EXCEPT (truths)", "posexplode(truths) AS (box_idx, truth)"
    )
    return exploded_df.selectExpr("* EXCEPT (truth)", "truth.*")


def scene_ground_truth(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per ground-truth box whose image exists.

    Corner coordinates are converted to position and size, and empty boxes are dropped. ``n_persons`` is the number
    of people in the box's image.
    """
    images = annotated_images(load(spark, source, "scene_files"))
    images_with_counts = images.withColumn(
        "n_persons",
        F.size(F.filter("truths", lambda annotation: annotation.label == PERSON_LABEL)),
    )
    with job_output(spark, output) as out:
        return out.table(
            "boxes",
            explode_ground_truth_boxes(images_with_counts).select(
                "image_id", "box_idx", "label", "box.*", "n_persons"
            ),
        )


def scene_seeded_sample(
    spark: SparkSession, source: Source, annotated: int = 288, negative: int = 20
) -> DataFrame:
    """Draw deterministic, fixed-size samples of the annotated and negative images.

    Intended for quick evaluations that are comparable across runs. A pool with too few images is returned in full.
    """
    files = load(spark, source, "scene_files")
    annotated_sample, negative_sample = (
        sample_per_group(
            images.selectExpr(f"'{pool}' AS pool", "image_id", "path"),
            ["pool"],
            "image_id",
            sample_size,
        )
        for pool, images, sample_size in (
            ("annotated", annotated_images(files), annotated),
            ("negative", get_negative_images(files), negative),
        )
    )
    return annotated_sample.union(negative_sample).selectExpr(
        "pool",
        "row_number() OVER (PARTITION BY pool ORDER BY path, image_id) AS draw",
        "image_id",
        "path",
    )
