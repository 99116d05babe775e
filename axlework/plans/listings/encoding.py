"""Fit preprocessing models on listings that have a price, save them, and apply them to all listings."""

from pyspark.sql import DataFrame, SparkSession

from axlework.ml.preprocessing import (
    CategoryEncoder,
    CategoryEncoderModel,
    NumericPreprocessorModel,
    NumericPreprocessor,
)
from axlework.plans.listings.features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    materialize_features,
)
from axlework.sources.output import job_output
from axlework.sources.tables import Source


def _load_listings(
    spark: SparkSession, source: Source, columns: list[str]
) -> DataFrame:
    return materialize_features(
        spark, source, ["listing_id", "selling_price IS NOT NULL AS fitted", *columns]
    )


def listing_numeric_transform(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scaler: str = "standard",
) -> DataFrame:
    """Impute, cap and scale the numeric columns; ``scaler`` is 'standard' or 'robust'.

    The model is fitted only on listings that have a price, flagged as ``fitted``. It is then saved, reloaded and
    applied to all listings, as it would be to new data.
    """
    preprocessor = NumericPreprocessor(
        NUMERIC_COLUMNS, cap=NUMERIC_COLUMNS, scaler=scaler
    )
    listings_df = _load_listings(spark, source, NUMERIC_COLUMNS)
    with job_output(spark, output) as out:
        preprocessor.fit(listings_df.where("fitted")).save(out.path("numeric_model"))
    return NumericPreprocessorModel.load(out.path("numeric_model")).transform(
        listings_df
    )


def listing_one_hot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns; values not seen in any priced listing are encoded as all zeros.

    ``positions`` lists the active indices in a listing's vector of length ``width``, and ``n_unseen`` counts its
    values that have no index. The encoder is saved and reloaded before it is applied.
    """
    listings_df = _load_listings(spark, source, CATEGORICAL_COLUMNS)
    with job_output(spark, output) as out:
        CategoryEncoder(CATEGORICAL_COLUMNS).fit(listings_df.where("fitted")).save(
            out.path("category_model")
        )
    model = CategoryEncoderModel.load(out.path("category_model"))
    return model.transform(listings_df).selectExpr(
        "listing_id",
        "hot_positions AS positions",
        f"{model.width} AS width",
        f"{len(CATEGORICAL_COLUMNS)} - size(hot_positions) AS n_unseen",
    )
