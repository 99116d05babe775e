"""Train/test splits and data leakage checks for listings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import (
    run_concurrently,
    collect_aggregates,
    create_local_df,
    materialize,
)
from axlework.ml.preprocessing import NumericPreprocessorModel, NumericPreprocessor
from axlework.ml.training import NUM_FOLDS
from axlework.operators import splits
from axlework.operators.distribution import group_medians, melt
from axlework.operators.order_statistics import (
    MEDIAN,
    OrderStatistics,
    compute_column_quantiles,
)
from axlework.plans.listings.features import (
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    load_features,
    materialize_features,
)
from axlework.sources.output import RunOutput, job_output
from axlework.sources.tables import Source, load

ROW_WISE_TEST_FRACTION = 0.25
PREPARER = NumericPreprocessor(NUMERIC_COLUMNS, cap=NUMERIC_COLUMNS)
# Relative tolerance for comparing a fitted statistic with its recomputed value.
TOLERANCE = 1e-9


def _is_test_row() -> Column:
    return splits.is_held_out("listing_id", ROW_WISE_TEST_FRACTION)


def _is_close(fitted: float | None, recomputed: float | None) -> bool:
    if fitted is None or recomputed is None:
        return fitted is recomputed
    return abs(fitted - recomputed) <= TOLERANCE * max(1, abs(recomputed))


def _training_mean(name: str, learned: Mapping[str, float | None]) -> Column:
    """Recompute the training mean after imputation and clipping, independently of the model's transform."""
    fill, lower, upper = (
        F.lit(learned[statistic]).cast("double")
        for statistic in ("fill", "lower", "upper")
    )
    return F.avg(
        F.when(
            ~F.col("is_test"), F.least(F.greatest(F.coalesce(name, fill), lower), upper)
        )
    )


def check_against_training_rows(
    features: DataFrame, model: NumericPreprocessorModel
) -> dict:
    """Check in a single pass that each fill value is a training median and each centre is the training mean.

    Also returns the test row count and the scaled test means, which should be close to but not exactly 0.
    """

    def build_check_aggregates(name: str) -> Column:
        column_stats = model.statistics[name]
        train_value = F.when(~F.col("is_test"), F.col(name))
        max_side_count = F.greatest(
            F.count_if(train_value < column_stats["fill"]),
            F.count_if(train_value > column_stats["fill"]),
        )
        test_mean = F.expr(f"avg(if(is_test, {model.sql(name)}, NULL))")
        return F.struct(
            2 * max_side_count <= F.count(train_value),
            _training_mean(name, column_stats),
            test_mean,
        )

    split_df = features.withColumn("is_test", _is_test_row())
    aggregates = collect_aggregates(
        split_df,
        test_rows=F.count_if("is_test"),
        **{name: build_check_aggregates(name) for name in NUMERIC_COLUMNS},
    )
    median_checks, train_means, test_means = zip(
        *(aggregates[name] for name in NUMERIC_COLUMNS)
    )
    fitted_means = (model.statistics[name]["center"] for name in NUMERIC_COLUMNS)
    return {
        "medians_ok": all(median_checks),
        "means_ok": all(map(_is_close, fitted_means, train_means)),
        "test_rows": aggregates["test_rows"],
        "scaled_test_means": dict(zip(NUMERIC_COLUMNS, test_means)),
    }


def write_leakage_check(
    features: DataFrame, pooled_stats: Mapping[str, OrderStatistics], out: RunOutput
) -> DataFrame:
    """Fit the preprocessor on the training set, validate it against those rows, and write the fitted statistics."""
    model = PREPARER.fit(features.where(~_is_test_row()))
    fitted_stats = model.statistics
    check_results = check_against_training_rows(features, model)
    test_rows = check_results["test_rows"]

    def build_report_row(name: str) -> tuple:
        fitted_values = (
            fitted_stats[name][statistic]
            for statistic in ("lower", "upper", "center", "spread")
        )
        train_rows = pooled_stats[name].n + pooled_stats[name].missing - test_rows
        return (
            name,
            train_rows,
            test_rows,
            fitted_stats[name]["fill"],
            pooled_stats[name].median,
            *fitted_values,
        )

    report_df = create_local_df(
        out.spark,
        map(build_report_row, NUMERIC_COLUMNS),
        """feature string, train_rows bigint, test_rows bigint, train_median double, pooled_median double,
           lower_fence double, upper_fence double, capped_mean double, capped_std double""",
    )
    out.json("leakage_check", {**check_results, "features": report_df})
    return report_df


def listing_leakage_check(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compare the statistics fitted on the training set with the medians of the full dataset.

    A quarter of the listings are held out by ID hash. Their values can affect only
    ``pooled_median``.
    """
    features = materialize_features(spark, source, ["listing_id", *NUMERIC_COLUMNS])
    with job_output(spark, output) as out:
        return write_leakage_check(
            features, compute_column_quantiles(features, NUMERIC_COLUMNS, [MEDIAN]), out
        )


def listing_fit_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate two preprocessor fits against recomputed training medians and means.

    The fit on the training set must match. The fit on the full dataset is a control: a mismatch there
    shows that the audit can detect leakage.
    """
    features = materialize_features(
        spark, source, ["listing_id", *NUMERIC_COLUMNS]
    ).withColumn("is_test", _is_test_row())
    train_df = features.where("NOT is_test")
    train_model, pooled_model, train_medians = run_concurrently(
        spark,
        [
            lambda: PREPARER.fit(train_df),
            lambda: PREPARER.fit(features),
            lambda: dict(
                group_medians(
                    melt(train_df, NUMERIC_COLUMNS, "double"),
                    ["column_name"],
                    F.col("value"),
                ).collect()
            ),
        ],
    )
    stats_by_fit = {"train": train_model.statistics, "pooled": pooled_model.statistics}
    train_means = collect_aggregates(
        features,
        **{
            fitted_on: F.array(*map(_training_mean, stats, stats.values()))
            for fitted_on, stats in stats_by_fit.items()
        },
    )

    def compare(fitted: float | None, recomputed: float | None) -> tuple:
        return fitted, recomputed, _is_close(fitted, recomputed)

    audit_df = create_local_df(
        spark,
        [
            (
                fitted_on,
                name,
                *compare(stats[name]["fill"], train_medians.get(name)),
                *compare(stats[name]["center"], mean),
            )
            for fitted_on, stats in stats_by_fit.items()
            for name, mean in zip(stats, train_means[fitted_on])
        ],
        """fitted_on string, feature string, fitted_median double, train_median double, median_ok boolean,
           fitted_mean double, train_mean double, mean_ok boolean""",
    )
    check_aggregates = (
        F.bool_and(f"{statistic}_ok").alias(f"{statistic}s_ok")
        for statistic in ("median", "mean")
    )
    with job_output(spark, output) as out:
        out.json(
            "fit_audit",
            {
                "fits": audit_df.groupBy("fitted_on").agg(*check_aggregates),
                "features": audit_df,
            },
        )
    return audit_df


def listing_split_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate listings that a row-wise split would put in both the training and test sets.

    Returns one row per group of identical raw listings, with its row count in each set. This overlap would
    leak training rows into evaluation, which is why training deduplicates first.
    """
    overlap_df = splits.find_split_overlap(
        load(spark, source, "car_listings"), RAW_COLUMNS, "listing_id", _is_test_row()
    )
    return overlap_df.drop(*RAW_COLUMNS)


def listing_holdout_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Hold out exactly a fifth of the priced, deduplicated listings and assign the rest to five folds.

    The assignment depends only on the listing IDs, so it is independent of partitioning and row order.
    """
    priced_df = materialize(
        load_features(spark, source).where("selling_price > 0").select("listing_id")
    )
    split = splits.split_holdout(priced_df, "listing_id", folds=NUM_FOLDS)
    splits.require_disjoint(split, "listing_id")
    return split.rows
