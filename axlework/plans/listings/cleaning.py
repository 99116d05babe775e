"""The listing cleaning job and its reports.

Missing values are imputed first, then the skewed columns are capped. Both steps preserve sort order, so the
quantiles of the parsed columns are computed once and reused by every later stage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import run_concurrently, create_local_df, materialize
from axlework.ml.preprocessing import (
    CategoryEncoder,
    CategoryEncoderModel,
    NumericPreprocessorModel,
    NumericPreprocessor,
)
from axlework.operators import charts, profiling
from axlework.operators.dedup import count_duplicates
from axlework.operators.distribution import melt
from axlework.operators.order_statistics import (
    OrderStatistics,
    compute_column_quantiles,
)
from axlework.plans.listings.features import (
    AUDIT_AGGREGATES,
    CATEGORICAL_COLUMNS,
    INVALID_VALUE_CONDITIONS,
    MEASUREMENT_COLUMNS,
    NUMERIC_COLUMNS,
    PARSED_COLUMNS,
    RAW_COLUMNS,
    load_audited_features,
    materialize_features,
)
from axlework.plans.listings.leakage import write_leakage_check
from axlework.plans.listings.profiles import (
    SKEWED_COLUMNS,
    listing_outlier_aggregates,
    write_profile,
)
from axlework.sources.output import RunOutput, job_output
from axlework.sources.tables import Source, load

DENSITY_POINTS = 200
REPORT_DECIMALS = 4

# The price is the target, so it is capped but never imputed.
CLEANING_PREPARER = NumericPreprocessor(
    [*NUMERIC_COLUMNS, "selling_price"],
    fill=NUMERIC_COLUMNS,
    cap=SKEWED_COLUMNS,
    scaler=None,
)
SKEWED_PREPARER = NumericPreprocessor(
    SKEWED_COLUMNS, fill=NUMERIC_COLUMNS, cap=SKEWED_COLUMNS, scaler=None
)
MATRIX_SCALER = NumericPreprocessor(
    NUMERIC_COLUMNS, cap=NUMERIC_COLUMNS, scaler="robust"
)
IMPUTED_COLUMNS = [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]

_MISSING_AGGREGATES = {
    name: profiling.missing_value_aggregates(name) for name in PARSED_COLUMNS
}


@dataclass(frozen=True)
class CleaningStage:
    """Listings at one stage of cleaning, with the quantiles of their numeric columns at that stage."""

    rows: DataFrame
    columns: Mapping[str, OrderStatistics]

    @classmethod
    def of(cls, materialized_df: DataFrame, columns: list[str]) -> CleaningStage:
        return cls(materialized_df, compute_column_quantiles(materialized_df, columns))

    def fit(self, preprocessor: NumericPreprocessor) -> NumericPreprocessorModel:
        return preprocessor.fit_sorted(self.rows, self.columns)

    def after(self, preprocessor: NumericPreprocessor) -> CleaningStage:
        """Apply ``preprocessor``, which must not have a scaler, and return the resulting stage."""
        return CleaningStage(
            self.fit(preprocessor).transform(self.rows),
            preprocessor.unscaled(self.columns),
        )


@dataclass(frozen=True)
class FittedCleaner:
    """Cleaning stages and category encoder fitted on materialized feature rows."""

    parsed: CleaningStage
    capped: CleaningStage
    categories: CategoryEncoderModel

    @classmethod
    def learn(cls, features_df: DataFrame) -> FittedCleaner:
        parsed_stage, encoder_model = run_concurrently(
            features_df.sparkSession,
            [
                lambda: CleaningStage.of(features_df, CLEANING_PREPARER.columns),
                lambda: CategoryEncoder(CATEGORICAL_COLUMNS).fit(features_df),
            ],
        )
        return cls(parsed_stage, parsed_stage.after(CLEANING_PREPARER), encoder_model)

    def cleaned(self) -> DataFrame:
        imputed_df = self.capped.rows.withColumns(self.categories.filled())
        return imputed_df.select(
            "listing_id",
            "year",
            "selling_price",
            "km_driven",
            *MEASUREMENT_COLUMNS,
            "seats",
            *CATEGORICAL_COLUMNS,
        )

    def column_names(self) -> list[str]:
        return [
            *(f"num__{name}" for name in NUMERIC_COLUMNS),
            *(f"cat__{name}" for name in self.categories.names),
        ]

    def matrix(self) -> DataFrame:
        """Return the feature matrix in sparse form: scaled numeric features and the active one-hot columns."""
        one_hot_names_sql = ", ".join(
            f"concat('cat__{name}_', {name})" for name in CATEGORICAL_COLUMNS
        )
        return self.categories.with_positions(
            self._scaled(), first=len(NUMERIC_COLUMNS)
        ).selectExpr(
            "listing_id",
            "selling_price",
            *(f"{name} AS num__{name}" for name in NUMERIC_COLUMNS),
            f"array_except(array({one_hot_names_sql}), array(string(NULL))) AS hot_names",
            "hot_positions",
            f"{len(NUMERIC_COLUMNS) + self.categories.width} AS width",
        )

    def write_matrix(self, out: RunOutput, sparse: bool) -> None:
        """Write the feature matrix with one column per feature or, if ``sparse``, with active one-hot indices."""
        names = self.column_names()
        if sparse:
            matrix_df = self.matrix().drop("hot_names", "width")
        else:
            encoded_df = self.categories.with_codes(self._scaled())
            dense_df = encoded_df.selectExpr(
                "listing_id",
                *NUMERIC_COLUMNS,
                *self.categories.indicator_columns(),
                "selling_price",
            )
            matrix_df = dense_df.toDF(
                "listing_id", *_disambiguate_column_names(names), "selling_price"
            )
        out.table("matrix", matrix_df)
        out.json("matrix_columns", {"columns": names})

    def reports(
        self, raw_missing_df: DataFrame, raw_duplicates: int
    ) -> dict[str, DataFrame]:
        """Build the cleaning reports in one pass over the audited feature rows and one over the cleaned rows."""
        cleaned_df, scaling_aggs = _scaling_aggregates(
            CleaningStage(self.cleaned(), self.capped.columns)
        )
        parsed_aggs = {
            "outliers": listing_outlier_aggregates(self.parsed.columns),
            "changes": _change_aggregates(self.parsed),
        }
        before, after = run_concurrently(
            cleaned_df.sparkSession,
            [
                lambda: profiling.aggregate_column_reports(
                    self.parsed.rows, gaps=_MISSING_AGGREGATES, **parsed_aggs
                ),
                lambda: profiling.aggregate_column_reports(
                    cleaned_df, gaps=_MISSING_AGGREGATES, scaling=scaling_aggs
                ),
            ],
        )
        return {
            "outliers": before["outliers"].withColumnRenamed("column_name", "feature"),
            "missing_values": _compare_missing_values(
                raw=raw_missing_df, before=before["gaps"], after=after["gaps"]
            ),
            "scaling_comparison": _build_scaling_comparison(after["scaling"]),
            "cleaning_report": _build_cleaning_report(
                before["changes"], raw_duplicates
            ),
        }

    def missing_by_stage(self, raw_missing_df: DataFrame) -> DataFrame:
        before_df, after_df = (
            profiling.aggregate_per_column(df, _MISSING_AGGREGATES)
            for df in (self.parsed.rows, self.cleaned())
        )
        return _compare_missing_values(
            raw=raw_missing_df, before=before_df, after=after_df
        )

    def _scaled(self) -> DataFrame:
        return self.capped.fit(MATRIX_SCALER).transform(self.cleaned())


def _disambiguate_column_names(names: list[str]) -> list[str]:
    """Append the position to names that differ from an earlier one only in case, as Spark is case-insensitive."""
    first_positions = {}
    for position, name in enumerate(names):
        first_positions.setdefault(name.lower(), position)
    return [
        name if first_positions[name.lower()] == position else f"{name}#{position}"
        for position, name in enumerate(names)
    ]


def _compare_missing_values(**stages: DataFrame) -> DataFrame:
    """Pivot per-stage ``count_missing_values`` results to one row per column, with 0 where a stage lacks the column."""
    unioned_df = reduce(
        DataFrame.union,
        (df.withColumn("stage", F.lit(name)) for name, df in stages.items()),
    )
    measures = product(("missing", "pct"), stages)
    agg_exprs = (
        F.expr(f"sum(if(stage = '{stage}', {measure}, 0)) AS {measure}_{stage}")
        for measure, stage in measures
    )
    return unioned_df.coalesce(1).groupBy("column_name").agg(*agg_exprs)


def _scaling_aggregates(
    cleaned_stage: CleaningStage,
) -> tuple[DataFrame, profiling.Aggregates]:
    """Return rows and aggregates summarising each skewed column before and after a scaler's imputation and capping."""
    preprocessor = NumericPreprocessor(SKEWED_COLUMNS, cap=SKEWED_COLUMNS, scaler=None)
    model = cleaned_stage.fit(preprocessor)
    recapped_stats = preprocessor.unscaled(cleaned_stage.columns)

    def build_summary_sql(column: str, order_stats: OrderStatistics) -> str:
        aggregates = {
            "n": f"count({column})",
            **profiling.summary_aggregates(column, order_stats),
        }
        return f"struct({', '.join(f'{sql} AS {name}' for name, sql in aggregates.items())})"

    return cleaned_stage.rows.withColumns(
        {f"recapped_{name}": F.expr(model.sql(name)) for name in SKEWED_COLUMNS}
    ), {
        name: {
            "raw": build_summary_sql(name, cleaned_stage.columns[name]),
            "capped": build_summary_sql(f"recapped_{name}", recapped_stats[name]),
        }
        for name in SKEWED_COLUMNS
    }


def _build_scaling_comparison(summary_df: DataFrame) -> DataFrame:
    """Derive post-scaling statistics from the unscaled ones, which works because both scalers are linear."""
    variants_sql = """stack(3,
        'raw', raw, 0D, 1D,
        'standard', capped, capped.mean, coalesce(capped.std * sqrt((capped.n - 1) / greatest(capped.n, 1)), 0),
        'robust', capped, capped.median, capped.q3 - capped.q1) AS (variant, given, center, spread)"""
    centred_exprs = {
        "mean": "mean - center",
        "std": "std",
        "median": "median - center",
        "iqr": "q3 - q1",
    }
    scaled_exprs = (
        f"round(({sql}) / if(spread = 0, 1, spread), {REPORT_DECIMALS}) {name}"
        for name, sql in centred_exprs.items()
    )
    stacked_df = summary_df.selectExpr("column_name AS feature", variants_sql).select(
        "*", "given.*"
    )
    return stacked_df.selectExpr("feature", "variant", *scaled_exprs)


def _change_aggregates(parsed_stage: CleaningStage) -> profiling.Aggregates:
    """Return aggregates over audited feature rows that count every change made by cleaning."""
    imputed_aggs = {
        f"filled_{name}": f"if(count({name}) > 0, count_if({name} IS NULL), 0)"
        for name in IMPUTED_COLUMNS
    }
    capped_aggs = {}
    for name in SKEWED_COLUMNS:
        order_stats = (
            parsed_stage.columns[name].filled()
            if name in IMPUTED_COLUMNS
            else parsed_stage.columns[name]
        )
        capped_aggs[f"capped_{name}"] = (
            f"count_if({profiling.is_outlier_sql(name, order_stats)})"
        )
    return {"*": AUDIT_AGGREGATES | imputed_aggs | capped_aggs}


def _build_cleaning_report(changes_df: DataFrame, raw_duplicates: int) -> DataFrame:
    totals = changes_df.first().asDict() | {"raw_duplicates": raw_duplicates}
    row_measures = ("rows_loaded", "raw_duplicates", "duplicates_removed", "rows_final")
    columns_by_measure = {
        "impossible": INVALID_VALUE_CONDITIONS,
        "filled": IMPUTED_COLUMNS,
        "capped": SKEWED_COLUMNS,
    }
    records = [
        *((measure, "*", totals[measure]) for measure in row_measures),
        *(
            (measure, name, totals[f"{measure}_{name}"])
            for measure, names in columns_by_measure.items()
            for name in names
        ),
    ]
    return create_local_df(
        changes_df.sparkSession, records, "measure string, column_name string, n bigint"
    )


def _load_skewed_stage(spark: SparkSession, source: Source) -> CleaningStage:
    return CleaningStage.of(
        materialize_features(spark, source, SKEWED_COLUMNS), SKEWED_COLUMNS
    )


def listing_cleaning_run(
    spark: SparkSession, source: Source, output: str | None = None, sparse: bool = False
) -> DataFrame:
    """Clean the listings end to end, and write the cleaned table, its feature matrix and all reports.

    Returns one row per deduplicated listing. Missing values, except in the price, are imputed with the column's
    median or mode. Distance, price, fuel economy and power are capped at 1.5 * IQR beyond their quartiles.
    """
    listings_df = load(spark, source, "car_listings")
    with job_output(spark, output) as out:
        features_df, (profile_df, raw_totals) = run_concurrently(
            spark,
            [
                lambda: materialize(load_audited_features(spark, source)),
                lambda: write_profile(listings_df, out),
            ],
        )
        cleaner = FittedCleaner.learn(features_df)
        raw_missing_df = profile_df.selectExpr(
            "column_name", "missing", "zeroifnull(missing_pct) AS pct"
        )

        def write_reports() -> None:
            reports = cleaner.reports(raw_missing_df, raw_totals.duplicate_rows)
            out.json("cleaning_report", {"counts": reports.pop("cleaning_report")})
            run_concurrently(
                spark,
                [
                    partial(out.csv, name, report_df)
                    for name, report_df in reports.items()
                ],
            )

        cleaned_df, *_ = run_concurrently(
            spark,
            [
                lambda: out.table("cleaned", cleaner.cleaned()),
                lambda: cleaner.write_matrix(out, sparse),
                lambda: write_leakage_check(features_df, cleaner.parsed.columns, out),
                write_reports,
            ],
        )
    return cleaned_df


def listing_cleaning_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the rows that cleaning removes and the values it nullifies, imputes and caps.

    Returns one count per measure and column, with '*' for row-level measures. Removed rows exceed raw
    duplicates because listings reposted under a new title only match after parsing.
    """
    raw_totals_df = count_duplicates(
        load(spark, source, "car_listings").select(*RAW_COLUMNS)
    )
    parsed_stage, raw_totals = run_concurrently(
        spark,
        [
            lambda: CleaningStage.of(
                materialize(load_audited_features(spark, source)), SKEWED_COLUMNS
            ),
            raw_totals_df.first,
        ],
    )
    report_df = _build_cleaning_report(
        profiling.aggregate_per_column(
            parsed_stage.rows, _change_aggregates(parsed_stage)
        ),
        raw_totals.duplicate_rows,
    )
    with job_output(spark, output) as out:
        out.json("cleaning_report", {"counts": report_df})
    return report_df


def listing_feature_matrix(
    spark: SparkSession, source: Source, output: str | None = None, sparse: bool = False
) -> DataFrame:
    """Build a matrix of robust-scaled numeric features and named one-hot columns from the cleaned listings.

    Returns the sparse form, which lists the active one-hot columns, and writes the full matrix with the
    unscaled price. Every numeric feature is capped first, so a column with zero IQR becomes constant. For
    high-cardinality categories, ``sparse`` writes indices instead of one column per value.
    """
    cleaner = FittedCleaner.learn(
        materialize_features(spark, source, ["listing_id", *PARSED_COLUMNS])
    )
    with job_output(spark, output) as out:
        cleaner.write_matrix(out, sparse)
    return cleaner.matrix()


def listing_missing_before_after(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values per column in the raw listings, after parsing and after imputation.

    Parsing adds missing values because unparseable and invalid values become null. A column absent from a stage
    has a count of 0 for that stage.
    """
    cleaner = FittedCleaner.learn(
        materialize_features(spark, source, ["listing_id", *PARSED_COLUMNS])
    )
    return cleaner.missing_by_stage(
        profiling.count_missing_values(load(spark, source, "car_listings"), RAW_COLUMNS)
    )


def listing_scaling_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the effects of standard and robust scaling on the skewed columns.

    Returns the mean, standard deviation, median and IQR of each cleaned column before scaling ('raw') and after
    each scaler, rounded for readability.
    """
    cleaned_stage = _load_skewed_stage(spark, source).after(SKEWED_PREPARER)
    return _build_scaling_comparison(
        profiling.aggregate_per_column(*_scaling_aggregates(cleaned_stage))
    )


def listing_density_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate a smooth density curve for each skewed column after cleaning.

    Each curve has 200 points and extends slightly beyond the data range. Capping appears as a peak at the IQR fence.
    """
    melted_df = melt(
        _load_skewed_stage(spark, source).after(SKEWED_PREPARER).rows,
        SKEWED_COLUMNS,
        "double",
    )
    curves_df = charts.density_curves(
        melted_df, ["column_name"], F.col("value"), DENSITY_POINTS
    )
    return curves_df.withColumnRenamed("column_name", "feature")


def listing_capping_boxplots(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics for the skewed columns immediately before and after capping.

    The comparison shows that capping eliminates the outliers and leaves the quartiles unchanged.
    """
    parsed_stage = _load_skewed_stage(spark, source)
    stages = {
        "before": parsed_stage.after(
            NumericPreprocessor(SKEWED_COLUMNS, NUMERIC_COLUMNS, scaler=None)
        ),
        "after": parsed_stage.after(SKEWED_PREPARER),
    }
    before_df, after_df = (
        profiling.compute_column_box_plots(stage.rows, stage.columns).selectExpr(
            f"'{name}' AS stage", "*"
        )
        for name, stage in stages.items()
    )
    return before_df.union(after_df).withColumnRenamed("column_name", "feature")
