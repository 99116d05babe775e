"""Imputation, outlier capping, scaling and one-hot encoding, fitted on the training rows only.

Spark ML's built-in stages give different results: its medians and quartiles are approximate, and its scaler
divides by the sample standard deviation. These stages use exact quantiles and the population standard deviation,
and each fits all its columns together. Fitting makes several passes, so the input should be materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.execution import run_concurrently, materialize
from axlework.functions.numbers import clip_sql, double_sql
from axlework.ml.features import FeatureLayout, sparse_features
from axlework.ml.stage import FittedStage, Learner
from axlework.operators.distribution import group_medians, value_counts
from axlework.operators.lookup import (
    MAX_INLINE_ENTRIES,
    KeyValuePairs,
    to_lookup_pairs,
    with_lookup_column,
)
from axlework.operators.order_statistics import (
    FENCE_FACTOR,
    MEDIAN,
    QUARTILES,
    OrderStatistics,
    compute_column_quantiles,
)
from axlework.operators.ordering import OrderedRows
from axlework.operators.validation import require_columns

SCALERS = ("standard", "robust")


def _finite_or_null_sql(column: str) -> str:
    return f"if(abs(double(`{column}`)) < double('inf'), double(`{column}`), NULL)"


@dataclass
class GroupMedianImputer(Learner):
    """Computes the median of ``column`` grouped by the numeric column ``by``, and the overall median."""

    column: str
    by: str

    def _fit(self, dataset: DataFrame) -> GroupMedianModel:
        values_df = dataset.selectExpr(
            f"{_finite_or_null_sql(self.by)} AS level",
            f"{_finite_or_null_sql(self.column)} AS number",
        )
        medians, overall_median = run_concurrently(
            dataset.sparkSession,
            [
                lambda: to_lookup_pairs(
                    group_medians(values_df.dropna(), ["level"], F.col("number"))
                ),
                lambda: compute_column_quantiles(values_df, ["number"], [MEDIAN])[
                    "number"
                ].median,
            ],
        )
        return GroupMedianModel(self.column, self.by, medians, overall_median)


@dataclass
class GroupMedianModel(FittedStage):
    """Imputes ``column`` and adds ``COLUMN_source``: 'given', 'group' or 'overall'."""

    column: str
    by: str
    medians: KeyValuePairs
    overall: float | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value_sql = _finite_or_null_sql(self.column)
        source_sql = f"CASE WHEN {value_sql} IS NOT NULL THEN 'given' WHEN _median IS NOT NULL THEN 'group' ELSE 'overall' END"
        return (
            with_lookup_column(
                dataset,
                F.col(self.by).cast("double"),
                "_median",
                self.medians,
                "double",
                "double",
            )
            .withColumn(f"{self.column}_source", F.expr(source_sql))
            .withColumn(
                self.column,
                F.expr(f"coalesce({value_sql}, _median, {double_sql(self.overall)})"),
            )
            .drop("_median")
        )


@dataclass
class NumericPreprocessor(Learner):
    """Fits imputation, capping and scaling, each on the output of the previous step.

    ``fill`` lists the columns whose nulls are imputed with the median (default: all), and ``cap`` those clipped
    to their IQR fences. Capping makes a column with zero IQR constant; set ``spare_flat`` to skip such columns.
    ``scaler`` is 'standard', 'robust' or None.
    """

    columns: Sequence[str]
    fill: Sequence[str] | None = None
    cap: Sequence[str] = ()
    scaler: str | None = "standard"
    fence_factor: float = FENCE_FACTOR
    spare_flat: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.scaler is not None and self.scaler not in SCALERS:
            raise ValueError(
                f"Unknown scaler {self.scaler!r}; choose from {', '.join(SCALERS)}."
            )

    def _fit(self, dataset: DataFrame) -> NumericPreprocessorModel:
        numeric_df = dataset.selectExpr(
            *(f"{_finite_or_null_sql(name)} AS `{name}`" for name in self.columns)
        )
        probabilities = (
            QUARTILES.values() if self.cap or self.scaler == "robust" else [MEDIAN]
        )
        return self.fit_sorted(
            dataset, compute_column_quantiles(numeric_df, self.columns, probabilities)
        )

    def fit_sorted(
        self, dataset: DataFrame, column_stats: Mapping[str, OrderStatistics]
    ) -> NumericPreprocessorModel:
        """Fit using precomputed ``compute_column_quantiles`` results for ``dataset``."""
        statistics = {}
        for name in self.columns:
            fill_value = column_stats[name].median if self._fills(name) else None
            imputed_stats = self._filled(name, column_stats)
            lower, upper = (
                imputed_stats.fences(self.fence_factor)
                if self._caps(name, imputed_stats)
                else (None, None)
            )
            statistics[name] = {"fill": fill_value, "lower": lower, "upper": upper}
        if self.scaler:
            scaling = self._scaling(
                NumericPreprocessorModel(statistics).transform(dataset),
                self.unscaled(column_stats),
            )
            for name, (center, spread) in scaling.items():
                statistics[name].update(center=center, spread=spread)
        return NumericPreprocessorModel(statistics)

    def unscaled(
        self, column_stats: Mapping[str, OrderStatistics]
    ) -> dict[str, OrderStatistics]:
        """Return each column's order statistics after imputation and capping, before scaling."""
        imputed_stats = {
            name: self._filled(name, column_stats) for name in self.columns
        }
        return {
            name: stats.clipped(self.fence_factor) if self._caps(name, stats) else stats
            for name, stats in imputed_stats.items()
        }

    def _caps(self, name: str, imputed_stats: OrderStatistics) -> bool:
        return name in self.cap and not (self.spare_flat and imputed_stats.iqr == 0)

    def _fills(self, name: str) -> bool:
        return self.fill is None or name in self.fill

    def _filled(
        self, name: str, column_stats: Mapping[str, OrderStatistics]
    ) -> OrderStatistics:
        return column_stats[name].filled() if self._fills(name) else column_stats[name]

    def _scaling(
        self, df: DataFrame, column_stats: Mapping[str, OrderStatistics]
    ) -> dict[str, Sequence[float | None]]:
        """Return each column's center and spread. Constant columns get exactly zero spread despite rounding error."""
        if self.scaler == "robust":
            return {
                name: (stats.median, stats.iqr) for name, stats in column_stats.items()
            }
        moments = df.selectExpr(
            *(f"array(avg(`{name}`), stddev_pop(`{name}`))" for name in column_stats)
        ).first()
        return {
            name: (stats.median, 0.0) if stats.is_constant else mean_and_stddev
            for (name, stats), mean_and_stddev in zip(column_stats.items(), moments)
        }


@dataclass
class NumericPreprocessorModel(FittedStage):
    """Replaces each column with its preprocessed value as a double. NaN and infinite values are treated as missing."""

    statistics: dict[str, dict[str, float | None]]

    def scale(self, column: str) -> float | None:
        """Return a column's scaling divisor: its spread, or 1 if the spread is zero."""
        spread = self.statistics[column]["spread"]
        return 1.0 if spread == 0 else spread

    def sql(self, column: str) -> str:
        stats = self.statistics[column]
        expr = f"coalesce({_finite_or_null_sql(column)}, {double_sql(stats['fill'])})"
        if stats["lower"] is not None:
            expr = clip_sql(
                expr, double_sql(stats["lower"]), double_sql(stats["upper"])
            )
        if "center" in stats:
            expr = f"({expr} - {double_sql(stats['center'])}) / {double_sql(self.scale(column))}"
        return expr

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {column: F.expr(self.sql(column)) for column in self.statistics}
        )


@dataclass
class CategoryEncoder(Learner):
    """Learns the distinct values and the mode of each string column, breaking ties by lowest code point order."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        if not self.columns:
            return CategoryEncoderModel({}, {}, {})
        counts = value_counts(dataset, self.columns, "string")
        head_rows = counts.limit(MAX_INLINE_ENTRIES + 1).collect()
        return (
            self._from_list(sorted(head_rows))
            if len(head_rows) <= MAX_INLINE_ENTRIES
            else self._from_table(counts)
        )

    def _from_list(
        self, counts: Sequence[tuple[str, str, int]]
    ) -> CategoryEncoderModel:
        frequencies = {
            column: {value: n for name, value, n in counts if name == column}
            for column in self.columns
        }
        return CategoryEncoderModel(
            {
                column: [[value, code] for code, value in enumerate(values)]
                for column, values in frequencies.items()
            },
            {column: len(values) for column, values in frequencies.items()},
            {
                column: max(values, key=values.get, default=None)
                for column, values in frequencies.items()
            },
        )

    def _from_table(self, counts: DataFrame) -> CategoryEncoderModel:
        """Build the same model as ``_from_list`` for high-cardinality columns, keeping their codes in a DataFrame."""
        indexed = materialize(
            OrderedRows.by_value(counts, ["column_name"], [F.col("value")])
            .numbered("place")
            .result()
        )
        summary = (
            indexed.groupBy("column_name")
            .agg(F.count("*"), F.expr("min(struct(-n, value)).value"))
            .collect()
        )
        by_column = {
            column: indexed.where(F.col("column_name") == column)
            for column in self.columns
        }
        return CategoryEncoderModel(
            {
                name: to_lookup_pairs(df.selectExpr("value", "int(place - 1) AS code"))
                for name, df in by_column.items()
            },
            dict.fromkeys(self.columns, 0)
            | {column: size for column, size, _ in summary},
            dict.fromkeys(self.columns) | {column: mode for column, _, mode in summary},
        )


@dataclass
class CategoryEncoderModel(FittedStage):
    """Adds ``hot_positions``, the active indices of the row's one-hot vector. Unseen values set no index."""

    codes: dict[str, KeyValuePairs]
    sizes: dict[str, int]
    most_frequent: dict[str, str | None]

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    @cached_property
    def categories(self) -> dict[str, list[str]]:
        """Each column's values in code order. Collected lazily: only outputs that name them need the full list."""
        collected = (
            pairs.collect() if isinstance(pairs, DataFrame) else pairs
            for pairs in self.codes.values()
        )
        return {
            column: sorted(value for value, _ in pairs)
            for column, pairs in zip(self.codes, collected)
        }

    @property
    def names(self) -> list[str]:
        """The feature name ``COLUMN_VALUE`` for each one-hot index."""
        return [
            f"{column}_{value}"
            for column, values in self.categories.items()
            for value in values
        ]

    @property
    def owners(self) -> list[str]:
        """The source column for each one-hot index."""
        return [column for column, values in self.categories.items() for _ in values]

    def filled(self) -> dict[str, Column]:
        return {
            column: F.coalesce(column, F.lit(mode))
            for column, mode in self.most_frequent.items()
        }

    def with_codes(self, dataset: DataFrame) -> DataFrame:
        """Add ``_code_N``, the category index of the row's value in the Nth column."""
        for index, (column, value) in enumerate(self.filled().items()):
            dataset = with_lookup_column(
                dataset,
                value.cast("string"),
                f"_code_{index}",
                self.codes[column],
                "string",
                "int",
            )
        return dataset

    def positions(self, first: int = 0) -> list[str]:
        """Return SQL over the ``with_codes`` output for each column's one-hot index, offset by ``first``."""
        offsets = accumulate(self.sizes.values(), initial=first)
        return [f"_code_{index} + {next(offsets)}" for index in range(len(self.sizes))]

    def indicator_columns(self) -> list[str]:
        """Return SQL over the ``with_codes`` output for the 0/1 indicator column of each one-hot index."""
        sizes = enumerate(self.sizes.values())
        return [
            f"if(_code_{index} <=> {code}, 1Y, 0Y)"
            for index, size in sizes
            for code in range(size)
        ]

    def with_positions(self, dataset: DataFrame, first: int = 0) -> DataFrame:
        """Add ``hot_positions`` for a vector whose one-hot features start at index ``first``."""
        positions_sql = f"array_except(array({', '.join(self.positions(first))}), array(int(NULL))) AS hot_positions"
        return self.with_codes(dataset).selectExpr(
            *(f"`{name}`" for name in dataset.columns), positions_sql
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_positions(dataset)


@dataclass
class FeatureEncoder(Learner):
    """Fits end-to-end feature encoding: imputed and scaled numeric columns, then one-hot encoded categoricals."""

    numbers: Sequence[str]
    categories: Sequence[str] = ()
    imputer: GroupMedianImputer | None = None
    scaler: str | None = "standard"

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.categories]

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        imputer_model = self.imputer.fit(dataset) if self.imputer else None
        imputed = imputer_model.transform(dataset) if imputer_model else dataset
        numeric_model, category_model = run_concurrently(
            dataset.sparkSession,
            [
                lambda: NumericPreprocessor(self.numbers, scaler=self.scaler).fit(
                    imputed
                ),
                lambda: CategoryEncoder(self.categories).fit(dataset),
            ],
        )
        return FeatureEncoderModel(imputer_model, numeric_model, category_model)


@dataclass
class FeatureEncoderModel(FittedStage):
    """Adds sparse ``features`` and leaves all other columns unchanged."""

    imputer: GroupMedianModel | None
    numbers: NumericPreprocessorModel
    categories: CategoryEncoderModel

    @property
    def columns(self) -> list[str]:
        """The input columns that the model reads."""
        return [*self.numbers.statistics, *self.categories.codes]

    @cached_property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(
            len(self.numbers.statistics),
            len(self.categories.codes),
            self.categories.width,
        )

    @property
    def names(self) -> list[str]:
        """The feature name for each index in ``features``."""
        return [*self.numbers.statistics, *self.categories.names]

    @property
    def owners(self) -> list[str]:
        """The source column for each index in ``features``."""
        return [*self.numbers.statistics, *self.categories.owners]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.columns, self.columns)
        inputs = dataset.selectExpr(
            "struct(*) AS _row", *(f"`{name}`" for name in self.columns)
        )
        encoded = self.categories.with_codes(
            self.imputer.transform(inputs) if self.imputer else inputs
        )
        # A column that was entirely missing during fitting carries no information, so encode it as 0.
        numeric_exprs = [
            f"coalesce({self.numbers.sql(name)}, 0D)"
            for name in self.numbers.statistics
        ]
        return encoded.select(
            "_row.*",
            sparse_features(numeric_exprs, self.categories.positions()).alias(
                "features"
            ),
        )


@dataclass
class PassthroughFeatures(FittedStage):
    """Adds ``features`` from raw numeric columns, for validated input that needs no preprocessing.

    Nulls are encoded as 0, so that rejected rows can be scored alongside valid ones.
    """

    columns: list[str]

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(len(self.columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.columns, self.columns)
        return dataset.withColumn(
            "features",
            sparse_features([f"nvl(double(`{name}`), 0)" for name in self.columns]),
        )
