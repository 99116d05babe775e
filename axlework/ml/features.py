"""Sparse features: a row stores its numeric values and one index per categorical column, regardless of cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.functions.numbers import double_sql
from axlework.ml.stage import FittedStage
from axlework.operators.lookup import literal_array


def sparse_features(
    numeric_exprs: Sequence[str], one_hot_exprs: Sequence[str] = ()
) -> Column:
    """Build the ``features`` struct from SQL for each numeric value and each one-hot index (null if unseen)."""
    numeric_sql = ", ".join(numeric_exprs)
    one_hot_sql = ", ".join(one_hot_exprs)
    return F.expr(
        f"struct(array({numeric_sql})::array<double> AS numbers, array({one_hot_sql})::array<int> AS hot)"
    )


@dataclass
class FeatureLayout(FittedStage):
    """The shape of ``sparse_features``: ``numbers`` numeric features, then ``one_hot`` slots for ``categories`` columns.

    As a pipeline stage, it converts ``features`` to Spark ML vectors. The one-hot features are marked binary in the
    column metadata; otherwise tree learners would pick split candidates from a sample and miss rare values.
    """

    numbers: int
    categories: int = 0
    one_hot: int = 0

    @property
    def width(self) -> int:
        return self.numbers + self.one_hot

    def entries(self) -> list[tuple[str, str]]:
        """Return SQL for the index (null if absent) and value of each feature that a row may have set."""
        numeric_entries = [
            (str(index), f"features.numbers[{index}]") for index in range(self.numbers)
        ]
        return numeric_entries + [
            (f"{self.numbers} + features.hot[{index}]", "1D")
            for index in range(self.categories)
        ]

    def dot(self, coefficients: Sequence[float]) -> Column:
        """Return the dot product with ``coefficients``. Permuting one one-hot feature may give a row an extra index."""
        terms = [
            f"features.numbers[{index}] * {double_sql(coefficients[index])}"
            for index in range(self.numbers)
        ]
        total = F.expr(" + ".join(terms) or "0D")
        if self.one_hot:
            one_hot_coefs = literal_array(coefficients[self.numbers :], "double")
            total += sum(
                F.zeroifnull(F.get(one_hot_coefs, F.get("features.hot", i)))
                for i in range(self.categories + 1)
            )
        return total

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_vector = array_to_vector("features.numbers")
        if not self.one_hot:
            return dataset.withColumn("features", numeric_vector)
        unpacked = dataset.select(
            "*",
            numeric_vector.alias(
                "_numbers", metadata={"ml_attr": {"num_attrs": self.numbers}}
            ),
            F.col("features.hot").cast("array<string>").alias("_hot"),
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", "_marks"], outputCol="features"
        )
        vectors = assembler.transform(
            self._marker.transform(unpacked.drop("features"))
        ).drop("_numbers", "_hot", "_marks")
        binary_attrs = [{"idx": index} for index in range(self.numbers, self.width)]
        return vectors.withMetadata(
            "features",
            {"ml_attr": {"num_attrs": self.width, "attrs": {"binary": binary_attrs}}},
        )

    @cached_property
    def _marker(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            list(map(str, range(self.one_hot))), "_hot", "_marks"
        )
