"""Cross-validation for least squares regression, with passes over the data shared by all folds."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.execution import broadcast_if_small, materialize_and_count
from axlework.functions.numbers import double_sql
from axlework.ml.features import FeatureLayout, sparse_features
from axlework.ml.linear import LeastSquares, cross_products
from axlework.ml.preprocessing import GroupMedianImputer
from axlework.operators.distribution import group_medians


def out_of_fold_least_squares(
    df: DataFrame,
    target: str,
    numeric_columns: Sequence[str],
    imputer: GroupMedianImputer,
    num_folds: int,
) -> DataFrame:
    """Add an out-of-fold ``score`` to a materialized ``df``, from the model fitted without each row's ``fold``.

    Missing values in ``numeric_columns`` are imputed with the training medians; the imputer's column uses the group
    median where there is one. Each row is replicated per held-out fold, so one aggregation computes the medians for
    all folds and a second their normal equations. Ordinary least squares needs no feature scaling.
    """
    train_df = df.withColumn(
        "held_out", F.explode(F.lit(list(range(num_folds))))
    ).where("fold != held_out")
    stack_args = [f"'{name}', double(NULL), double({name})" for name in numeric_columns]
    stack_args.append(f"'', double({imputer.by}), double({imputer.column})")
    unpivoted = train_df.selectExpr(
        "held_out",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (name, level, number)",
    )
    keyed = unpivoted.selectExpr("struct(held_out, name, level) AS series", "number")
    medians, count = materialize_and_count(
        group_medians(keyed, ["series"], F.col("number")).select("series.*", "median")
    )

    overall_medians = {
        (row.held_out, row.name): row.median
        for row in medians.where("name != ''").collect()
    }
    medians_by_group = medians.where("name = ''").selectExpr(
        "held_out", f"level AS {imputer.by}", "median AS group_median"
    )

    def build_impute_sql(name: str) -> str:
        candidates = f"{name}, group_median" if name == imputer.column else name
        fold_medians = ", ".join(
            double_sql(overall_medians.get((fold, name), 0))
            for fold in range(num_folds)
        )
        return f"coalesce({candidates}, array({fold_medians})[held_out])"

    def add_features(split_df: DataFrame) -> DataFrame:
        joined = split_df.join(
            broadcast_if_small(medians_by_group, count),
            ["held_out", imputer.by],
            "left",
        )
        return joined.withColumn(
            "features", sparse_features(list(map(build_impute_sql, numeric_columns)))
        )

    layout = FeatureLayout(len(numeric_columns))
    examples = add_features(train_df).selectExpr(
        "held_out", "features", f"{target} AS label", "1D AS weight"
    )
    products = cross_products(examples, layout, ["held_out"])
    models = [
        LeastSquares().solve(products.filter(pc.field("held_out") == fold), layout)
        for fold in range(num_folds)
    ]
    score = F.coalesce(
        *(
            F.when(F.col("fold") == fold, model.prediction())
            for fold, model in enumerate(models)
        )
    )
    return add_features(df.withColumn("held_out", F.col("fold"))).select(
        *df.columns, score.alias("score")
    )
