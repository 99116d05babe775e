"""Schema validation and data quality checks."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from axlework.errors import DataError
from axlework.execution import collect_aggregates, create_local_df, materialize
from axlework.functions.numbers import is_finite
from axlework.operators.ranking import top_k_per_group


class Rule(NamedTuple):
    """A data quality rule. ``offences`` is either a predicate that flags invalid rows or a per-row violation count."""

    name: str
    column: str
    offences: Column


def not_null(column: str) -> Rule:
    return Rule("not_null", column, F.col(column).isNull())


def finite(column: str) -> Rule:
    return Rule("finite", column, ~is_finite(F.col(column)))


def binary_rule(column: str) -> Rule:
    return Rule(
        "binary", column, F.expr(f"`{column}` IS NULL OR `{column}` NOT IN (0, 1)")
    )


def range_rule(column: str, low: float, high: float) -> Rule:
    """Require values between ``low`` and ``high``, inclusive. Nulls are violations."""
    return Rule(
        "range", column, F.col(column).isNull() | ~F.col(column).between(low, high)
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], input_name: str = "The input"
) -> None:
    available_set = set(available)
    missing = [name for name in required if name not in available_set]
    if missing:
        raise DataError(f"{input_name} lacks required columns: {', '.join(missing)}.")


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    require_columns(df.columns, columns)
    non_numeric = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise DataError(f"These columns must be numeric: {', '.join(non_numeric)}.")


def require_non_empty(df: DataFrame) -> None:
    if df.isEmpty():
        raise DataError("The input is empty.")


def quarantine_reasons(rules: Sequence[Rule]) -> Column:
    """Return a row's violations as comma-separated ``column:rule`` entries, or an empty string if it is valid."""
    return F.concat_ws(
        ", ", *(F.when(rule.offences, f"{rule.column}:{rule.name}") for rule in rules)
    )


def build_violation_report(
    df: DataFrame, rules: Sequence[Rule], id_column: str, max_examples: int = 5
) -> DataFrame:
    """Return one row per rule with ``n_bad``, ``passed`` and the lowest violating ids, using a single scan."""
    violation_counts = F.array(*(rule.offences.cast("long") for rule in rules))
    violations = materialize(
        df.select(
            id_column, F.posexplode(violation_counts).alias("rule_no", "offences")
        )
        .where("offences > 0")
        .groupBy("rule_no", id_column)
        .agg(F.expr("sum(offences) AS offences"))
    )
    totals = violations.groupBy("rule_no").agg(F.expr("sum(offences) AS n_bad"))
    example_ids = (
        top_k_per_group(violations, ["rule_no"], [F.col(id_column)], max_examples)
        .groupBy("rule_no")
        .agg(F.sort_array(F.collect_list(id_column)).alias("examples"))
    )
    rules_df = create_local_df(
        df.sparkSession,
        [(rule_no, rule.name, rule.column) for rule_no, rule in enumerate(rules)],
        "rule_no int, rule string, column_name string",
    )
    return rules_df.join(
        totals.join(example_ids, "rule_no"), "rule_no", "left"
    ).selectExpr(
        "rule",
        "column_name",
        "coalesce(n_bad, 0) AS n_bad",
        "n_bad IS NULL AS passed",
        "coalesce(examples, array()) AS examples",
    )


def raise_on_violations(report: DataFrame) -> None:
    """Raise a ``DataError`` listing the failed rules, if any, in a report from ``build_violation_report``."""
    _raise_on_violation_counts(
        sorted(report.select("column_name", "rule", "n_bad").collect())
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule], **aggregates: Column) -> dict:
    """Validate ``df`` and return its row count (``rows``) and ``aggregates``, all computed in a single pass.

    Raises ``DataError`` if ``df`` is empty or violates a rule.
    """
    violation_counts = F.array(*(F.sum(rule.offences.cast("long")) for rule in rules))
    stats = collect_aggregates(
        df, offences=violation_counts, rows=F.expr("count(1)"), **aggregates
    )
    if stats["rows"] == 0:
        raise DataError("The input is empty.")
    _raise_on_violation_counts(
        (rule.column, rule.name, count)
        for rule, count in zip(rules, stats.pop("offences"))
    )
    return stats


def _raise_on_violation_counts(counts: Iterable[tuple[str, str, int | None]]) -> None:
    failed_rules = [
        f"{column}:{rule} ({count} rows)" for column, rule, count in counts if count
    ]
    if failed_rules:
        raise DataError(f"The input breaks these rules: {', '.join(failed_rules)}.")
