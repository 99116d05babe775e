"""Numeric parsing and arithmetic helpers that use null as the only missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEWTON_METRES_PER_KGM = 9.80665

_NUMBER_PATTERN = r"[-+]?[0-9]*\.?[0-9]+"
_DECIMAL_PATTERN = r"\A[-+]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\z"


def double_sql(value: float | None) -> str:
    """Return SQL for a full-precision double literal. Supports None and infinities."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point. Return null for ``?``, ``1e3``, ``NaN`` and the like."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def first_number(text: Column | str) -> Column:
    """Extract the first number from a string such as ``23.4 kmpl``, or null if there is none."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double")


def torque_in_newton_metres(text: Column) -> Column:
    """The torque in a text such as ``190Nm@ 2000rpm`` or ``12.7@ 2,700(kgm@ rpm)``."""
    return first_number(text) * F.when(
        text.rlike("(?i)kgm"), NEWTON_METRES_PER_KGM
    ).otherwise(1.0)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def clip_sql(value: str, low: str, high: str) -> str:
    """Return SQL that clips ``value`` to a range. Unlike ``greatest`` and ``least``, it preserves nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
