"""Exact parsing of measures, and ratios that handle division by zero.

Measures use decimal types so that sums are deterministic regardless of aggregation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    covar_pop,
    lit,
    ltrim,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from rxlake.functions.text import ColumnOrName, column, strip

MEASURE_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMERAL = rf"(?U)\A\s*+[+-]?+{_DIGITS}(?:[eE][+-]?+[0-9]++)?+\s*+\z"
# Zero values that the cast mishandles: it rejects `0e99` and would take minutes to evaluate `1e-99999999`.
_ZERO_WITH_EXPONENT = rf"(?U)\A\s*+[+-]?+(?:(?:0++\.?+0*+|\.0++)[eE]\+?+[0-9]++|{_DIGITS}[eE]-0*+[0-9]{{5,}})\s*+\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse an ASCII numeric string to six decimal places, allowing surrounding whitespace, a sign and an exponent.

    Invalid values such as `NaN`, `inf`, `12d` and `1,204.50`, and values that overflow the measure type, become null.
    """
    text = column(text)
    # Fast path: nearly all values contain only digits and a decimal point, so they skip the regexes.
    numeric_text = (
        when(ltrim(text, lit(".0123456789")) == "", text)
        .when(text.rlike(_ZERO_WITH_EXPONENT), "0")
        .when(text.rlike(_NUMERAL), strip(text))
    )
    return numeric_text.try_cast(MEASURE_TYPE)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def number_or_zero(text: ColumnOrName) -> Column:
    """Parse with `to_number`, defaulting to 0 so that invalid values do not affect sums."""
    return null_to_zero(to_number(text))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return null_to_zero(F.sum(when(condition, column(value))))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero divisor. Dividing wide decimals would keep only six places."""
    return try_divide(column(numerator).cast("double"), denominator)


def percent(part: ColumnOrName, total: ColumnOrName, if_empty: float = 0.0) -> Column:
    """Return `part` as a percentage of `total`, or `if_empty` if `total` is 0 or either value is null."""
    return coalesce(try_divide(column(part) * 100.0, total), lit(if_empty))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide two counts with half-even rounding, returning null for a zero divisor.

    Uses decimal division so that ties such as 0.285 are represented exactly.
    """
    quotient = try_divide(
        column(numerator).cast("decimal(18,0)"),
        column(denominator).cast("decimal(18,0)"),
    )
    return bround(quotient, scale)


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute Pearson's r of two non-null columns. Return null if either is constant, where `corr` would fail."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    r = try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))
    return when(both_vary, when(F.abs(r) > 1, signum(r)).otherwise(r))
