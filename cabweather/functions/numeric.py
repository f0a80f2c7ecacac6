"""Exact rounding on values that carry at most two decimals.

Amounts, durations and tip percentages in this project have at most two
decimals.  Averaging or dividing them in floating point and then rounding to
two places can land on the wrong side of a tie (``1.005`` is stored as
``1.00499...``).  Every rounded measure is therefore computed from integer
hundredths: sums are exact, and the final division rounds half away from zero
with integer arithmetic.  All expressions are built-in Spark expressions, so
they stay inside generated code.

Sums over scanned rows are 64-bit integers of hundredths: 10**12 rows
averaging up to 92,000 (dollars or percent) fit, and Spark's ANSI mode (the
default) raises on overflow instead of wrapping.  Sums that are multiplied
by repeat counts (the hour-of-day fan-out) are taken as ``DECIMAL(38, 0)``,
which cannot overflow; they run over small pre-aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact integer type used for sums of hundredths.
EXACT = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hundredths(col: Column | str) -> Column:
    """A two-decimal double as a whole number of hundredths (``BIGINT``)."""
    return F.rint(_c(col) * 100).cast("long")


def exact_sum(col: Column | str, wide: bool = False) -> Column:
    """Aggregate: exact sum of an integer column, NULLs skipped.

    64-bit by default; ``wide`` sums as ``DECIMAL(38, 0)``.
    """
    return F.sum(_c(col).cast(EXACT if wide else "long"))


def _trunc_div(a: Column, b: Column) -> Column:
    """``a div b`` for a non-negative ``a`` and positive ``b``, as ``BIGINT``.

    ``a - a % b`` is a multiple of ``b``, so the division is exact: in
    decimal arithmetic always, in double arithmetic while the operands stay
    below 2**53.
    """
    return ((a - a % b) / b).cast("long")


def round_ratio(num: Column | str, den: Column | str, wide: bool = True) -> Column:
    """``num / den`` rounded to a whole number, ties away from zero.

    ``num`` and ``den`` are integers.  The result is a ``BIGINT``, NULL when
    either input is NULL or ``den`` is not positive.  ``wide`` computes in
    ``DECIMAL(38, 0)``, for sums of any size; per-row values (below 2**52)
    use ``wide=False``, which stays in 64-bit arithmetic and is much faster.
    """
    t = EXACT if wide else "long"
    n = _c(num).cast(t)
    d = _c(den).cast(t)
    q = _trunc_div(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def ratio_2dp(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded to two decimals (ties away from zero), as DOUBLE."""
    return round_ratio(_c(num).cast(EXACT) * 100, den) / 100.0


def mean_2dp(sum_hundredths: Column | str, count: Column | str) -> Column:
    """Mean of two-decimal values from their exact sum in hundredths and count.

    Rounded to two decimals, ties away from zero; NULL when the count is 0.
    """
    return round_ratio(sum_hundredths, count) / 100.0


def pct_2dp(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded to two decimals; NULL when whole is 0."""
    return round_ratio(_c(part).cast(EXACT) * 10000, whole) / 100.0


def cents_to_2dp(total_hundredths: Column | str) -> Column:
    """An exact sum of hundredths as a two-decimal DOUBLE."""
    return _c(total_hundredths).cast(EXACT).cast("double") / 100.0


def cents_to_whole_even(total_hundredths: Column | str) -> Column:
    """An exact sum of hundredths rounded to a whole number, ties to even."""
    return F.bround(_c(total_hundredths).cast(EXACT) / 100, 0).cast("double")


def half_hundredths_to_2dp(value: Column | str) -> Column:
    """A value in hundredths that is a multiple of 0.5 (such as a median of
    whole hundredths) rounded to two decimals, ties away from zero."""
    return F.round(_c(value), 0) / 100.0


def mean_2dp_agg(col: Column | str, weight: Column | str | None = None) -> Column:
    """Aggregate: mean of the non-NULL two-decimal values of ``col``.

    ``weight`` counts each row that many times (for pre-aggregated input).
    """
    h = hundredths(col)
    if weight is None:
        return mean_2dp(exact_sum(h), F.count(h))
    w = _c(weight).cast(EXACT)
    return mean_2dp(exact_sum(h * w, wide=True), exact_sum(F.when(h.isNotNull(), w), wide=True))
