"""Numeric helpers: robust casts, half-up rounding and percentage text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(col: Column) -> Column:
    """Any column as a double; unparseable text becomes NULL (ANSI-safe)."""
    return col.try_cast("double")


def usable_number(col: Column) -> Column:
    """The value as a double, or NULL when it is NULL or NaN."""
    value = as_double(col)
    return F.when(~F.isnan(value), value)


def round_half_up(col: Column, digits: int = 2, guard_digits: int = 9) -> Column:
    """Round a double half up after first rounding to ``guard_digits`` decimals.

    Means of doubles carry summation-order noise (6.2849999999 for 6.285).
    Rounding to nine decimals first absorbs it; the second rounding is done
    on a decimal so that the half-up rule applies to the decimal value.
    """
    guarded = F.round(col, guard_digits).cast(f"decimal(38,{guard_digits})")
    return F.round(guarded, digits).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _int_div(a: Column, b: Column) -> Column:
    """Exact integral division (SQL ``div``) of non-negative values."""
    return F.call_function("div", a, b)


def percent_text(count: Column, total: Column, decimals: int = 4) -> Column:
    """``count / total`` as a percentage with fixed decimals, rounded half up.

    Computed exactly on integers: units of 10^-decimals percent are
    ``floor((2 * count * 100 * 10^decimals + total) / (2 * total))``.
    So 1 of 8 gives '12.5000%'. NULL when ``total`` is 0 or NULL.
    """
    scale = 10**decimals
    numerator = count.cast("decimal(38,0)") * F.lit(2 * 100 * scale) + total.cast("decimal(38,0)")
    denominator = total.cast("decimal(38,0)") * F.lit(2)
    units = _int_div(numerator, denominator)
    text = F.format_string(
        f"%d.%0{decimals}d%%",
        _int_div(units, F.lit(scale)),
        F.pmod(units, F.lit(scale)),
    )
    return F.when(total > 0, text)
