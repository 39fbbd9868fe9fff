"""The missing-value rule shared by profiling and strict cleaning.

A cell is missing when it is NULL, or when its text form is exactly the
empty string or equals one of the placeholder tokens ignoring letter case.
There is no trimming: ``' '``, ``' null'``, ``'NA'`` and ``'None'`` are
values. A double NaN has the text form ``'NaN'`` and therefore is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

# Lower-case text forms that mark a missing cell: nan, null and backslash-N.
MISSING_TOKENS = ("nan", "null", "\\n")


def text_form(col: Column) -> Column:
    """The cell as text; casting to string never fails, even in ANSI mode."""
    return col.cast("string")


def _never_text_missing(data_type: DataType | None) -> bool:
    """Types whose text form is never '' or a placeholder (only NULL is missing)."""
    return isinstance(data_type, (IntegralType, DecimalType, BooleanType, DateType, TimestampType, TimestampNTZType))


def is_missing(col: Column, data_type: DataType | None = None) -> Column:
    """True for missing cells (never NULL itself).

    With the column's ``data_type`` known, numbers, dates and timestamps skip
    the text conversion: for them the rule reduces to NULL, plus NaN for
    floating types, which is the same answer computed cheaper.
    """
    if _never_text_missing(data_type):
        return col.isNull()
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    text = text_form(col)
    short = F.char_length(text) <= max(len(t) for t in MISSING_TOKENS)
    return col.isNull() | (text == F.lit("")) | (short & F.lower(text).isin(*MISSING_TOKENS))


def missing_kind(col: Column, data_type: DataType | None = None) -> Column:
    """Kind of a missing cell: 'NULL', 'empty' or the lower-case token; NULL otherwise."""
    if _never_text_missing(data_type):
        return F.when(col.isNull(), F.lit("NULL"))
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(col.isNull(), F.lit("NULL")).when(F.isnan(col), F.lit("nan"))
    text = text_form(col)
    lowered = F.lower(text)
    return (
        F.when(col.isNull(), F.lit("NULL"))
        .when(text == F.lit(""), F.lit("empty"))
        .when(lowered.isin(*MISSING_TOKENS), lowered)
    )


def null_if_missing(col: Column) -> Column:
    """The value, or NULL when the cell is missing."""
    return F.when(~is_missing(col), col)
