"""Cleaning: constant fill, mean imputation, dropping incomplete rows, audit.

The imputation mean is a scalar subquery over a one-row aggregate: Spark runs
it once and folds the value into the fill expression, so no join is planned
and no value is collected to the Python driver while the plan is built. The mean is taken over every input row, including rows that
are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstat.functions.missing import null_if_missing
from reelstat.functions.numbers import as_double, usable_number

DEFAULT_FALLBACK = 7.0


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a constant per column."""
    return df.fillna(dict(values))


def imputation_summary(df: DataFrame, column: str = "rating_score", fallback: float | None = DEFAULT_FALLBACK) -> DataFrame:
    """One row: raw_mean over non-NULL, non-NaN values, scored_rows, fill_value.

    fill_value is raw_mean unless that is NULL or exactly 0, in which case it
    is ``fallback``; with ``fallback=None`` it is raw_mean as it is.
    """
    value = usable_number(F.col(column))
    summary = df.agg(F.avg(value).alias("raw_mean"), F.count(value).alias("scored_rows"))
    return summary.withColumn("fill_value", _fill_value(F.col("raw_mean"), fallback))


def _fill_value(mean: Column, fallback: float | None) -> Column:
    if fallback is None:
        return mean
    return F.coalesce(F.nullif(mean, F.lit(0.0)), F.lit(float(fallback)))


def impute_mean(df: DataFrame, column: str = "rating_score", fallback: float | None = DEFAULT_FALLBACK) -> DataFrame:
    """Replace NULL and NaN in ``column`` with the table-wide mean.

    The column is returned as a double; text that does not parse as a number
    counts as missing. Column order is kept.
    """
    fill = imputation_summary(df, column, fallback).select("fill_value").scalar()
    value = as_double(F.col(column))
    filled = F.when(value.isNull() | F.isnan(value), fill).otherwise(value)
    return df.select(*[filled.alias(c) if c == column else F.col(f"`{c}`") for c in df.columns])


def drop_incomplete(df: DataFrame, required: Sequence[str] = ("genres",)) -> DataFrame:
    """Remove rows where any required column is NULL (placeholder text stays).

    Written as ``IS NOT NULL`` filters (not ``dropna``) so they reach the
    parquet scan as pushed filters.
    """
    condition = F.lit(True)
    for column in required:
        condition = condition & F.col(column).isNotNull()
    return df.where(condition)


def nullify_placeholders(df: DataFrame) -> DataFrame:
    """Turn missing string cells ('', 'nan', 'null', '\\N' in any case) into NULL."""
    return df.select(
        *[
            null_if_missing(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def clean_movies(
    df: DataFrame,
    score: str = "rating_score",
    required: Sequence[str] = ("genres",),
    fallback: float | None = DEFAULT_FALLBACK,
    strict: bool = False,
) -> DataFrame:
    """Impute ``score`` with the mean, then drop rows lacking a required column.

    With ``strict=True`` placeholder strings are first turned into NULL, so
    rows with placeholder genres are dropped too.
    """
    base = nullify_placeholders(df) if strict else df
    return drop_incomplete(impute_mean(base, score, fallback), required)


def cleaning_audit(df: DataFrame, required: Sequence[str] = ("genres",)) -> DataFrame:
    """One row: rows_before, rows_after (rows that cleaning keeps), rows_removed."""
    kept = F.lit(True)
    for column in required:
        kept = kept & F.col(column).isNotNull()
    counts = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(kept).alias("rows_after"))
    return counts.select(
        "rows_before",
        F.col("rows_after").cast("bigint").alias("rows_after"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed"),
    )
