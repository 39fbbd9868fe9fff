"""Cells that hold several labels, such as ``Drama / Comedy``, as one row per label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.missing import null_if_missing

LABEL_SEPARATOR = " / "


def cell_labels(df: DataFrame, key: str, kinds: Mapping[str, str], separator: str = LABEL_SEPARATOR) -> DataFrame:
    """``key``, kind, label and position for every distinct label of the cells in ``kinds``.

    ``kinds`` maps a column to the kind its labels have. position is the place of
    the label's first occurrence among all parts of the cell, from 1. Missing cells
    and parts of spaces only give no labels. Every cell is split where it is read,
    without a shuffle.
    """
    cells = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.split(null_if_missing(F.col(c)), separator).alias("parts")) for c, kind in kinds.items()]
    )
    split = df.select(key, F.inline(cells))
    parts = split.select(key, "kind", "parts", F.posexplode("parts").alias("_pos", "label"))
    first = (F.trim("label") != "") & (F.array_position("parts", F.col("label")) == F.col("_pos") + 1)
    return parts.where(first).select(key, "kind", "label", (F.col("_pos") + 1).alias("position"))
