"""String helpers for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(text: Column, width: int = 20, marker: str = "...") -> Column:
    """Clip text longer than ``width`` code points to ``width - len(marker)``
    code points followed by ``marker``; shorter text and NULL are unchanged."""
    keep = width - len(marker)
    return F.when(
        F.char_length(text) > width,
        F.concat(F.substring(text, 1, keep), F.lit(marker)),
    ).otherwise(text)
