"""Whitespace tokenisation of text, matching Python's ``str.split()``.

Tokens are the maximal non-empty runs between separator code points. No
case folding, trimming of punctuation or Unicode normalisation is done;
CJK text is not segmented and a zero-width space (U+200B) stays inside its
token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 separator code points: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
SEPARATOR_CLASS = (
    "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
SEPARATOR_RUN = SEPARATOR_CLASS + "+"


def split_tokens(text: Column) -> Column:
    """Array of the tokens of ``text``; NULL text gives an empty array."""
    parts = F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN)
    return F.filter(parts, lambda token: token != F.lit(""))


def split_pieces(text: Column) -> Column:
    """``text`` split on separator runs; may hold an empty first and last piece
    (leading or trailing separators). Drop empty pieces after exploding: that
    filter runs in generated code, unlike a filter inside the array."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN)
