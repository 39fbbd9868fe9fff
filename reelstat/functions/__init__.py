"""Column-level helpers built from Spark SQL built-ins (JVM side, codegen)."""

from reelstat.functions.missing import MISSING_TOKENS, is_missing, missing_kind, null_if_missing
from reelstat.functions.numbers import (
    as_double,
    percent_text,
    round_half_up,
    safe_ratio,
    usable_number,
)
from reelstat.functions.strings import clip
from reelstat.functions.tokens import SEPARATOR_CLASS, SEPARATOR_RUN, split_tokens

__all__ = [
    "MISSING_TOKENS",
    "SEPARATOR_CLASS",
    "SEPARATOR_RUN",
    "as_double",
    "clip",
    "is_missing",
    "missing_kind",
    "null_if_missing",
    "percent_text",
    "round_half_up",
    "safe_ratio",
    "split_tokens",
    "usable_number",
]
