"""Normalization of raw text codes.

Registrar extracts hold codes with stray blanks and mixed case, and an empty
string often stands for a missing value.  These helpers return Column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: str | Column) -> Column:
    """Trim blanks and upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def clean_code_or_null(c: str | Column) -> Column:
    """Like clean_code, but an empty result counts as NULL."""
    cleaned = clean_code(c)
    return F.when(cleaned != F.lit(""), cleaned)


def is_digits(c: str | Column) -> Column:
    """True when the trimmed text is one or more ASCII digits."""
    return F.coalesce(F.trim(_col(c)).rlike(r"^[0-9]+\z"), F.lit(False))
