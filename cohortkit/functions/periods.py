"""Term codes: six-character text ``YYYYSS``; adding 100 moves one year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_term(term: str | Column, years: int) -> Column:
    """The same season ``years`` later, as six-character text (NULL if not numeric)."""
    return F.lpad((_col(term).try_cast("int") + F.lit(100 * years)).cast("string"), 6, "0")


def term_year(term: str | Column) -> Column:
    return F.substring(_col(term), 1, 4)


def term_season(term: str | Column) -> Column:
    return F.substring(_col(term), 5, 2)
