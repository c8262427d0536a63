"""Code lookups joined by broadcast, behind a row-count check.

A lookup is broadcast only after counting that it holds at most
``max_rows`` rows; a larger one falls back to a shuffled join, so a lookup
that grows with the data can never exhaust executor memory.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import clean_code

LOOKUP_MAX_ROWS = 200_000

_bounded: "weakref.WeakKeyDictionary[DataFrame, bool]" = weakref.WeakKeyDictionary()


def is_bounded(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.  The count reads at
    most ``max_rows + 1`` rows and is remembered for this DataFrame object."""
    known = _bounded.get(df)
    if known is None:
        known = df.limit(max_rows + 1).count() <= max_rows
        _bounded[df] = known
    return known


def checked_broadcast(
    df: DataFrame, source: DataFrame | None = None, max_rows: int = LOOKUP_MAX_ROWS
) -> DataFrame:
    """``broadcast(df)`` when ``source`` (``df`` itself by default, or the
    table ``df`` was filtered and aggregated from) has at most ``max_rows``
    rows; otherwise ``df`` unchanged, so Spark picks a shuffled join."""
    if is_bounded(source if source is not None else df, max_rows):
        return F.broadcast(df)
    return df


def code_lookup(
    code_values: DataFrame,
    domain: str,
    columns: dict[str, str],
    key: str = "code",
) -> DataFrame:
    """One row per trimmed, upper-cased code of ``domain``.

    ``columns`` maps output names to code_values columns.  Should two codes
    collide after trimming, the smallest row (as a whole) is kept, so the
    lookup never multiplies the rows it decodes.
    """
    picked = F.min(F.struct(*[F.col(src).alias(dst) for dst, src in columns.items()]))
    table = (
        code_values.filter(clean_code("code_domain") == F.lit(domain))
        .groupBy(clean_code("code").alias(key))
        .agg(picked.alias("_v"))
        .select(key, *[F.col(f"_v.{dst}").alias(dst) for dst in columns])
    )
    return checked_broadcast(table, source=code_values)


def decode(
    df: DataFrame,
    code_col: str | F.Column,
    lookup: DataFrame,
    key: str = "code",
) -> DataFrame:
    """Left-join ``lookup`` on ``code_col`` (an expression over ``df``)."""
    code_expr = F.col(code_col) if isinstance(code_col, str) else code_col
    tmp = f"_lookup_{key}"
    joined = df.withColumn(tmp, code_expr).join(
        lookup.withColumnRenamed(key, f"{tmp}_r"), F.col(tmp) == F.col(f"{tmp}_r"), "left"
    )
    return joined.drop(tmp, f"{tmp}_r")
