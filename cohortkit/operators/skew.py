"""Left joins that stay balanced when one right-side key is hot.

Adaptive execution splits a skewed partition on the streamed (left) side of
a left join, but not on the side whose rows are all kept.  When a key of the
right side holds more than ``hot_rows`` rows, its right rows are dealt over
``salts`` buckets and each matching left row is copied once per bucket, so
the key's work spreads over ``salts`` tasks.  A hot key always has matches,
so its part is an inner join and every (left, right) pair appears exactly
once; the other keys take the plain left join.  The hot keys are found by one
count per key (partially aggregated on the map side).  A key is hot from
``hot_rows`` rows or a ten-thousandth of the table on, whichever is more, so
there are never more than 10,000 to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_SALTS = 64
MOST_HOT_KEYS = 10_000


def hot_keys(right: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys of ``right`` with very many rows, as a small table."""
    least = max(hot_rows, right.count() / MOST_HOT_KEYS)
    return (
        right.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= least)
        .select(key, F.lit(True).alias("_hot"))
    )


def deal(rows: DataFrame, salts: int) -> DataFrame:
    """Adds ``_salt``, dealing the rows of each partition round-robin over
    ``salts`` buckets (exact copies spread too).  Each partition is sorted on
    its orderable columns first, so a recomputed task, whose shuffled input
    may arrive in another order, deals every row to the same bucket again."""
    orderable = [f.name for f in rows.schema.fields if not isinstance(f.dataType, MapType)]
    return rows.sortWithinPartitions(*orderable).withColumn(
        "_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts))
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """``left.join(right, key, "left")``, splitting hot right-side keys."""
    hot = hot_keys(right, key, hot_rows)
    hot_list = hot.collect()
    if not hot_list:
        return left.join(right, key, "left")
    flags = F.broadcast(left.sparkSession.createDataFrame(hot_list, hot.schema))
    tagged_right = right.join(flags, key, "left")
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    hot_right = deal(tagged_right.filter(is_hot).drop("_hot"), salts)
    cold_right = tagged_right.filter(~is_hot).drop("_hot")
    tagged_left = left.join(flags, key, "left")
    hot_left = tagged_left.filter(is_hot).drop("_hot").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>"))
    )
    cold_left = tagged_left.filter(~is_hot).drop("_hot")
    hot_part = hot_left.join(hot_right, [key, "_salt"], "inner").drop("_salt")
    cold_part = cold_left.join(cold_right, key, "left")
    return hot_part.unionByName(cold_part)
