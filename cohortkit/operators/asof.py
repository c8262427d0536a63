"""As-of join: attach the history rows in force at each point, keeping ties.

For each left row, the history rows of the same key whose effective value is
at or before the left row's point are candidates, and all candidates sharing
the greatest effective value are kept.  The plan is one equi-join on the key
with a range residual, then a window ``max`` over (key, point).  The window
reuses the join's hash partitioning on the key, so there is one shuffle per
input.  The candidates per key are bounded by the term calendar (a history
holds at most one effective term per term code and value), not by the data
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    history: DataFrame,
    by: str,
    at: str,
    effective: str,
) -> DataFrame:
    """Rows of ``left`` joined to every ``history`` row with the greatest
    ``effective <= at`` for the same ``by``.  Left rows with no candidate are
    dropped.  ``at`` and ``effective`` compare in their own type's order
    (text for term codes).
    """
    h = history.withColumnRenamed(by, "_asof_by")
    joined = left.join(
        h, (left[by] == h["_asof_by"]) & (h[effective] <= left[at]), "inner"
    ).drop("_asof_by")
    latest = F.max(effective).over(Window.partitionBy(by, at))
    return (
        joined.withColumn("_asof_max", latest)
        .filter(F.col(effective) == F.col("_asof_max"))
        .drop("_asof_max")
    )
