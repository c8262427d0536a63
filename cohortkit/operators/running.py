"""Globally ordered running sums and ranks without a single-task window.

A window ordered over a whole group runs in one task.  Here each group is cut
into ordered buckets first (approximate quantiles of the order column, or a
hash when any order will do), a window runs per (group, bucket) in parallel,
and each bucket adds the total of the buckets before it.  Those offsets come
from a table of (group, bucket) totals whose size is groups x buckets, fixed
by the caller and independent of the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
# Largest groups x buckets table that is broadcast.
BROADCAST_CELLS = 1_000_000


def _small(df: DataFrame, max_groups: int, buckets: int) -> DataFrame:
    """Broadcast a per-(group, bucket) table when the caller's bound on the
    number of groups keeps it small; otherwise leave the join to Spark."""
    return F.broadcast(df) if max_groups * buckets <= BROADCAST_CELLS else df


def _offsets(bucketed: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *by,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
    )


def running_totals(
    df: DataFrame,
    by: list[str],
    order: str,
    values: list[str],
    max_groups: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Adds ``cum_<v>``: the sum of ``v`` over rows of the same ``by`` group
    whose ``order`` value is at most this row's (inclusive running sum).

    Rows sharing an ``order`` value within a group should be pre-aggregated to
    one row, as for distinct scores.  ``by`` must name at least one column;
    ``max_groups`` is the caller's bound on its distinct values (columns,
    folds or models, never data keys).
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*by).agg(F.percentile_approx(order, probs, 10000).alias("_bounds"))
    bounds = _small(bounds, max_groups, 1)
    bucketed = df.join(bounds, by).withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(order)))
    ).drop("_bounds")
    offsets = _small(_offsets(bucketed, by, values), max_groups, buckets)
    within = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = bucketed.join(offsets, [*by, "_bucket"])
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"_o_{v}") + F.sum(v).over(within))
    return out.drop("_bucket", *[f"_o_{v}" for v in values])


def hashed_rank(
    df: DataFrame,
    by: list[str],
    key: list[str],
    seed: str,
    max_groups: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Adds ``rank``: 0, 1, 2, ... within each ``by`` group, in the order of a
    seeded hash of ``key`` then ``key`` itself.  The ranks depend only on the
    rows' values, never on partitioning or arrival order."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    staged = df.withColumn("_h", h).withColumn("_bucket", F.pmod(F.col("_h"), F.lit(buckets)))
    staged = staged.withColumn("_one", F.lit(1).cast("long"))
    offsets = _small(_offsets(staged, by, ["_one"]), max_groups, buckets)
    within = Window.partitionBy(*by, "_bucket").orderBy("_h", *key)
    return (
        staged.join(offsets, [*by, "_bucket"])
        .withColumn("rank", F.col("_o__one") + F.row_number().over(within) - 1)
        .drop("_h", "_bucket", "_one", "_o__one")
    )
