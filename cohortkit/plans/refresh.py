"""Refresh stored tables partitioned by fall, writing only changed falls.

Each fall's rows are fingerprinted (row count and the sum of a 64-bit row
hash).  A refresh appends the falls whose fingerprint differs from the stored
one under a new refresh id, then appends one manifest row per such fall
(fall, refresh id, rows, hash; zero rows for a fall that no longer has any).
The current table is, for each fall, the rows of the fall's latest manifest
entry.  Nothing is ever deleted or overwritten: a refresh stopped before its
manifest rows commit leaves files no reader selects, and running it again
converges on the same current table.  Earlier versions stay readable until a
retention job outside this library removes them.

Layout under the table folder: ``data/`` partitioned by (fall, refresh_id)
and ``manifest/``.  Both grow with the number of refreshes times falls
changed, not with the data.
"""

from __future__ import annotations

import time
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = "part string, refresh_id string, rows long, hash decimal(38,0)"


def fingerprints(df: DataFrame, partition: str) -> dict[str, tuple[int, int]]:
    """(rows, hash sum) per partition value; one small row per fall."""
    cols = [F.col(c) for c in df.columns]
    rows = df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(20,0)")).alias("h"),
    )
    return {r[partition]: (int(r["n"]), int(r["h"])) for r in rows.collect()}


def current_manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest manifest entry of every partition value, or None before
    the first refresh.  One row per partition value."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    except AnalysisException:
        return None
    latest = manifest.groupBy("part").agg(F.max_by(F.struct("refresh_id", "rows", "hash"), "refresh_id").alias("e"))
    return latest.select("part", "e.refresh_id", "e.rows", "e.hash")


def read_refreshed(spark: SparkSession, path: str, schema: str, partition: str = "term") -> DataFrame | None:
    """The current table: each partition's rows from its latest refresh.

    The selection is a semi-join on the two partition columns against the
    current manifest (one row per partition value), so only the current
    partition folders are read.
    """
    current = current_manifest(spark, path)
    if current is None:
        return None
    columns = [f.split()[0].strip() for f in schema.split(",")]
    data = spark.read.schema(f"{schema}, refresh_id string").parquet(f"{path}/data")
    live = current.filter(F.col("rows") > 0).select(F.col("part").alias(partition), "refresh_id")
    return data.join(F.broadcast(live), [partition, "refresh_id"], "left_semi").select(*columns)


def refresh_partitions(
    spark: SparkSession, fresh: DataFrame, path: str, schema: str, partition: str = "term"
) -> list[str]:
    """Make the current table at ``path`` equal ``fresh``; returns the falls
    written (changed, new or emptied).

    ``fresh`` should be materialized by the caller, since it is read twice.
    ``schema`` lists the stored columns with the partition column last.
    """
    columns = [f.split()[0].strip() for f in schema.split(",")]
    fresh = fresh.select(*columns)
    new = fingerprints(fresh, partition)
    current = current_manifest(spark, path)
    old = {} if current is None else {r["part"]: (int(r["rows"]), int(r["hash"])) for r in current.collect()}
    changed = sorted(t for t in new if new[t] != old.get(t))
    emptied = sorted(t for t, (n, _) in old.items() if n > 0 and t not in new)
    if not changed and not emptied:
        return []
    refresh_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if changed:
        (
            fresh.filter(F.col(partition).isin(changed))
            .withColumn("refresh_id", F.lit(refresh_id))
            .write.mode("append")
            .partitionBy(partition, "refresh_id")
            .parquet(f"{path}/data")
        )
    entries = [(t, refresh_id, new[t][0], Decimal(new[t][1])) for t in changed]
    entries += [(t, refresh_id, 0, Decimal(0)) for t in emptied]
    spark.createDataFrame(entries, MANIFEST_SCHEMA).write.mode("append").parquet(f"{path}/manifest")
    return sorted(changed + emptied)
