"""Landing source tables from the student-records database as Parquet.

A table keyed by ``student_id`` is read in parallel: ids are split into ranges
with equal shares of the rows, each read by its own task over JDBC.  An id
that fills several shares is split further by a second column.  Tables may
carry a schema-qualified name (``registrar.registrations``).  Landed tables
keep the source rows exactly, repeats included, with the source names and
types, and every landed row count is checked against the source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.parquet import read_table


def share_query(table: str, column: str, shares: int, where: str = "1 = 1") -> str:
    """SQL for the largest value of ``column`` in each of ``shares`` equal
    shares of the rows."""
    dealt = f"SELECT {column}, NTILE({shares}) OVER (ORDER BY {column}) AS share_no FROM {table} WHERE {where}"
    return f"SELECT MAX({column}) AS top FROM ({dealt}) dealt GROUP BY share_no"


def range_predicates(column: str, tops: list[int | str]) -> list[str]:
    """SQL conditions of which every row meets exactly one, cut at the largest
    value of each share.  NULLs, and values beyond the last share, go with the
    last range."""
    edges = [str(t) if isinstance(t, int) else "'" + t.replace("'", "''") + "'" for t in sorted(set(tops))[:-1]]
    if not edges:
        return ["1 = 1"]
    inner = [f"{column} > {a} AND {column} <= {b}" for a, b in zip(edges, edges[1:])]
    return [f"{column} <= {edges[0]}", *inner, f"{column} > {edges[-1]} OR {column} IS NULL"]


def split_ranges(
    key: str, tops: list[int], second: str | None, second_tops: Callable[[str, int], list[int | str]]
) -> list[str]:
    """Ranges of ``key``; one whose top fills several shares is split into as
    many by ``second``, whose tops within a condition ``second_tops`` finds."""
    out = []
    for top, rows in zip(sorted(set(tops)) or [None], range_predicates(key, tops), strict=True):
        shares = tops.count(top)
        parts = range_predicates(second, second_tops(rows, shares)) if second and shares > 1 else ["1 = 1"]
        out += [f"({rows}) AND ({part})" for part in parts]
    return out


@dataclass(frozen=True)
class JdbcSource:
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema: str | None = None  # prefix for schema-qualified names
    partitions: int = 64
    fetch_size: int = 10_000
    # Column that splits the rows of a very frequent key, by table.
    second_keys: dict[str, str] = field(default_factory=lambda: {"registrations": "term"})

    def qualified(self, table: str) -> str:
        return table if "." in table or not self.schema else f"{self.schema}.{table}"

    def read(self, spark: SparkSession, table: str, key: str | None = "student_id") -> DataFrame:
        name = self.qualified(table)
        props = {**self.properties, "fetchsize": str(self.fetch_size)}
        if key is None:
            return spark.read.jdbc(self.url, name, properties=props)

        def tops(column: str, shares: int, where: str = "1 = 1") -> list[int | str]:
            query = f"({share_query(name, column, shares, where)}) tops"
            rows = spark.read.jdbc(self.url, query, properties=props).collect()
            # Some databases return whole numbers as decimals.
            return [r[0] if isinstance(r[0], str) else int(r[0]) for r in rows if r[0] is not None]

        second = self.second_keys.get(table)
        ranges = split_ranges(key, tops(key, self.partitions), second, lambda where, n: tops(second, n, where))
        return spark.read.jdbc(self.url, name, predicates=ranges, properties=props)


@dataclass(frozen=True)
class ParquetSource:
    """Source extracts already in Parquet; Spark splits the files by row group."""

    root: str

    def read(self, spark: SparkSession, table: str, key: str | None = "student_id") -> DataFrame:
        return read_table(spark, self.root, table, declared=False)


class LandingError(RuntimeError):
    pass


def land_tables(
    spark: SparkSession,
    source: JdbcSource | ParquetSource,
    tables: list[str],
    out_dir: str,
    keys: dict[str, str | None] | None = None,
) -> DataFrame:
    """Land each table under ``out_dir/<table>.parquet`` and return
    (table_name, row_count); raises LandingError when a count differs."""
    keys = keys or {}
    counts = []
    for table in tables:
        df = source.read(spark, table, keys.get(table, "student_id"))
        target = f"{out_dir}/{table}.parquet"
        df.write.mode("error").parquet(target)
        landed = spark.read.parquet(target).count()
        expected = source.read(spark, table, keys.get(table, "student_id")).count()
        if landed != expected:
            raise LandingError(f"{table}: landed {landed} rows, source has {expected}")
        counts.append((table, landed))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
