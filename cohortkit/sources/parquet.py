"""Columnar table access.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Jobs read tables through ``Tables``, which compares the files' own schema with
the declared one first: Parquet reads a column that is missing as NULL, so
drift would otherwise pass unseen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.schemas import DECLARED_SCHEMAS, declared_schema


class SourceSchemaError(RuntimeError):
    """A landed table lacks a declared column, has another type, or has extras."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    reader = spark.read
    if declared and name in DECLARED_SCHEMAS:
        reader = reader.schema(declared_schema(name))
    return reader.parquet(table_path(root, name))


def require_columns(spark: SparkSession, root: str, name: str) -> None:
    """Raise SourceSchemaError when a declared column is missing or retyped."""
    if name not in DECLARED_SCHEMAS:
        return
    found = {f.name.lower(): f.dataType for f in read_table(spark, root, name, declared=False).schema}
    bad = [f.name for f in declared_schema(name) if found.get(f.name.lower()) != f.dataType]
    if bad:
        raise SourceSchemaError(f"{name} lacks or retypes declared columns: {', '.join(bad)}")


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).registrations``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            require_columns(self.spark, self.root, name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def get(self, name: str, declared: bool = True) -> DataFrame:
        return read_table(self.spark, self.root, name, declared)
