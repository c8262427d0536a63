"""Schema checks of landed source tables against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.parquet import SourceSchemaError, read_table
from cohortkit.sources.schemas import DECLARED_SCHEMAS, declared_schema


def schema_rows(spark: SparkSession, root: str, tables: list[str] | None = None) -> list[tuple]:
    """(table, column, declared type, found type, ok) from table footers only."""
    rows = []
    for table in tables or list(DECLARED_SCHEMAS):
        declared = [(f.name, f.dataType.simpleString()) for f in declared_schema(table).fields]
        found_schema = read_table(spark, root, table, declared=False).schema
        found = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in found_schema.fields}
        seen = set()
        for name, dtype in declared:
            hit = found.get(name.lower())
            seen.add(name.lower())
            found_type = hit[1] if hit else None
            rows.append((table, name, dtype, found_type, found_type == dtype))
        for key, (name, dtype) in found.items():
            if key not in seen:
                rows.append((table, name, None, dtype, False))
    return rows


SCHEMA_CHECK_COLUMNS = (
    "table_name string, column_name string, declared_type string, found_type string, ok boolean"
)


def schema_check(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    return spark.createDataFrame(schema_rows(spark, root, tables), SCHEMA_CHECK_COLUMNS)


def require_declared_schemas(spark: SparkSession, root: str, tables: list[str] | None = None) -> None:
    """Raise SourceSchemaError when any landed table departs from its declaration."""
    bad = [r for r in schema_rows(spark, root, tables) if not r[4]]
    if bad:
        detail = "; ".join(f"{t}.{c}: declared {d}, found {f}" for t, c, d, f, _ in bad[:10])
        raise SourceSchemaError(f"{len(bad)} column(s) differ from the declared schemas: {detail}")
