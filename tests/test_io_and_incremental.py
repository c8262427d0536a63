"""CSV extracts, schema checks, landing, the enrolled-terms stream and the
roster refresh, on rows built by the tests (all made up)."""

import os
import pathlib

import pytest

from cohortkit.plans import cohort as cohort_plan
from cohortkit.plans.refresh import read_refreshed, refresh_partitions
from cohortkit.sources.checks import SourceSchemaError, require_declared_schemas, schema_rows
from cohortkit.sources.landing import ParquetSource, land_tables, range_predicates, share_query, split_ranges
from cohortkit.streaming.enrolled import EnrolledTermsStream
from tests.builders import codes, reg, table


def test_schema_check_flags_type_drift_and_extra_columns(spark, scratch):
    bad = spark.createDataFrame([(1, 2.0, "x")], "student_id int, index_score double, extra string")
    bad.write.parquet(os.path.join(scratch, "admission_index.parquet"))
    rows = {(r[0], r[1]): r for r in schema_rows(spark, scratch, ["admission_index"])}
    assert rows[("admission_index", "student_id")][4] is False
    assert rows[("admission_index", "act_score")][3] is None
    assert rows[("admission_index", "extra")][2] is None
    with pytest.raises(SourceSchemaError):
        require_declared_schemas(spark, scratch, ["admission_index"])


def test_landing_keeps_every_row(spark, data_dir, scratch):
    out = land_tables(spark, ParquetSource(os.path.join(data_dir, "odd")), ["registrations", "code_values"],
                      scratch, {"code_values": None})
    counts = dict(out.collect())
    assert counts["registrations"] == spark.read.parquet(os.path.join(data_dir, "odd", "registrations.parquet")).count()


def test_stream_survives_restart_with_late_and_repeated_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    batches = [
        [reg(1, "201540"), reg(1, "201540"), reg(2, "201540", status="DD")],
        [reg(2, "201540"), reg(1, "201620"), reg(1, "201540", crn="2")],
        [reg(3, "201140"), reg(1, "201540")],  # made-up late rows for an old term
    ]
    code_values = codes(spark)
    stream = EnrolledTermsStream(landing, os.path.join(scratch, "table"), os.path.join(scratch, "cp"), max_files=1)
    seen = []
    for i, rows in enumerate(batches):
        table(spark, "registrations", rows).write.parquet(os.path.join(landing, f"part-{i}"))
        seen += rows
        result = stream.run_available(spark, code_values)
        expected = cohort_plan.enrolled_terms(table(spark, "registrations", seen), code_values)
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    assert result.count() == 4
    # A batch that runs again, after part of it was written, adds only the rest.
    stream.add_missing(result.union(spark.createDataFrame([("201740", 9), ("201740", 9)], result.schema)), 0)
    stream.add_missing(result, 0)
    assert stream.read(spark).count() == 5


def test_refresh_writes_only_changed_falls_and_never_deletes(spark, scratch):
    schema = "student_id bigint, student_type string, first_term_flag string, term string"
    path = os.path.join(scratch, "roster")
    first = spark.createDataFrame([("201540", 1, "F", "Y"), ("201640", 1, "C", "N")],
                                  "term string, student_id bigint, student_type string, first_term_flag string")
    assert refresh_partitions(spark, first, path, schema) == ["201540", "201640"]
    assert refresh_partitions(spark, first, path, schema) == []
    second = spark.createDataFrame([("201540", 1, "F", "Y"), ("201640", 2, "F", "Y")],
                                   "term string, student_id bigint, student_type string, first_term_flag string")
    assert refresh_partitions(spark, second, path, schema) == ["201640"]
    stored = read_refreshed(spark, path, schema).select("term", "student_id", "student_type", "first_term_flag")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, second.collect()))
    files_before = sorted(str(p) for p in pathlib.Path(path).rglob("*.parquet"))
    third = second.filter("term = '201540'")
    assert refresh_partitions(spark, third, path, schema) == ["201640"]
    stored = read_refreshed(spark, path, schema).select("term", "student_id", "student_type", "first_term_flag")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, third.collect()))
    assert set(files_before) <= {str(p) for p in pathlib.Path(path).rglob("*.parquet")}
    assert refresh_partitions(spark, second, path, schema) == ["201640"]
    stored = read_refreshed(spark, path, schema).select("term", "student_id", "student_type", "first_term_flag")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, second.collect()))


def test_database_ranges_share_rows_evenly(spark, data_dir):
    """The ranges of a parallel database read, as filters over the same rows."""
    rows = spark.read.parquet(f"{data_dir}/sf0.001/registrations.parquet").select("student_id", "term")
    rows = rows.unionByName(rows.limit(3).selectExpr("CAST(NULL AS BIGINT) AS student_id", "term")).cache()
    rows.createOrReplaceTempView("registered")

    def tops(column, shares, where="1 = 1"):
        found = spark.sql(share_query("registered", column, shares, where)).collect()
        return [r["top"] for r in found if r["top"] is not None]

    ranges = split_ranges("student_id", tops("student_id", 32), "term", lambda where, n: tops("term", n, where))
    sizes = [rows.where(r).count() for r in ranges]
    assert sum(sizes) == rows.count()
    assert rows.where(" OR ".join(f"({r})" for r in ranges)).count() == rows.count()
    assert max(sizes) < 3 * rows.count() / 32
    assert split_ranges("student_id", [], None, None) == ["(1 = 1) AND (1 = 1)"]
    assert range_predicates("name", ["b", "o'c", "z"])[1] == "name > 'b' AND name <= 'o''c'"
