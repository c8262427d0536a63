"""Physical plans: no Python UDFs, one scan of the large table, pushed filters."""

import os

from cohortkit.jobs import features, modeling
from cohortkit.jobs.cohort import roster_from
from cohortkit.sources.parquet import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_roster_scans_registrations_once_with_the_fall_range_pushed(spark, data_dir):
    df = roster_from(Tables(spark, os.path.join(data_dir, "sf0.001")))
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "registrations.parquet" in line]
    assert len(scans) == 1
    assert "GreaterThanOrEqual(term,201240)" in scans[0]


def test_base_dataset_reads_the_stored_roster_without_python(spark, data_dir):
    df = features.base_dataset(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert "registrations.parquet" not in final and "student_records.parquet" not in final
    for udf in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert udf not in final
    assert "CartesianProduct" not in final and "BroadcastNestedLoopJoin" not in final


def test_roc_curve_sends_only_aggregates_to_a_single_partition(spark, data_dir):
    df = modeling.roc_curve(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    lines = plan_text(df).split("Initial Plan")[0].splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1] or "ObjectHashAggregate" in lines[i + 1]
