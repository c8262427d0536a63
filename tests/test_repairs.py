"""Edge cases of sources, demographics, GPAs, model fits and the stream.
All rows are made up for the tests."""

import datetime
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.functions.numbers import rounded_ratio
from cohortkit.jobs import maintenance, modeling, models
from cohortkit.plans import models as model_plan
from cohortkit.plans.datasets import cohort_demographics
from cohortkit.sources.parquet import SourceSchemaError, Tables
from tests.builders import codes, reg, table


def test_ratio_is_rounded_once(spark):
    df = spark.sql("SELECT CAST(90449.999 AS DECIMAL(22,3)) p, CAST(30000 AS DECIMAL(22,3)) h")
    assert df.select(rounded_ratio(F.col("p"), F.col("h"))).first()[0] == 3.01


def test_missing_column_stops_jobs(spark, scratch):
    spark.createDataFrame([(1, "A05")], "student_id bigint, test_code string").write.parquet(f"{scratch}/test_scores.parquet")
    with pytest.raises(SourceSchemaError):
        Tables(spark, scratch).test_scores


def test_student_without_person_row(spark):
    cohort = spark.createDataFrame([("201240", 7)], "term string, student_id bigint")
    flags = table(spark, "student_attributes", [(7, "PERSON", "FIRST_GEN_STUDENT", 1, "y")])
    row = cohort_demographics(cohort, table(spark, "persons", []), codes(spark), flags).first()
    assert (row["race_desc"], row["first_gen"]) == ("Unknown", "Y")


def test_stream_takes_old_and_replaced_files(spark, scratch):
    root = f"{scratch}/in"
    folder = f"{root}/registrations.parquet"
    codes(spark).write.parquet(f"{root}/code_values.parquet")

    def land(name, student, days_old=0):
        part = f"{scratch}/{name}-{student}"
        table(spark, "registrations", [reg(student, "201540")]).coalesce(1).write.parquet(part)
        os.makedirs(folder, exist_ok=True)
        file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        shutil.copyfile(f"{part}/{file}", f"{folder}/{name}.parquet")
        when = datetime.datetime.now().timestamp() - days_old * 86400
        os.utime(f"{folder}/{name}.parquet", (when, when))

    def students():
        return {r["student_id"] for r in maintenance.enrolled_terms_stream(spark, root).collect()}

    land("a", 1)
    assert students() == {1}
    land("b", 2, days_old=10)
    assert students() == {1, 2}
    land("a", 3, days_old=1)
    assert students() == {2, 3}


def _newton(x, y):
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    return beta


def _boxcox(x):
    """Exponent by grid search, and the transformed values."""
    def likelihood(t):
        z = np.log(x) if t == 0 else (x ** (t / 10) - 1) / (t / 10)
        return -len(x) / 2 * np.log(z.var()) + (t / 10 - 1) * np.log(x).sum()

    t = max(range(-20, 21), key=likelihood)
    if 8 <= t <= 11:
        return x
    return np.log(x) if -2 <= t <= 1 else (x ** (t / 10) - 1) / (t / 10)


def test_models_match_a_separate_fit(spark, data_dir):
    frame = models.prepared_model_frame(spark, f"{data_dir}/sf0.01")
    specs = list(models.SPECS.values())
    fits, _ = model_plan.fit_models(model_plan.shared_counts(frame, specs), specs, ["final"])
    train = frame.filter("split = 'train'").toPandas()
    for spec in specs:
        rows = train.dropna(subset=list(spec.features))
        x = rows[list(spec.features)].to_numpy(float)
        if spec.boxcox:
            x = np.column_stack([_boxcox(c) for c in x.T])
        if spec.standardize:
            x = (x - x.mean(0)) / x.std(0, ddof=1)
        expected = _newton(x, rows["label"].to_numpy(float))
        assert np.allclose(fits[f"{spec.name}/final"].estimate, expected, rtol=1e-6), spec.name


def test_empty_training_split(spark, monkeypatch):
    rows = [("201840", 1, "2018", "S", 1.0, 60.0, 20.0, 3.0)]
    schema = "term string, student_id bigint, year string, outcome string, label double, index_score double, act_score double, hs_gpa double"
    monkeypatch.setattr(modeling, "outcome_rows", lambda tables: spark.createDataFrame(rows, schema))
    assert {r["column_name"]: r["lambda"] for r in modeling.boxcox_lambda(spark, "").collect()} == {
        "index_score": None, "act_score": None, "hs_gpa": None
    }
    assert modeling.standardize(spark, "").count() == 1
    assert [r["fold"] for r in modeling.cross_validate(spark, "").orderBy("fold").collect()] == list(range(11))
