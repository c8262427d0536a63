"""Logistic fits, AUC, metrics, Box-Cox and folds on hand-built rows (made up
for the tests), and the batched fitter against Spark's GLM."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.running import hashed_rank, running_totals
from cohortkit.plans import evaluation, outcomes
from cohortkit.plans.logistic import fit_logistic
from cohortkit.plans.models import ModelSpec, evaluate_models


def eight_rows(spark):
    rows = [(0.0, 1.0)] + [(0.0, 0.0)] * 3 + [(1.0, 1.0)] * 3 + [(1.0, 0.0)]
    return spark.createDataFrame(rows, "x double, label double").withColumn("fit", F.lit("a"))


def test_logistic_fit_matches_closed_form(spark):
    fit = fit_logistic(eight_rows(spark), "fit", ["a"], ["x"])["a"]
    assert fit.converged
    assert fit.estimate == pytest.approx([-1.098612, 2.197225], abs=1e-6)
    assert fit.std_error == pytest.approx([1.154701, 1.632993], abs=1e-6)
    assert fit.null_deviance == pytest.approx(11.090355, abs=1e-6)
    assert fit.deviance == pytest.approx(8.997362, abs=1e-6)
    assert fit.aic == pytest.approx(12.997362, abs=1e-6)


def test_batched_fits_equal_separate_fits(spark):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(300):
            x = rnd.gauss(0, 1)
            rows.append((g, x, 1.0 if rnd.random() < 1 / (1 + 2.718 ** -(0.5 + {"a": 1, "b": -1, "c": 0.2}[g] * x)) else 0.0))
    df = spark.createDataFrame(rows, "fit string, x double, label double")
    together = fit_logistic(df, "fit", ["a", "b", "c"], ["x"])
    for g in ("a", "b", "c"):
        alone = fit_logistic(df.filter(F.col("fit") == g), "fit", [g], ["x"])[g]
        assert together[g].estimate == pytest.approx(alone.estimate, abs=1e-9)


def test_fit_matches_spark_glm(spark, data_dir):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    from cohortkit.jobs.modeling import outcome_rows
    from cohortkit.sources.parquet import Tables

    frame = outcome_rows(Tables(spark, os.path.join(data_dir, "sf0.01"))).cache()
    ours = fit_logistic(frame.withColumn("fit", F.lit("f")), "fit", ["f"], ["index_score", "hs_gpa"])["f"]
    glm = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, tol=1e-10, regParam=0.0)
    model = glm.fit(VectorAssembler(inputCols=["index_score", "hs_gpa"], outputCol="features").transform(frame))
    assert ours.estimate == pytest.approx([model.intercept] + list(model.coefficients), rel=1e-5)
    assert ours.std_error == pytest.approx(
        [model.summary.coefficientStandardErrors[-1]] + model.summary.coefficientStandardErrors[:-1], rel=1e-4
    )
    assert ours.deviance == pytest.approx(model.summary.deviance, rel=1e-8)


def scored(spark, s_scores, l_scores):
    rows = [(s, 1.0) for s in s_scores] + [(s, 0.0) for s in l_scores]
    return spark.createDataFrame(rows, "p double, label double").withColumn("g", F.lit(0))


def test_auc_counts_ties_one_half_and_folds(spark):
    a = evaluation.auc(scored(spark, [0.8, 0.5], [0.5, 0.2]), ["g"], "p", "label", 1).first()
    assert a["auc_directed"] == pytest.approx(0.875)
    b = evaluation.auc(scored(spark, [0.5, 0.2], [0.8, 0.5]), ["g"], "p", "label", 1).first()
    assert b["auc_directed"] == pytest.approx(0.125)
    assert b["auc_folded"] == pytest.approx(0.875)
    one_class = evaluation.auc(scored(spark, [0.5, 0.2], []), ["g"], "p", "label", 1).first()
    assert one_class["auc_directed"] is None


def test_auc_matches_pair_count_on_many_buckets(spark):
    rnd = random.Random(3)
    s = [round(rnd.random(), 2) for _ in range(400)]
    l = [round(rnd.random() * 0.8, 2) for _ in range(300)]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in s for b in l) / (len(s) * len(l))
    got = evaluation.auc(scored(spark, s, l), ["g"], "p", "label", 1).first()["auc_directed"]
    assert got == pytest.approx(pairs, abs=1e-12)


def test_class_metrics_treat_l_as_the_event(spark):
    m = evaluation.class_metrics(scored(spark, [0.8, 0.5], [0.5, 0.2]), ["g"], "p", "label").first()
    assert (m["sensitivity"], m["specificity"]) == (0.5, 1.0)


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(g, float(v), rnd.randint(0, 3)) for g in range(3) for v in rnd.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "g int, v double, n bigint")
    got = {(r["g"], r["v"]): r["cum_n"] for r in running_totals(df, ["g"], "v", ["n"], 3, buckets=7).collect()}
    for g, v, _ in rows:
        assert got[(g, v)] == sum(n for gg, vv, n in rows if gg == g and vv <= v)


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    rows = [(f"2015{40}", i, "S" if i % 3 else "L") for i in range(517)]
    df = spark.createDataFrame(rows, "term string, student_id bigint, outcome string")
    a = outcomes.with_folds(df)
    b = outcomes.with_folds(df.repartition(7, "student_id").orderBy(F.rand(1)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = a.groupBy("outcome", "fold").count().collect()
    for cls in ("S", "L"):
        sizes = [r["count"] for r in counts if r["outcome"] == cls]
        assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_hashed_rank_is_a_permutation(spark):
    df = spark.createDataFrame([(i % 2, i) for i in range(301)], "g int, k bigint")
    ranks = hashed_rank(df, ["g"], ["k"], "seed", 2, buckets=5).collect()
    for g in (0, 1):
        got = sorted(r["rank"] for r in ranks if r["g"] == g)
        assert got == list(range(len(got)))


def test_boxcox_skips_nonpositive_and_two_valued_columns(spark):
    rows = [("zero", x) for x in (0.0, 1.0, 2.0, 3.0)] + [("two", x) for x in (1.0, 2.0, 2.0, 1.0)] + [
        ("ok", x) for x in (1.0, 2.0, 3.0, 4.0, 10.0)
    ]
    df = spark.createDataFrame(rows, "column_name string, value double")
    got = {r["column_name"]: r["lambda"] for r in outcomes.boxcox_lambdas(df, ["column_name"], "value", 3).collect()}
    assert got["zero"] is None and got["two"] is None
    assert got["ok"] is not None and -2.0 <= got["ok"] <= 2.0


def test_boxcox_apply_snaps_near_zero_and_one(spark):
    df = spark.createDataFrame([(4.0,), (-1.0,)], "x double")
    out = df.select(
        outcomes.boxcox_apply(F.col("x"), F.lit(1).cast("int")).alias("log"),
        outcomes.boxcox_apply(F.col("x"), F.lit(9).cast("int")).alias("same"),
        outcomes.boxcox_apply(F.col("x"), F.lit(5).cast("int")).alias("half"),
    ).collect()
    assert out[0]["log"] == pytest.approx(1.3862943611) and out[0]["same"] == 4.0 and out[0]["half"] == pytest.approx(2.0)
    assert out[1]["log"] is None and out[1]["same"] == -1.0 and out[1]["half"] is None


def test_standardize_uses_sample_deviation(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0)], "column_name string, value double")
    s = outcomes.standard_stats(df, ["column_name"], "value").first()
    vals = df.select(outcomes.standardize_apply(F.col("value"), F.lit(s["mean"]), F.lit(s["sd"])).alias("z")).collect()
    assert [r["z"] for r in vals] == pytest.approx([-1.0, 0.0, 1.0])


def test_cross_validation_holdout_rows_never_train_their_fold(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        x = rnd.gauss(0, 1)
        label = 1.0 if rnd.random() < 1 / (1 + 2.718 ** -x) else 0.0
        split = "test" if i % 5 == 0 else "train"
        rows.append(("201540", i, "S" if label else "L", label, split, x))
    frame = spark.createDataFrame(rows, "term string, student_id bigint, outcome string, label double, split string, x double")
    train = outcomes.with_folds(frame.filter("split = 'train'"))
    frame = train.unionByName(frame.filter("split = 'test'").withColumn("fold", F.lit(None).cast("int")))
    run = evaluate_models(frame, [ModelSpec("m", ("x",))])
    fold3 = fit_logistic(
        train.filter("fold <> 3").withColumn("fit", F.lit("m/cv03")), "fit", ["m/cv03"], ["x"]
    )["m/cv03"]
    assert run.fits["m/cv03"].estimate == pytest.approx(fold3.estimate, abs=1e-9)
    assert run.fold_metrics.count() == 10


def test_outcome_label_treats_missing_status_as_l(spark):
    df = spark.createDataFrame([("Retained",), ("Graduated",), ("Did not retain",), (None,)], "s string")
    outcome, label = outcomes.outcome_label(F.col("s"))
    got = [tuple(r) for r in df.select(outcome, label).collect()]
    assert got == [("S", 1.0), ("S", 1.0), ("L", 0.0), ("L", 0.0)]


def test_parameter_table_has_one_row_per_fit_and_nulls_where_absent(spark):
    from cohortkit.plans.models import apply_preprocessing, parameter_table

    cols = ["x1", "x2"]
    empty = {"tenths": {c: {} for c in cols}, "mean": {c: {} for c in cols}, "sd": {c: {} for c in cols}}
    assert parameter_table(spark, empty, cols) is None
    params = {
        "tenths": {"x1": {"a/cv01": 0, "a/final": 5}, "x2": {}},
        "mean": {"x1": {"a/final": 1.0}, "x2": {}},
        "sd": {"x1": {"a/final": 2.0}, "x2": {}},
    }
    table = {r["_pfit"]: r for r in parameter_table(spark, params, cols).collect()}
    assert set(table) == {"a/cv01", "a/final"}
    assert table["a/cv01"]["_t_x1"] == 0 and table["a/cv01"]["_m_x1"] is None
    rows = spark.createDataFrame(
        [("a/cv01", 4.0, 1.0), ("a/final", 4.0, 1.0), ("b/final", 4.0, 1.0)], "fit string, x1 double, x2 double"
    )
    out = {r["fit"]: r for r in apply_preprocessing(rows, params, cols).collect()}
    assert out["a/cv01"]["x1"] == pytest.approx(math.log(4.0))
    assert out["a/final"]["x1"] == pytest.approx(((4.0 ** 0.5 - 1) / 0.5 - 1.0) / 2.0)
    assert out["b/final"]["x1"] == 4.0
    assert all(r["x2"] == 1.0 for r in out.values())
