"""Model reports against Spark ML fitted and scored on the same rows.

The report's final fit is refit with Spark's GLM on the model's training
rows, and its holdout AUC is recomputed with Spark's exact evaluator on the
GLM's holdout probabilities.  The ranking table is checked against its AUCs.
"""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from cohortkit.jobs import models


def spark_ml_reference(frame, predictor):
    """Coefficients (intercept first), holdout AUC and row counts from Spark ML."""
    rows = frame.filter(F.col(predictor).isNotNull() & ~F.isnan(predictor))
    assembler = VectorAssembler(inputCols=[predictor], outputCol="features")
    train = assembler.transform(rows.filter("split = 'train'"))
    test = assembler.transform(rows.filter("split = 'test'"))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, tol=1e-10, regParam=0.0)
    model = glm.fit(train)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    auc = evaluator.evaluate(model.transform(test))
    return [model.intercept] + list(model.coefficients), auc, train.count(), test.count()


@pytest.fixture(scope="module")
def frame_sf001(spark, data_dir):
    return models.prepared_model_frame(spark, os.path.join(data_dir, "sf0.01"))


@pytest.mark.parametrize("name, predictor", [("model_act", "act_score"), ("model_rank", "hs_percentile")])
def test_model_report_matches_spark_ml(spark, data_dir, frame_sf001, name, predictor):
    report = getattr(models, name)(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(report) == 1
    row = report[0]
    coefficients, auc, train_rows, test_rows = spark_ml_reference(frame_sf001, predictor)
    assert row["terms"] == ["(Intercept)", predictor]
    assert row["coefficients"] == pytest.approx(coefficients, rel=1e-5)
    assert row["holdout_auc_directed"] == pytest.approx(auc, abs=1e-9)
    assert row["holdout_auc"] == pytest.approx(max(auc, 1 - auc), abs=1e-9)
    assert (row["train_rows"], row["test_rows"]) == (train_rows, test_rows)
    assert row["converged"]


def test_model_comparison_ranks_follow_the_aucs(spark, data_dir, frame_sf001):
    table = models.model_comparison(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert sorted(r["model"] for r in table) == sorted(models.SPECS)
    for rank_col, auc_col in (("cv_rank", "cv_auc"), ("holdout_rank", "holdout_auc")):
        for r in table:
            better = sum(1 for o in table if o[auc_col] is not None and o[auc_col] > r[auc_col])
            assert r[rank_col] == better + 1
    by_model = {r["model"]: r for r in table}
    _, auc, _, test_rows = spark_ml_reference(frame_sf001, "index_score")
    assert by_model["model_index"]["holdout_auc_directed"] == pytest.approx(auc, abs=1e-9)
    assert by_model["model_index"]["test_rows"] == test_rows
