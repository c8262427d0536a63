"""Queries whose exact rows are open: checked against their stated properties."""

import math
import os

from pyspark.sql import functions as F

from cohortkit.jobs import modeling
from cohortkit.plans.logistic import deviance_residual, linear_predictor
from cohortkit.sources.parquet import Tables


def test_residual_quantiles_are_within_the_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    frame = modeling.prepared_frame(Tables(spark, root))
    fit = modeling._index_fit(frame)
    eta = linear_predictor(F.array(*[F.lit(b) for b in fit.estimate]), ["index_score"])
    res = sorted(
        r[0] for r in frame.filter("split = 'train'").select(deviance_residual(F.col("label"), eta)).collect()
    )
    summary = modeling.residual_summary(spark, root).first()
    n = len(res)
    assert math.isclose(summary["min_residual"], res[0], rel_tol=1e-6)
    assert math.isclose(summary["max_residual"], res[-1], rel_tol=1e-6)
    for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        ranks = [i for i, v in enumerate(res) if math.isclose(v, summary[name], rel_tol=1e-9, abs_tol=1e-12)]
        assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_stratified_folds_balance_each_class_on_real_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    folds = modeling.stratified_folds(spark, root)
    split = modeling.temporal_split(spark, root)
    assert folds.count() == split.filter("split = 'train'").count()
    counts = folds.groupBy("outcome", "fold").count().collect()
    for cls in ("S", "L"):
        sizes = [r["count"] for r in counts if r["outcome"] == cls]
        assert max(sizes) - min(sizes) <= 1
    assert {r["fold"] for r in counts} == set(range(1, 11))


def test_cross_validation_reports_ten_folds_and_their_mean(spark, data_dir):
    cv = {r["fold"]: r for r in modeling.cross_validate(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert set(cv) == set(range(0, 11))
    aucs = [cv[k]["auc"] for k in range(1, 11) if cv[k]["auc"] is not None]
    assert math.isclose(cv[0]["auc"], sum(aucs) / len(aucs), rel_tol=1e-12)
    assert cv[0]["rows"] == sum(cv[k]["rows"] for k in range(1, 11))
