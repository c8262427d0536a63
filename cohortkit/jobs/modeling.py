"""Outcome-model jobs: labeled rows, split, folds, preprocessing, the
index-score logistic fit with its diagnostics, evaluation, and the six
persistence models compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_CONFIG
from cohortkit.jobs.cohort import facts_from
from cohortkit.plans import cohort as cohort_plan
from cohortkit.plans import evaluation, outcomes
from cohortkit.plans.logistic import LogisticFit, fit_logistic, linear_predictor, probability, deviance_residual
from cohortkit.plans.models import ModelSpec, evaluate_models, fold_summary
from cohortkit.session import run_dir
from cohortkit.sources.parquet import Tables

INDEX_MODEL = ModelSpec("index_score", ("index_score",))


def outcome_rows(t: Tables) -> DataFrame:
    _, facts = facts_from(t)
    return outcomes.outcome_frame(cohort_plan.retention_status(facts), t.admission_index, DEFAULT_CONFIG)


def prepared_frame(t: Tables, folds: bool = False) -> DataFrame:
    """Outcome rows with split and, if asked for, training folds, checkpointed to the shared
    folder so repeated passes read it instead of recomputing the cohort."""
    frame = outcomes.with_split(outcome_rows(t), DEFAULT_CONFIG)
    if folds:
        train = outcomes.with_folds(frame.filter(F.col("split") == "train"), DEFAULT_CONFIG)
        frame = train.unionByName(frame.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int")))
    return frame.repartition("student_id").checkpoint()


def outcome_frame(spark: SparkSession, root: str) -> DataFrame:
    """Labeled 2012-2018 freshman rows with the three admission measures."""
    return outcome_rows(Tables(spark, root))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Earlier cohorts for training, the holdout cohort for testing."""
    frame = outcomes.with_split(outcome_rows(Tables(spark, root)), DEFAULT_CONFIG)
    return frame.select("term", "student_id", "outcome", "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Training rows dealt to ten folds balanced within each outcome class."""
    frame = outcomes.with_split(outcome_rows(Tables(spark, root)), DEFAULT_CONFIG)
    train = frame.filter(F.col("split") == "train")
    return outcomes.with_folds(train, DEFAULT_CONFIG).select("term", "student_id", "outcome", "fold")


def _train_lambdas(frame: DataFrame) -> DataFrame:
    train = frame.filter(F.col("split") == "train")
    long = outcomes.to_long(train, [], outcomes.MEASURES)
    return outcomes.boxcox_lambdas(long, ["column_name"], "value", max_groups=len(outcomes.MEASURES))


def boxcox_lambda(spark: SparkSession, root: str) -> DataFrame:
    """Box-Cox exponent of each admission measure, from training rows."""
    frame = outcomes.with_split(outcome_rows(Tables(spark, root)), DEFAULT_CONFIG)
    names = spark.createDataFrame([(c,) for c in outcomes.MEASURES], "column_name string")
    return names.join(_train_lambdas(frame), "column_name", "left").select("column_name", "lambda")


def boxcox_transform(spark: SparkSession, root: str) -> DataFrame:
    """Every outcome row with the training exponents applied."""
    frame = outcomes.with_split(outcome_rows(Tables(spark, root)), DEFAULT_CONFIG).checkpoint()
    tenths = {r["column_name"]: r["tenths"] for r in _train_lambdas(frame).collect()}
    return frame.select(
        "term",
        "student_id",
        "split",
        *[
            outcomes.boxcox_apply(F.col(c), F.lit(tenths.get(c)).cast("int")).alias(c)
            for c in outcomes.MEASURES
        ],
    )


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Every outcome row centered and scaled by training moments."""
    frame = outcomes.with_split(outcome_rows(Tables(spark, root)), DEFAULT_CONFIG).checkpoint()
    long = outcomes.to_long(frame.filter(F.col("split") == "train"), [], outcomes.MEASURES)
    stats = {r["column_name"]: (r["mean"], r["sd"]) for r in outcomes.standard_stats(long, ["column_name"], "value").collect()}
    return frame.select(
        "term",
        "student_id",
        "split",
        *[
            outcomes.standardize_apply(F.col(c), *[F.lit(m).cast("double") for m in stats.get(c, (None, None))]).alias(c)
            for c in outcomes.MEASURES
        ],
    )


# ---------------------------------------------------------------- index-score fit


class FitError(RuntimeError):
    pass


def _index_fit(frame: DataFrame) -> LogisticFit:
    train = frame.filter(F.col("split") == "train").withColumn("fit", F.lit("index"))
    fit = fit_logistic(train, "fit", ["index"], ["index_score"])["index"]
    if fit.rows and not fit.sound:
        raise FitError("persistence on the index score has no finite, unique estimates")
    return fit


def _coefficients(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    rows = list(zip(fit.terms, fit.estimate, fit.std_error, fit.z_value, fit.p_value))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, p_value double"
    )


def index_logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of persistence on the index score over training cohorts."""
    frame = prepared_frame(Tables(spark, root))
    return _coefficients(spark, _index_fit(frame))


def fit_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Null and residual deviance, degrees of freedom and AIC of the index fit."""
    fit = _index_fit(prepared_frame(Tables(spark, root)))
    return spark.createDataFrame(
        [(fit.null_deviance, fit.deviance, fit.rows - 1, fit.rows - 2, fit.aic)],
        "null_deviance double, deviance double, df_null bigint, df_residual bigint, aic double",
    )


def _beta(fit: LogisticFit):
    return F.array(*[F.lit(float(b)) for b in fit.estimate])


def residual_summary(spark: SparkSession, root: str) -> DataFrame:
    """Five-number summary of the index fit's deviance residuals."""
    frame = prepared_frame(Tables(spark, root))
    fit = _index_fit(frame)
    eta = linear_predictor(_beta(fit), ["index_score"])
    res = frame.filter(F.col("split") == "train").select(deviance_residual(F.col("label"), eta).alias("r"))
    q = F.percentile_approx("r", [0.25, 0.5, 0.75], 100000)
    return res.agg(F.min("r").alias("min_residual"), q.alias("_q"), F.max("r").alias("max_residual")).select(
        "min_residual",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max_residual",
    )


def _predictions(frame: DataFrame, fit: LogisticFit) -> DataFrame:
    p = probability(linear_predictor(_beta(fit), ["index_score"]))
    return frame.filter(F.col("split") == "test").select(
        "term",
        "student_id",
        "outcome",
        "label",
        (F.lit(1.0) - p).alias("p_l"),
        p.alias("p_s"),
        F.when(p >= 0.5, F.lit("S")).otherwise(F.lit("L")).alias("predicted"),
    )


def predict_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Holdout rows scored by the index fit: both class probabilities and the call."""
    frame = prepared_frame(Tables(spark, root))
    return _predictions(frame, _index_fit(frame)).drop("label")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """True and false positive rates of the raw index score on the holdout."""
    frame = outcomes.with_split(outcome_rows(Tables(spark, root)), DEFAULT_CONFIG)
    test = frame.filter(F.col("split") == "test").withColumn("_g", F.lit(0))
    return evaluation.roc_curve(test, ["_g"], "index_score", "label", max_groups=1).drop("_g")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Directed and folded holdout AUC of each raw admission measure."""
    frame = outcomes.with_split(outcome_rows(Tables(spark, root)), DEFAULT_CONFIG)
    test = frame.filter(F.col("split") == "test")
    long = outcomes.to_long(test, ["label"], outcomes.MEASURES)
    names = test.sparkSession.createDataFrame([(c,) for c in outcomes.MEASURES], "column_name string")
    areas = evaluation.auc(long, ["column_name"], "value", "label", max_groups=len(outcomes.MEASURES))
    return names.join(areas, "column_name", "left").select("column_name", "auc_directed", "auc_folded")


def _holdout_metrics(pred: DataFrame, weight: str | None = None) -> DataFrame:
    g = pred.withColumn("_g", F.lit(0))
    m = evaluation.class_metrics(g, ["_g"], "p_s", "label", weight=weight)
    a = evaluation.auc(g, ["_g"], "p_s", "label", 1, weight)
    one = g.sparkSession.createDataFrame([(0,)], "_g int")
    return one.join(m, "_g", "left").join(a, "_g", "left").drop("_g")


def class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout sensitivity (recall of L), specificity (recall of S) and AUC of the index fit."""
    frame = prepared_frame(Tables(spark, root))
    m = _holdout_metrics(_predictions(frame, _index_fit(frame)))
    return m.select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "sensitivity", "specificity",
                    F.col("auc_directed").alias("auc"))


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold cross-validation of the index fit: per-fold metrics and fold-0 means."""
    frame = prepared_frame(Tables(spark, root), folds=True)
    summary = fold_summary(evaluate_models(frame, [INDEX_MODEL], DEFAULT_CONFIG))
    folds = spark.range(DEFAULT_CONFIG.folds + 1).select(F.col("id").cast("int").alias("fold"))
    rows = F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    return folds.join(summary, "fold", "left").select("fold", rows, "auc", "sensitivity", "specificity")


def index_model_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The index model end to end in one row; writes the fitted coefficients
    and the per-fold metrics under the shared folder."""
    frame = prepared_frame(Tables(spark, root), folds=True)
    run = evaluate_models(frame, [INDEX_MODEL], DEFAULT_CONFIG)
    out = run_dir(spark, "index_model_holdout")
    final = run.fits[f"{INDEX_MODEL.name}/final"]
    _coefficients(spark, final).write.mode("error").parquet(f"{out}/model")
    fold_summary(run).write.mode("error").parquet(f"{out}/fold_metrics")
    cv = spark.read.parquet(f"{out}/fold_metrics").filter(F.col("fold") == 0).first()
    hold = _holdout_metrics(run.holdout, "rows").first()
    test = run.sizes.filter("fold = 0").first()
    row = (
        cv["rows"] if cv else 0,
        test["rows"] if test else 0,
        cv["auc"] if cv else None,
        cv["sensitivity"] if cv else None,
        cv["specificity"] if cv else None,
        hold["auc_folded"],
        hold["sensitivity"],
        hold["specificity"],
    )
    return spark.createDataFrame(
        [row],
        "train_rows bigint, test_rows bigint, cv_auc double, cv_sensitivity double, "
        "cv_specificity double, holdout_auc double, holdout_sensitivity double, "
        "holdout_specificity double",
    )
