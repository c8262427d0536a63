"""The six persistence models of the study, one job each, and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_CONFIG
from cohortkit.jobs.features import base_dataset
from cohortkit.plans import models as plan
from cohortkit.plans import evaluation, outcomes
from cohortkit.operators.running import running_totals
from cohortkit.session import run_dir

SPECS = {s.name: s for s in plan.PERSISTENCE_MODELS}


def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Complete 2012-2018 base-dataset rows with a two-year persistence label."""
    return plan.model_frame(base_dataset(spark, root), DEFAULT_CONFIG)


def prepared_model_frame(spark: SparkSession, root: str) -> DataFrame:
    return prepared(model_frame(spark, root))


def prepared(frame: DataFrame) -> DataFrame:
    """Model rows with split and folds.  The rows are checkpointed to the shared
    folder first, since dealing folds reads them more than once."""
    frame = outcomes.with_split(frame, DEFAULT_CONFIG).checkpoint()
    train = outcomes.with_folds(frame.filter(F.col("split") == "train"), DEFAULT_CONFIG)
    test = frame.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    return train.unionByName(test)


def final_fits(frame: DataFrame, specs: list[plan.ModelSpec]) -> tuple[dict, dict]:
    """The specs fitted on all training rows of a model frame, and their
    preprocessing."""
    counts = plan.shared_counts(outcomes.with_split(frame, DEFAULT_CONFIG).withColumn("fold", F.lit(1)), specs)
    return plan.fit_models(counts, specs, ["final"])


def run_models(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Evaluate the named models together in one batched fit."""
    specs = [SPECS[n] for n in names]
    return plan.model_report(plan.evaluate_models(prepared_model_frame(spark, root), specs, DEFAULT_CONFIG))


def model_act(spark: SparkSession, root: str) -> DataFrame:
    """Persistence on ACT composite; ten-fold CV, then the 2018 holdout."""
    return run_models(spark, root, ["model_act"])


def model_index(spark: SparkSession, root: str) -> DataFrame:
    """Persistence on the admission index score."""
    return run_models(spark, root, ["model_index"])


def model_act_math(spark: SparkSession, root: str) -> DataFrame:
    """Persistence on ACT math."""
    return run_models(spark, root, ["model_act_math"])


def model_rank(spark: SparkSession, root: str) -> DataFrame:
    """Persistence on high-school class percentile."""
    return run_models(spark, root, ["model_rank"])


def model_rank_gpa(spark: SparkSession, root: str) -> DataFrame:
    """Persistence on percentile and high-school GPA, Box-Cox, centered and scaled."""
    return run_models(spark, root, ["model_rank_gpa"])


def model_gpa(spark: SparkSession, root: str) -> DataFrame:
    """Persistence on high-school GPA, Box-Cox transformed."""
    return run_models(spark, root, ["model_gpa"])


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All six models ranked by cross-validated and holdout AUC.  The ranking
    window runs over six model rows, not over student rows."""
    report = run_models(spark, root, list(SPECS))
    by_cv = Window.orderBy(F.desc_nulls_last("cv_auc"))
    by_holdout = Window.orderBy(F.desc_nulls_last("holdout_auc"))
    return report.select(
        F.rank().over(by_cv).alias("cv_rank"),
        F.rank().over(by_holdout).alias("holdout_rank"),
        "model", "predictors", "preprocessing", "train_rows", "test_rows",
        "cv_auc", "holdout_auc", "holdout_auc_directed",
        "cv_sensitivity", "cv_specificity", "holdout_sensitivity", "holdout_specificity",
    )


def model_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients, standard errors, deviances and AIC of the six models; a
    model without finite, unique estimates has NULLs."""
    specs = list(SPECS.values())
    fits, _ = final_fits(model_frame(spark, root), specs)
    rows = []
    for spec in specs:
        fit = fits[f"{spec.name}/final"]
        terms, k = plan.term_names(fit, spec), len(spec.features) + 1
        if not fit.sound:
            rows += [(spec.name, term, *[None] * 9) for term in terms]
            continue
        whole = (fit.null_deviance, fit.deviance, fit.rows - 1, fit.rows - k, fit.deviance + 2 * k)
        each = zip(terms, fit.estimate, fit.std_error, fit.z_value, fit.p_value)
        rows += [(spec.name, *values, *whole) for values in each]
    return spark.createDataFrame(
        rows,
        "model string, term string, estimate double, std_error double, z_value double, p_value double, "
        "null_deviance double, deviance double, df_null bigint, df_residual bigint, aic double",
    )


def model_roc_curves(spark: SparkSession, root: str) -> DataFrame:
    """Holdout ROC curve of each of the six models, from the highest fitted
    probability down."""
    frame, specs = model_frame(spark, root), list(SPECS.values())
    counts = plan.shared_counts(outcomes.with_split(frame, DEFAULT_CONFIG).withColumn("fold", F.lit(1)), specs)
    scored = plan.scored_counts(counts, specs, *plan.fit_models(counts, specs, ["final"])).filter("fold = 0")
    curve = evaluation.roc_curve(scored, ["model"], "p_s", "label", len(specs), "rows")
    curve = curve.withColumn("_down", -F.col("threshold")).withColumn("_one", F.lit(1).cast("long")).checkpoint()
    numbered = running_totals(curve, ["model"], "_down", ["_one"], len(specs))
    return numbered.select("model", F.col("cum__one").alias("point"), "threshold", "tpr", "fpr")


RANK_GPA = SPECS["model_rank_gpa"]


def stored_rank_gpa(spark: SparkSession, frame: DataFrame) -> DataFrame | None:
    """The fitted rank-and-GPA model with its preprocessing, written to the
    shared folder and read back: one row per coefficient.  None when it has no
    finite, unique estimates."""
    fits, params = final_fits(frame, [RANK_GPA])
    name = f"{RANK_GPA.name}/final"
    if not fits[name].sound:
        return None
    rows = [("(Intercept)", fits[name].estimate[0], None, None, None)]
    for j, feature in enumerate(RANK_GPA.features):
        learned = [params[kind][f"x{j + 1}"].get(name) for kind in ("tenths", "mean", "sd")]
        rows.append((feature, fits[name].estimate[j + 1], *learned))
    path = f"{run_dir(spark, 'model_rank_gpa')}/model"
    schema = "term string, estimate double, tenths int, mean double, sd double"
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def rank_gpa_probability(model: DataFrame | None) -> F.Column:
    """P(S) of the stored model, from columns named as its predictors; NULL
    where one is missing or has no transformed value, or without a model."""
    if model is None:
        return F.lit(None).cast("double")
    terms = {r["term"]: r for r in model.collect()}
    features = list(RANK_GPA.features)
    estimate = [terms[t]["estimate"] for t in ("(Intercept)", *features)]
    learned = {kind: [terms[f][kind] for f in features] for kind in ("tenths", "mean", "sd")}
    return plan.model_probability(features, estimate, learned)


def incoming_class_scores(spark: SparkSession, root: str) -> DataFrame:
    """P(S) of the 2019 and 2020 freshmen under the stored rank-and-GPA model."""
    base = base_dataset(spark, root).checkpoint()
    model = stored_rank_gpa(spark, plan.model_frame(base, DEFAULT_CONFIG))
    rows = base.filter(F.col("term_code").isin("201940", "202040"))
    rows = rows.select("term_code", "student_id", "hs_percentile", "hs_gpa").distinct()
    return rows.withColumn("p_s", rank_gpa_probability(model)).withColumnRenamed("hs_percentile", "percentile")


def award_switch_impact(spark: SparkSession, root: str) -> DataFrame:
    """Awards of the 2018 class by index score and by the rank-and-GPA model,
    by race category and first-generation flag, for award shares of 10 to 90
    percent."""
    base = base_dataset(spark, root).checkpoint()
    frame = plan.model_frame(base, DEFAULT_CONFIG)
    model = stored_rank_gpa(spark, frame)
    students = (
        frame.filter(F.col("year") == str(DEFAULT_CONFIG.holdout_year))
        .withColumn("p_s", rank_gpa_probability(model))
        .filter(F.col("index_score").isNotNull() & ~F.isnan("index_score") & F.col("p_s").isNotNull())
        .groupBy("student_id")
        .agg(F.max("index_score").alias("index"), F.max("p_s").alias("model"), F.max("label").alias("label"))
        .checkpoint()
    )
    n = students.count()
    ranked = students
    for score in ("index", "model"):
        counts = students.groupBy(F.lit(0).alias("_g"), F.col(score)).agg(F.count(F.lit(1)).alias("_rows"))
        totals = running_totals(counts, ["_g"], score, ["_rows"], 1)
        ranked = ranked.join(totals.select(score, (n - F.col("cum__rows")).alias(f"_above_{score}")), score)
    groups = base.select("student_id", "race_desc", "first_gen").distinct()
    shares = F.explode(F.array(*[F.lit(p) for p in range(10, 100, 10)])).alias("award_pct")
    rows = ranked.join(groups, "student_id").select("*", shares)
    by_index = F.col("_above_index") * 100 < F.col("award_pct") * n
    by_model = F.col("_above_model") * 100 < F.col("award_pct") * n

    def counted(condition: F.Column, name: str) -> F.Column:
        return F.count(F.when(condition, F.lit(1))).alias(name)

    return rows.groupBy("award_pct", "race_desc", "first_gen").agg(
        F.count(F.lit(1)).alias("students"),
        counted(by_index, "awarded_index"),
        counted(by_model, "awarded_model"),
        counted(by_index & by_model, "awarded_both"),
        counted(by_index & (F.col("label") == 1), "persisted_index"),
        counted(by_model & (F.col("label") == 1), "persisted_model"),
    )
