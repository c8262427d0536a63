"""Persistence models: k-fold cross-validation on training cohorts, a final
refit on all training rows, and scoring of the holdout cohort.

Student rows are read once, however many models and folds there are: rows of
one class that agree in a model's predictors are counted by fold, and all that
follows reads these counts.  Every (model, fit) pair gets an id such as
``model_act/cv03`` or ``model_act/final``.  What ``cv03`` trains on is the total
less the rows of fold 3; the same counts tell which rows it is tested on.
Preprocessing parameters (Box-Cox exponents, means and deviations) are learned
per fit, so each fold learns them from its own training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_CONFIG, CohortConfig
from cohortkit.plans import evaluation, outcomes
from cohortkit.plans.logistic import (
    LogisticFit,
    fit_logistic,
    linear_predictor,
    padded,
    probability,
    with_coefficients,
)


@dataclass(frozen=True)
class ModelSpec:
    name: str
    features: tuple[str, ...]
    boxcox: bool = False
    standardize: bool = False

    @property
    def preprocessing(self) -> str:
        steps = [s for s, on in (("boxcox", self.boxcox), ("center_scale", self.standardize)) if on]
        return "+".join(steps) or "none"


# The six persistence models of the study, by predictor.
PERSISTENCE_MODELS: tuple[ModelSpec, ...] = (
    ModelSpec("model_act", ("act_score",)),
    ModelSpec("model_index", ("index_score",)),
    ModelSpec("model_act_math", ("act_math",)),
    ModelSpec("model_rank", ("hs_percentile",)),
    ModelSpec("model_rank_gpa", ("hs_percentile", "hs_gpa"), boxcox=True, standardize=True),
    ModelSpec("model_gpa", ("hs_gpa",), boxcox=True),
)


@dataclass
class ModelRun:
    specs: list[ModelSpec]
    fits: dict[str, LogisticFit]
    params: dict
    sizes: DataFrame  # model, fold, rows, with the test split as fold 0
    fold_metrics: DataFrame  # model, fold, rows, auc, sensitivity, specificity
    holdout: DataFrame  # model, label, p_s and the number of test rows that share them


def fold_ids(cfg: CohortConfig) -> list[str]:
    return [f"cv{k:02d}" for k in range(1, cfg.folds + 1)]


def _generic(spec: ModelSpec, k: int) -> list[Column]:
    """The spec's predictors as x1..xk; a model with fewer predictors is padded
    with zeros, which its fits ignore."""
    return [
        (F.col(spec.features[j]).cast("double") if j < len(spec.features) else F.lit(0.0)).alias(f"x{j + 1}")
        for j in range(k)
    ]


def width(specs: list[ModelSpec]) -> int:
    return max(len(s.features) for s in specs)


def _complete(spec: ModelSpec) -> Column:
    cond = F.lit(True)
    for c in spec.features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def shared_counts(frame: DataFrame, specs: list[ModelSpec]) -> DataFrame:
    """One row per model, label and predictor values x1..xk, with ``held``: how
    many training rows each fold 1, 2, ... has, after the number of test rows.
    Training rows without a fold count for the first."""
    k = width(specs)
    cols = [f"x{j + 1}" for j in range(k)]
    entries = [F.struct(F.lit(s.name).alias("model"), _complete(s).alias("ok"), *_generic(s, k)) for s in specs]
    fold = F.when(F.col("split") == "test", F.lit(0)).when(F.col("split") == "train", F.coalesce("fold", F.lit(1)))
    rows = frame.select("label", fold.alias("fold"), F.explode(F.array(*entries)).alias("_e"))
    rows = rows.filter("_e.ok AND fold IS NOT NULL").select("label", "fold", "_e.*")
    by_fold = rows.groupBy("model", "label", *cols, "fold").agg(F.count(F.lit(1)).alias("rows"))
    counted = F.map_from_entries(F.collect_list(F.struct("fold", "rows"))).alias("held")
    return by_fold.groupBy("model", "label", *cols).agg(counted).checkpoint()


def training_counts(counts: DataFrame, parts: list[str]) -> DataFrame:
    """(fit, model, label, x1..xk, rows): the counts each fit trains on, which
    are the total less the fit's own fold."""
    trained = F.aggregate(
        F.map_entries("held"), F.lit(0).cast("long"), lambda n, e: n + F.when(e["key"] > 0, e["value"]).otherwise(0)
    )
    own = {fid: int(fid[2:]) if fid.startswith("cv") else -1 for fid in parts}
    fits = F.array(*[F.struct(F.lit(fid).alias("part"), F.lit(k).alias("own")) for fid, k in own.items()])
    each = counts.withColumn("_trained", trained).withColumn("_fit", F.explode(fits))
    rows = F.col("_trained") - F.coalesce(F.try_element_at("held", F.col("_fit.own")), F.lit(0))
    return (
        each.withColumn("rows", rows)
        .withColumn("fit", F.concat_ws("/", "model", "_fit.part"))
        .filter("rows > 0")
        .drop("_fit", "_trained", "held")
    )


def scored_counts(counts: DataFrame, specs: list[ModelSpec], fits: dict[str, LogisticFit], params: dict) -> DataFrame:
    """(model, fold, label, rows, p_s): the counts of each fold by the fit that
    left it out, those of the test split (fold 0) by the final fit.  Fits
    without finite, unique estimates give no rows."""
    rows = counts.select("*", F.explode("held").alias("fold", "rows")).drop("held")
    own = F.when(F.col("fold") == 0, F.lit("final")).otherwise(
        F.concat(F.lit("cv"), F.lpad(F.col("fold").cast("string"), 2, "0"))
    )
    k = width(specs)
    cols = [f"x{j + 1}" for j in range(k)]
    coefs = {fid: padded(f, k + 1) for fid, f in fits.items() if f.sound}
    rows = rows.withColumn("fit", F.concat_ws("/", "model", own))
    scored = with_coefficients(apply_preprocessing(rows, params, cols), "fit", coefs)
    return scored.withColumn("p_s", probability(linear_predictor(F.col("_beta"), cols))).drop("_beta", "fit", *cols)


def fitted_probability(spec: ModelSpec, fits: dict[str, LogisticFit], params: dict) -> Column | None:
    """P(S) by the spec's final fit, from columns named as its predictors; NULL
    where one is missing or has no transformed value.  None for a fit without
    finite, unique estimates."""
    name = f"{spec.name}/final"
    if not fits[name].sound:
        return None
    learned = {kind: [params[kind][f"x{j + 1}"].get(name) for j in range(len(spec.features))] for kind in params}
    return model_probability(list(spec.features), fits[name].estimate, learned)


def model_probability(features: list[str], estimate: list[float], learned: dict[str, list]) -> Column:
    """P(S) from coefficients (intercept first) and each predictor's Box-Cox
    exponent, mean and deviation, None where it has none."""
    eta = F.lit(estimate[0])
    for feature, b, tenths, mean, sd in zip(features, estimate[1:], learned["tenths"], learned["mean"], learned["sd"]):
        x = F.when(~F.isnan(F.col(feature).cast("double")), F.col(feature).cast("double"))
        if tenths is not None:
            x = outcomes.boxcox_apply(x, F.lit(int(tenths)))
        if mean is not None:
            x = outcomes.standardize_apply(x, F.lit(mean), F.lit(sd))
        eta = eta + b * x
    return probability(eta)


def learn_preprocessing(training: DataFrame, specs: list[ModelSpec], n_fits: int) -> dict:
    """Per-fit Box-Cox exponents (integer tenths) and standardization moments,
    learned from the counted rows on each model's own predictors."""
    k = width(specs)
    cols = [f"x{j + 1}" for j in range(k)]
    own_columns = F.lit(False)
    for spec in specs:
        names = [f"x{j + 1}" for j in range(len(spec.features))]
        own_columns = own_columns | (F.col("model") == spec.name) & F.col("column_name").isin(names)
    params: dict = {"tenths": {c: {} for c in cols}, "mean": {c: {} for c in cols}, "sd": {c: {} for c in cols}}
    box = [s.name for s in specs if s.boxcox]
    std = [s.name for s in specs if s.standardize]
    keys = ["fit", "model", "rows"]
    if box:
        long = outcomes.to_long(training.filter(F.col("model").isin(box)), keys, cols).filter(own_columns)
        for r in outcomes.boxcox_lambdas(long, ["fit", "column_name"], "value", n_fits * k, "rows").collect():
            params["tenths"][r["column_name"]][r["fit"]] = r["tenths"]
    if std:
        staged = apply_boxcox(training.filter(F.col("model").isin(std)), params, cols)
        long = outcomes.to_long(staged, keys, cols).filter(own_columns)
        for r in outcomes.standard_stats(long, ["fit", "column_name"], "value", "rows").collect():
            params["mean"][r["column_name"]][r["fit"]] = r["mean"]
            params["sd"][r["column_name"]][r["fit"]] = r["sd"]
    return params


def parameter_table(spark, params: dict, cols: list[str], with_moments: bool = True) -> DataFrame | None:
    """Per-fit preprocessing parameters as a small table: ``_pfit`` and, per
    column, ``_t_<c>`` (Box-Cox tenths), ``_m_<c>`` and ``_s_<c>`` (mean and
    deviation), NULL where a fit has none.  Passing them as data keeps the
    generated code small and the same from one run to the next.  None when no
    fit has any parameter."""
    kinds = [("tenths", "_t", "int")] + ([("mean", "_m", "double"), ("sd", "_s", "double")] if with_moments else [])
    fields = [(kind, f"{prefix}_{c}", typ, c) for kind, prefix, typ in kinds for c in cols if params[kind][c]]
    if not fields:
        return None
    fits = sorted({fid for kind, _, _, c in fields for fid in params[kind][c]})

    def value(v, typ: str):
        return None if v is None else (int(v) if typ == "int" else float(v))

    rows = [(fid, *[value(params[kind][c].get(fid), typ) for kind, _, typ, c in fields]) for fid in fits]
    schema = ", ".join(["_pfit string"] + [f"{name} {typ}" for _, name, typ, _ in fields])
    return spark.createDataFrame(rows, schema)


def _apply(df: DataFrame, params: dict, cols: list[str], with_moments: bool) -> DataFrame:
    table = parameter_table(df.sparkSession, params, cols, with_moments)
    if table is None:
        return df
    # One row per fit (models x folds), a size fixed by the caller.
    staged = df.join(F.broadcast(table), df["fit"] == table["_pfit"], "left")
    for c in cols:
        if f"_t_{c}" in table.columns:
            t = F.col(f"_t_{c}")
            staged = staged.withColumn(c, F.when(t.isNotNull(), outcomes.boxcox_apply(F.col(c), t)).otherwise(F.col(c)))
        if f"_m_{c}" in table.columns:
            mean, sd = F.col(f"_m_{c}"), F.col(f"_s_{c}")
            staged = staged.withColumn(
                c, F.when(mean.isNotNull(), outcomes.standardize_apply(F.col(c), mean, sd)).otherwise(F.col(c))
            )
    return staged.drop(*table.columns)


def apply_boxcox(df: DataFrame, params: dict, cols: list[str]) -> DataFrame:
    """Each row's fit's Box-Cox exponents applied to ``cols``."""
    return _apply(df, params, cols, with_moments=False)


def apply_preprocessing(df: DataFrame, params: dict, cols: list[str]) -> DataFrame:
    """Each row's fit's Box-Cox exponents, then its centering and scaling."""
    return _apply(df, params, cols, with_moments=True)


def fit_models(
    counts: DataFrame, specs: list[ModelSpec], parts: list[str]
) -> tuple[dict[str, LogisticFit], dict]:
    """Fits of every model on the training rows of each part (a fold's
    complement, or all of them for ``final``), with their preprocessing, from
    the shared counts.  All advance together, one grouped aggregate per Newton
    step."""
    k = width(specs)
    cols = [f"x{j + 1}" for j in range(k)]
    dims = {f"{s.name}/{fid}": len(s.features) for s in specs for fid in parts}
    training = training_counts(counts, parts)
    params = learn_preprocessing(training, specs, len(dims))
    prepared = apply_preprocessing(training, params, cols).filter(
        F.expr(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols))
    )
    return fit_logistic(prepared.checkpoint(), "fit", list(dims), cols, dims=dims, weight="rows"), params


def evaluate_models(frame: DataFrame, specs: list[ModelSpec], cfg: CohortConfig = DEFAULT_CONFIG) -> ModelRun:
    """Cross-validate, refit and score ``specs`` on ``frame``, which has split,
    fold (training rows), label and the predictors and is read once."""
    counts = shared_counts(frame, specs)
    fits, params = fit_models(counts, specs, fold_ids(cfg) + ["final"])
    scored = scored_counts(counts, specs, fits, params).checkpoint()
    held = scored.filter("fold > 0")
    sizes = counts.select("model", F.explode("held").alias("fold", "rows")).groupBy("model", "fold").agg(
        F.sum("rows").alias("rows")
    )
    metrics = (
        sizes.filter("fold > 0")
        .join(evaluation.class_metrics(held, ["model", "fold"], "p_s", "label", weight="rows").drop("rows"), ["model", "fold"], "left")
        .join(
            evaluation.auc(held, ["model", "fold"], "p_s", "label", len(fits), "rows").select(
                "model", "fold", F.col("auc_directed").alias("auc")
            ),
            ["model", "fold"],
            "left",
        )
    )
    return ModelRun(list(specs), fits, params, sizes, metrics, scored.filter("fold = 0"))


def fold_summary(run: ModelRun) -> DataFrame:
    """Per-fold rows plus a fold-0 row of means (NULLs skipped) per model;
    the fold-0 row count is all training rows of the model."""
    means = run.fold_metrics.groupBy("model").agg(
        F.lit(0).alias("fold"), F.sum("rows").alias("rows"),
        *[F.avg(c).alias(c) for c in ("auc", "sensitivity", "specificity")],
    )
    cols = ["model", "fold", "rows", "auc", "sensitivity", "specificity"]
    return run.fold_metrics.select(*cols).unionByName(means.select(*cols)).withColumn("fold", F.col("fold").cast("int"))


# ---------------------------------------------------------------- reports

# Columns of the analysis table that must be present for a row to be modeled.
COMPLETE_CASE_COLUMNS = (
    "race_desc", "first_gen", "act_score", "act_math", "hs_gpa",
    "hs_class_rank", "hs_class_size", "hs_percentile",
)


def present_columns(base: DataFrame) -> dict[str, Column]:
    """For each column that the models require, whether a row has it."""
    types = dict(base.dtypes)
    return {
        c: F.col(c).isNotNull() & ~F.isnan(F.col(c)) if types[c] in ("double", "float") else F.col(c).isNotNull()
        for c in COMPLETE_CASE_COLUMNS
    }


def complete_case(base: DataFrame) -> Column:
    """Whether a base-dataset row has all columns that the models require."""
    return F.forall(F.array(*present_columns(base).values()), lambda there: there)


def model_frame(base: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG, also: tuple[str, ...] = ()) -> DataFrame:
    """Complete base-dataset rows of the model years with a persistence label,
    and the base columns named in ``also``.

    Completeness is tested on the demographic, score and school columns; the
    index score may still be missing, and models that use it skip such rows.
    """
    outcome, label = outcomes.outcome_label(F.col("status_year_two"))
    return (
        base.filter(complete_case(base) & outcomes.cohort_years("term_code", cfg))
        .select(
            F.col("term_code").alias("term"),
            "student_id",
            F.substring("term_code", 1, 4).alias("year"),
            "index_score", "act_score", "act_math", "hs_gpa", "hs_percentile", "hs_class_size",
            outcome.alias("outcome"),
            label.alias("label"),
            *also,
        )
    )


def holdout_summary(run: ModelRun) -> DataFrame:
    m = evaluation.class_metrics(run.holdout, ["model"], "p_s", "label", weight="rows").drop("rows")
    a = evaluation.auc(run.holdout, ["model"], "p_s", "label", len(run.specs), "rows")
    sizes = run.sizes.filter("fold = 0").select("model", F.col("rows").alias("test_rows"))
    return sizes.join(m, "model", "left").join(a, "model", "left").select(
        "model",
        "test_rows",
        F.col("auc_folded").alias("holdout_auc"),
        F.col("auc_directed").alias("holdout_auc_directed"),
        F.col("sensitivity").alias("holdout_sensitivity"),
        F.col("specificity").alias("holdout_specificity"),
    )


def term_names(fit: LogisticFit, spec: ModelSpec) -> list[str]:
    """The fit's terms under the model's predictor names; fits run on the
    shared design columns x1..xk, in the spec's predictor order."""
    generic = {f"x{j + 1}": name for j, name in enumerate(spec.features)}
    return [generic.get(t, t) for t in fit.terms]


def model_report(run: ModelRun) -> DataFrame:
    """One row per model: cross-validated means, holdout metrics and the
    final fit's coefficients."""
    spark = run.holdout.sparkSession
    folds = fold_summary(run).filter(F.col("fold") == 0).select(
        "model",
        F.col("rows").alias("train_rows"),
        F.col("auc").alias("cv_auc"),
        F.col("sensitivity").alias("cv_sensitivity"),
        F.col("specificity").alias("cv_specificity"),
    )
    info = spark.createDataFrame(
        [
            (
                s.name,
                list(s.features),
                s.preprocessing,
                term_names(run.fits[f"{s.name}/final"], s),
                run.fits[f"{s.name}/final"].estimate,
                run.fits[f"{s.name}/final"].std_error,
                run.fits[f"{s.name}/final"].converged,
            )
            for s in run.specs
        ],
        "model string, predictors array<string>, preprocessing string, terms array<string>, "
        "coefficients array<double>, std_errors array<double>, converged boolean",
    )
    return (
        info.join(folds, "model", "left")
        .join(holdout_summary(run), "model", "left")
        .select(
            "model", "predictors", "preprocessing", "train_rows", "test_rows",
            "cv_auc", "cv_sensitivity", "cv_specificity",
            "holdout_auc", "holdout_auc_directed", "holdout_sensitivity", "holdout_specificity",
            "terms", "coefficients", "std_errors", "converged",
        )
    )
