"""Outcome rows for persistence models and their preparation.

Rows are labeled S (retained or graduated two falls after entry) or L, split
by cohort year into training and holdout, assigned to class-balanced folds,
and optionally Box-Cox transformed and standardized with parameters learned
on training rows only.  Parameters are computed by grouped aggregates, so one
pass serves every group (a column, a fold, a model) at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_CONFIG, CohortConfig
from cohortkit.functions.periods import term_year
from cohortkit.operators.running import hashed_rank

MEASURES = ["index_score", "act_score", "hs_gpa"]
PERSISTED = ["Retained", "Graduated"]


def present(c: str) -> Column:
    """Neither NULL nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def outcome_label(status: Column) -> tuple[Column, Column]:
    """S when the status counts as persistence, else L (a missing status is L);
    the numeric label is 1.0 for S."""
    outcome = F.when(status.isin(PERSISTED), F.lit("S")).otherwise(F.lit("L"))
    label = F.when(outcome == "S", F.lit(1.0)).otherwise(F.lit(0.0))
    return outcome, label


def cohort_years(term: str, cfg: CohortConfig) -> Column:
    year = term_year(term)
    return (year >= F.lit(str(cfg.model_first_year))) & (year <= F.lit(str(cfg.model_last_year)))


def outcome_frame(
    status: DataFrame, admission_index: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cohort rows of the model years paired with each distinct admission-index
    row of the student, kept when all three measures are present."""
    outcome, label = outcome_label(F.col("status_year_two"))
    rows = status.filter(cohort_years("term", cfg)).join(admission_index.distinct(), "student_id")
    return rows.filter(present("index_score") & present("act_score") & present("hs_gpa")).select(
        "term",
        "student_id",
        term_year("term").alias("year"),
        *MEASURES,
        outcome.alias("outcome"),
        label.alias("label"),
    )


def split_column(year: str, cfg: CohortConfig = DEFAULT_CONFIG) -> Column:
    holdout = str(cfg.holdout_year)
    return (
        F.when(F.col(year) == holdout, F.lit("test"))
        .when((F.col(year) >= str(cfg.model_first_year)) & (F.col(year) < holdout), F.lit("train"))
    )


def with_split(frame: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    return frame.withColumn("split", split_column("year", cfg))


def with_folds(train: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``fold`` 1..k: within each outcome class the fold sizes differ by at
    most one.  Rows are dealt round-robin in a seeded hash order of their
    values, so the assignment does not depend on partitioning."""
    ranked = hashed_rank(train, ["outcome"], train.columns, cfg.fold_seed, max_groups=2)
    return ranked.withColumn("fold", (F.col("rank") % cfg.folds + 1).cast("int")).drop("rank")


# ---------------------------------------------------------------- Box-Cox

GRID_TENTHS = list(range(-20, 21))


def _boxcox_z(x: str, tenths: int) -> str:
    return f"ln({x})" if tenths == 0 else f"(pow({x}, {tenths / 10}D) - 1) / {tenths / 10}D"


def boxcox_lambdas(
    long: DataFrame, by: list[str], value: str, max_groups: int, weight: str | None = None
) -> DataFrame:
    """Box-Cox exponent per group by grid search over -2.0, -1.9, ..., 2.0.

    Maximizes ``-n/2 * ln(var_pop(z)) + (lambda - 1) * sum(ln x)``.  The
    exponent is NULL when a value is <= 0 or the group has fewer than three
    distinct values.  ``weight`` names a column that says how many rows each
    row stands for.  Returns ``by`` columns, ``tenths`` (int) and ``lambda``.
    """
    x, w = f"`{value}`", f"`{weight}`" if weight else "1"
    bounds = long.filter(f"{x} IS NOT NULL").groupBy(*by).agg(
        F.expr(f"sum({w})").alias("n"), F.min(value).alias("mn"), F.max(value).alias("mx"),
        F.expr(f"sum(if({x} > 0, {w} * {x}, NULL)) / sum(if({x} > 0, {w}, NULL))").alias("mid"),
    )
    bounds = F.broadcast(bounds) if max_groups <= 100_000 else bounds
    # Transformed values are taken less that of the mean, which keeps the sums of squares exact.
    # One SQL text for the whole grid: as single Columns it takes seconds to build.
    apart = [f"({_boxcox_z('_x', t)} - {_boxcox_z('mid', t)})" for t in GRID_TENTHS]
    moments = ", ".join(f"struct(sum(_w * {d}) AS s, sum(_w * {d} * {d}) AS q)" for d in apart)
    stats = long.join(bounds, by).selectExpr(
        *by, "n", "mn", "mx", "mid", f"{w} AS _w", f"if({x} > 0, {x}, NULL) AS _x", f"{x} > mn AND {x} < mx AS _inner"
    ).groupBy(*by, "n", "mn", "mx").agg(
        F.expr("count_if(_inner)").alias("inner"), F.expr("sum(_w * ln(_x))").alias("slog"), F.expr(f"array({moments})").alias("m")
    )
    likelihood = F.expr(
        "transform(m, (v, i) -> struct(-n / 2 * ln(v.q / n - v.s / n * (v.s / n)) "
        f"+ ((i + {GRID_TENTHS[0]}) / 10D - 1) * slog AS ll, -i AS i))"
    )
    best = F.lit(GRID_TENTHS[0]) - F.array_max(likelihood)["i"]
    tenths = F.when(F.expr("mn > 0 AND inner > 0"), best).cast("int")
    return stats.select(*by, tenths.alias("tenths")).withColumn("lambda", F.col("tenths") / 10.0)


def boxcox_apply(x: Column, tenths: Column) -> Column:
    """Apply an exponent held in integer tenths.  NULL exponent, or 0.8 to 1.1,
    leaves x unchanged; -0.2 to 0.1 gives ln x; otherwise (x^l - 1) / l.  A
    value <= 0 gives NULL unless x is left unchanged."""
    identity = tenths.isNull() | tenths.between(8, 11)
    lam = tenths / 10.0
    positive = F.when(x > 0, x)
    return (
        F.when(identity, x)
        .when(tenths.between(-2, 1), F.log(positive))
        .otherwise((F.pow(positive, lam) - 1) / lam)
    )


def to_long(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per (key..., column_name, value)."""
    return df.select(*keys, *columns).unpivot(keys, columns, "column_name", "value")


def standard_stats(long: DataFrame, by: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Mean and sample standard deviation per group.  ``weight`` names a column
    that says how many rows each row stands for; the groups must then be few."""
    if weight is None:
        return long.groupBy(*by).agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"))
    x, w = F.col(value), F.col(weight)
    known = long.filter(x.isNotNull())
    means = known.groupBy(*by).agg(F.sum(w).alias("_n"), (F.sum(w * x) / F.sum(w)).alias("mean"))
    apart = known.join(F.broadcast(means), by)
    squares = F.sum(w * (x - F.col("mean")) * (x - F.col("mean")))
    return apart.groupBy(*by, "_n", "mean").agg(squares.alias("_q")).select(
        *by, "mean", F.sqrt(F.col("_q") / F.nullif(F.col("_n") - 1, F.lit(0))).alias("sd")
    )


def standardize_apply(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd; a zero or undefined deviation gives NULL."""
    return (x - mean) / F.when(sd != 0, sd)
