"""How far the persistence models can be trusted, whom they leave out, and what
award rules built on them would give."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_CONFIG
from cohortkit.jobs.features import base_dataset
from cohortkit.jobs.models import SPECS, final_fits, rank_gpa_probability, stored_rank_gpa
from cohortkit.operators.running import running_totals
from cohortkit.plans import models as plan
from cohortkit.plans import outcomes

AWARD_SHARES = list(range(10, 100, 10))
LATER_FALLS = ("201840", "201940", "202040")


def _holdout_scores(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """The holdout rows with P(S) of each model that has estimates, in a column
    named after it; and these names."""
    frame = plan.model_frame(base_dataset(spark, root), DEFAULT_CONFIG, also=("race_desc", "first_gen")).checkpoint()
    fits, params = final_fits(frame, list(SPECS.values()))
    p_s = {name: plan.fitted_probability(spec, fits, params) for name, spec in SPECS.items()}
    p_s = {name: p for name, p in p_s.items() if p is not None}
    held = frame.filter(outcomes.split_column("year") == "test")
    return held.select("label", "race_desc", "first_gen", *[p.alias(name) for name, p in p_s.items()]), sorted(p_s)


def _models_by_row(names: list[str]) -> Column:
    kind = "array<struct<model:string,p_s:double>>"
    return F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("p_s")) for n in names]).cast(kind)


def model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and actual persistence of the holdout class by score tenth,
    race category and first-generation flag.  Rows alike in all that counts are
    counted first; tenths come from running totals over distinct scores."""
    rows, names = _holdout_scores(spark, root)
    scored = rows.select("label", "race_desc", "first_gen", F.inline(_models_by_row(names))).filter("p_s IS NOT NULL")
    alike = scored.groupBy("model", "p_s", "label", "race_desc", "first_gen").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = running_totals(
        alike.groupBy("model", "p_s").agg(F.sum("n").alias("n")), ["model"], "p_s", ["n"], len(SPECS)
    )
    sizes = alike.groupBy("model").agg(F.sum("n").alias("_all"))
    tenth = F.expr("1 + (10 * (cum_n - n)) div _all").cast("string")
    tenths = totals.join(F.broadcast(sizes), "model").select("model", "p_s", tenth.alias("tenth"))
    groups = "stack(3, 'tenth', tenth, 'race_desc', race_desc, 'first_gen', first_gen) AS (group_by, group_value)"
    each = alike.join(tenths, ["model", "p_s"]).selectExpr("model", "p_s", "label", "n", groups)
    out = each.groupBy("model", "group_by", "group_value").agg(
        F.sum("n").alias("n_rows"),
        (F.sum(F.col("n") * F.col("p_s")) / F.sum("n")).alias("predicted"),
        (F.sum(F.col("n") * F.col("label")) / F.sum("n")).alias("actual"),
    )
    return out.withColumn("gap", F.col("predicted") - F.col("actual"))


def _places(pairs: DataFrame, score: str, n_pairs: int) -> DataFrame:
    """For each pair of models and distinct score: the share of L rows below it,
    and the share of S rows above it, ties one half."""
    by_score = pairs.groupBy("pair", score).agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("s"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("l"),
    )
    totals = running_totals(by_score, ["pair"], score, ["s", "l"], n_pairs)
    sizes = pairs.groupBy("pair").agg(
        F.sum(F.expr("if(label = 1, n, 0)")).alias("_s"), F.sum(F.expr("if(label = 0, n, 0)")).alias("_l")
    )
    return totals.join(F.broadcast(sizes), "pair").selectExpr(
        "pair", score, f"(cum_l - l / 2) / nullif(_l, 0) AS s_{score}", f"(_s - cum_s + s / 2) / nullif(_s, 0) AS l_{score}"
    )


def model_auc_differences(spark: SparkSession, root: str) -> DataFrame:
    """For every two models, the difference of their holdout AUCs and whether it
    may be chance: each row's place among the other class under both models
    gives the variance of the difference (DeLong's test)."""
    rows, names = _holdout_scores(spark, root)
    couples = list(combinations(names, 2))
    kind = "array<struct<pair:int,a:double,b:double>>"
    both = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for i, (a, b) in enumerate(couples)]).cast(kind)
    pairs = rows.select("label", F.inline(both)).filter("a IS NOT NULL AND b IS NOT NULL")
    pairs = pairs.groupBy("pair", "label", "a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    placed = pairs.join(_places(pairs, "a", len(couples)), ["pair", "a"]).join(_places(pairs, "b", len(couples)), ["pair", "b"])
    placed = placed.selectExpr("pair", "label", "n", "if(label = 1, s_a, l_a) AS a", "if(label = 1, s_b, l_b) AS b")
    means = placed.groupBy("pair", "label").agg(
        F.sum("n").alias("_n"), *[(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(f"_{c}") for c in ("a", "b")]
    )
    apart = placed.join(F.broadcast(means), ["pair", "label"]).withColumn("_d", F.expr("(a - b) - (_a - _b)"))
    classes = apart.groupBy("pair", "label", "_n", "_a", "_b").agg(
        (F.sum(F.expr("n * _d * _d")) / F.expr("nullif(_n - 1, 0)") / F.col("_n")).alias("_v")
    )
    found = classes.groupBy("pair").agg(
        F.max(F.expr("if(label = 1, _a, NULL)")).alias("auc_a"), F.max(F.expr("if(label = 1, _b, NULL)")).alias("auc_b"),
        F.when(F.count("_v") == 2, F.sqrt(F.sum("_v"))).alias("std_error"),
    )
    by_pair = {r["pair"]: r for r in found.collect()}  # one row for each two models
    out = []
    for i, couple in enumerate(couples):
        a, b, error = (by_pair[i][c] if i in by_pair else None for c in ("auc_a", "auc_b", "std_error"))
        apart = None if a is None or b is None else a - b
        chance = math.erfc(abs(apart) / error / math.sqrt(2)) if apart is not None and error else None
        out.append((*couple, a, b, apart, None if apart is None else error, chance))
    return spark.createDataFrame(
        out,
        "model_a string, model_b string, auc_a double, auc_b double, difference double, std_error double, p_value double",
    )


def excluded_freshmen(spark: SparkSession, root: str) -> DataFrame:
    """Entrants that the models use or leave out, by what they lack on every
    row, and how many of each kind persist."""
    base = base_dataset(spark, root).filter(outcomes.cohort_years("term_code", DEFAULT_CONFIG))
    _, label = outcomes.outcome_label(F.col("status_year_two"))
    has = plan.present_columns(base)
    entrants = base.groupBy("term_code", "student_id").agg(
        F.max(plan.complete_case(base)).alias("modeled"), F.max(label).alias("persisted"),
        *[F.max(there).alias(f"has_{c}") for c, there in has.items()],
    )
    # Percentile, rank and size carry the prefix of high-school columns only in the table.
    names = {c: c if c == "hs_gpa" else c.removeprefix("hs_") for c in has}
    lacking = F.concat_ws(",", *[F.when(~F.col(f"has_{c}"), F.lit(name)) for c, name in names.items()])
    return (
        entrants.groupBy(F.substring("term_code", 1, 4).alias("year"), "modeled", lacking.alias("lacking"))
        .agg(F.count(F.lit(1)).alias("entrants"), F.sum("persisted").cast("long").alias("persisted"))
        .withColumn("persisted_share", F.col("persisted") / F.col("entrants"))
    )


def _best_scores(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each student's highest index score and P(S); NULL where there is none."""
    scores = "stack(2, 'index_score', nanvl(index_score, NULL), 'p_s', nanvl(p_s, NULL)) AS (score_name, score)"
    return rows.selectExpr(*keys, "student_id", scores).groupBy("score_name", *keys, "student_id").agg(
        F.max("score").alias("score")
    )


def award_cut_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cut scores that would have given past classes awards for 10 to 90 percent
    of their students, and the awards they give in later classes."""
    base = base_dataset(spark, root).checkpoint()
    frame = plan.model_frame(base, DEFAULT_CONFIG)
    p_s = rank_gpa_probability(stored_rank_gpa(spark, frame))
    past = _best_scores(frame.filter(outcomes.split_column("year") == "train").withColumn("p_s", p_s), [])
    counts = past.filter("score IS NOT NULL").groupBy("score_name", "score").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = running_totals(counts, ["score_name"], "score", ["n"], 2)
    sizes = counts.groupBy("score_name").agg(F.sum("n").alias("_all"))
    shares = F.explode(F.array(*[F.lit(p) for p in AWARD_SHARES])).alias("award_pct")
    cuts = (
        totals.join(F.broadcast(sizes), "score_name")
        .select("*", shares)
        .filter("100 * (_all - cum_n) < award_pct * _all")
        .groupBy("score_name", "award_pct")
        .agg(F.min("score").alias("cut_score"))
    )
    later = _best_scores(base.filter(F.col("term_code").isin(*LATER_FALLS)).withColumn("p_s", p_s), ["term_code"])
    # Two scores times nine shares.
    judged = later.select("*", shares).join(F.broadcast(cuts), ["score_name", "award_pct"], "left")
    return judged.groupBy("score_name", "award_pct", "term_code", "cut_score").agg(
        F.count(F.lit(1)).alias("students"), F.count("score").alias("scored"),
        F.count_if(F.col("score") >= F.col("cut_score")).alias("awarded"),
    ).select("score_name", "award_pct", "term_code", "cut_score", "students", "scored", "awarded")
