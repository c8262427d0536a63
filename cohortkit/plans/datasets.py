"""The two analysis datasets built from the cohort and its features.

``base_dataset`` is the 25-column table behind the persistence models;
``score_gpa_dataset`` pairs best test scores with high-school and college
GPAs.  Both keep every row their left joins produce: a student with several
high schools or tied applications appears once per combination, as the
analysis expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_CONFIG, CohortConfig
from cohortkit.operators.skew import salted_left_join
from cohortkit.plans import cohort as cohort_plan
from cohortkit.plans import features


BASE_COLUMNS = [
    "term_code", "student_id", "birth_dt", "gender", "race_desc", "first_gen",
    "index_score", "act_score", "act_math", "hs_gpa",
    "hs_class_rank", "hs_class_size", "hs_percentile",
    "hs_name", "hs_city", "hs_state", "hs_zip",
    "home_county", "home_state", "home_country", "home_zip_code",
    "status_year_one", "status_year_two", "year_one_cum_gpa", "year_two_cum_gpa",
]


def cohort_demographics(
    cohort: DataFrame, persons: DataFrame, code_values: DataFrame, student_attributes: DataFrame
) -> DataFrame:
    """Demographics per cohort student.  Without a person row the race category
    is Unknown; the first-generation flag belongs to the student either way."""
    people = features.person_demographics(persons, code_values, student_attributes).drop("first_gen")
    people = people.withColumn("_person", F.lit(True))
    flags = features.first_gen_flag(student_attributes)
    rows = cohort.select("student_id").distinct().join(people, "student_id", "left").join(flags, "student_id", "left")
    race = F.when(F.col("_person").isNull(), F.lit("Unknown")).otherwise(F.col("race_desc"))
    return rows.withColumn("race_desc", race).drop("_person")


def score_gpa_dataset(
    cohort: DataFrame,
    test_scores: DataFrame,
    school_records: DataFrame,
    term_grades: DataFrame,
    cfg: CohortConfig = DEFAULT_CONFIG,
) -> DataFrame:
    scores = features.best_test_scores(test_scores, cfg)
    school = features.latest_school(school_records).select("student_id", F.col("gpa").alias("hs_gpa"))
    gpas = features.cohort_gpas(cohort, term_grades, cfg)
    return (
        cohort.join(scores, "student_id", "left")
        .join(school, "student_id", "left")
        .join(gpas, ["term", "student_id"], "left")
        .select(
            F.col("term").alias("first_term"),
            "student_id",
            F.col("act_composite").alias("act_score"),
            "act_math",
            "hs_gpa",
            F.col("year_one_gpa").alias("year_one_cum_gpa"),
            F.col(cfg.year_two_gpa).alias("year_two_cum_gpa"),
        )
    )


def base_dataset(
    roster: DataFrame,
    cohort: DataFrame,
    credentials: DataFrame,
    applications: DataFrame,
    term_grades: DataFrame,
    admission_index: DataFrame,
    persons: DataFrame,
    test_scores: DataFrame,
    school_records: DataFrame,
    addresses: DataFrame,
    student_attributes: DataFrame,
    code_values: DataFrame,
    cfg: CohortConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row per cohort entry and combination of admission-index row, high
    school, latest application and home address."""
    status = cohort_plan.retention_status(cohort_plan.horizon_facts(cohort, roster, credentials))
    gpas = features.cohort_gpas(cohort, term_grades, cfg)
    people = cohort_demographics(cohort, persons, code_values, student_attributes)
    index = admission_index.distinct()
    math = features.best_test_scores(test_scores, cfg).select("student_id", "act_math")
    schools = features.school_profile(school_records, code_values).select(
        "student_id",
        F.col("class_rank").alias("hs_class_rank"),
        F.col("class_size").alias("hs_class_size"),
        F.col("percentile").alias("hs_percentile"),
        "hs_name", "hs_city", "hs_state", "hs_zip",
    )
    apps = features.decode_home(features.latest_application(cohort, applications), code_values, cfg)
    apps = apps.select(
        "term",
        "student_id",
        "home_county",
        F.col("state").alias("home_state"),
        "home_country",
        F.lit(True).alias("_has_application"),
    )
    homes = features.home_addresses(addresses, cfg).withColumnRenamed("home_zip", "home_zip_code")

    # Tables with one row per student come first, while the cohort is narrow.
    rows = (
        cohort.join(status, ["term", "student_id"], "left")
        .join(gpas, ["term", "student_id"], "left")
        .join(people, "student_id", "left")
        .join(math, "student_id", "left")
        .join(index, "student_id", "left")
    )
    rows = salted_left_join(rows, schools, "student_id")
    rows = rows.join(apps, ["term", "student_id"], "left")
    rows = salted_left_join(rows, homes, "student_id")
    return rows.select(
        F.col("term").alias("term_code"),
        "student_id", "birth_dt", "gender", "race_desc", "first_gen",
        "index_score", "act_score", "act_math", "hs_gpa",
        "hs_class_rank", "hs_class_size", "hs_percentile",
        "hs_name", "hs_city", "hs_state", "hs_zip",
        F.when(F.col("_has_application").isNull(), F.lit("Unknown"))
        .otherwise(F.col("home_county"))
        .alias("home_county"),
        "home_state", "home_country", "home_zip_code",
        "status_year_one", "status_year_two",
        F.col("year_one_gpa").alias("year_one_cum_gpa"),
        F.col(cfg.year_two_gpa).alias("year_two_cum_gpa"),
    )


PERSISTED = ("Retained", "Graduated")


def retention_by_demographic(status: DataFrame, demographics: DataFrame) -> DataFrame:
    """Persistence one and two falls after entry, by entry fall, race category
    and first-generation flag (NULL groups kept)."""
    rows = status.join(demographics.select("student_id", "race_desc", "first_gen"), "student_id", "left")

    def persisted(col: str) -> F.Column:
        return F.count(F.when(F.col(col).isin(list(PERSISTED)), F.lit(1)))

    counts = rows.groupBy("term", "race_desc", "first_gen").agg(
        F.count(F.lit(1)).alias("students"),
        persisted("status_year_one").alias("persisted_year_one"),
        persisted("status_year_two").alias("persisted_year_two"),
    )
    return counts.select(
        "term", "race_desc", "first_gen", "students", "persisted_year_one", "persisted_year_two",
        (F.col("persisted_year_one") / F.col("students")).alias("rate_year_one"),
        (F.col("persisted_year_two") / F.col("students")).alias("rate_year_two"),
    )


# ACT composite bands: lower bound of each band and its label.
ACT_BANDS = [(1, "1-17"), (18, "18-20"), (21, "21-23"), (24, "24-26"), (27, "27-29"), (30, "30-36")]


def act_band(score: F.Column) -> F.Column:
    band = F.when(score.isNull(), F.lit("none"))
    for (low, label), (high, _) in zip(ACT_BANDS, ACT_BANDS[1:] + [(10**9, "")]):
        band = band.when((score >= low) & (score < high), F.lit(label))
    return band.otherwise(F.lit("out_of_range"))


def gpa_by_act_band(score_gpa: DataFrame) -> DataFrame:
    """High-school and first-year college GPA by ACT composite band."""
    return score_gpa.groupBy(act_band(F.col("act_score")).alias("act_band")).agg(
        F.count(F.lit(1)).alias("students"),
        F.count("hs_gpa").alias("with_hs_gpa"),
        F.avg("hs_gpa").alias("mean_hs_gpa"),
        F.count("year_one_cum_gpa").alias("with_college_gpa"),
        F.avg("year_one_cum_gpa").alias("mean_year_one_gpa"),
    )
