"""Feature jobs: scores, schools, demographics, admission location and GPAs,
and the two analysis datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.config import DEFAULT_CONFIG
from cohortkit.jobs.cohort import cohort_from, stored_cohort
from cohortkit.plans import cohort as cohort_plan
from cohortkit.plans import datasets
from cohortkit.plans import features as plan
from cohortkit.sources.parquet import Tables


def best_test_scores(spark: SparkSession, root: str) -> DataFrame:
    """Highest numeric ACT composite and math score per student."""
    return plan.best_test_scores(Tables(spark, root).test_scores, DEFAULT_CONFIG)


def latest_school(spark: SparkSession, root: str) -> DataFrame:
    """Each student's most recent high-school record (undated counts as most recent)."""
    return plan.latest_school(Tables(spark, root).school_records)


def school_profile(spark: SparkSession, root: str) -> DataFrame:
    """High-school records with the school's name and address decoded."""
    t = Tables(spark, root)
    return plan.school_profile(t.school_records, t.code_values)


def race_code_list(spark: SparkSession, root: str) -> DataFrame:
    """Each person's sorted, bar-separated race codes."""
    return plan.race_code_list(Tables(spark, root).persons)


def race_category(spark: SparkSession, root: str) -> DataFrame:
    """One reporting race category per person."""
    t = Tables(spark, root)
    return plan.race_category(t.persons, t.code_values)


def first_gen_flag(spark: SparkSession, root: str) -> DataFrame:
    """First-generation flag per student from the named-attribute table."""
    return plan.first_gen_flag(Tables(spark, root).student_attributes, DEFAULT_CONFIG)


def person_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Birth date text, gender, race category and first-generation flag per person."""
    t = Tables(spark, root)
    return plan.person_demographics(t.persons, t.code_values, t.student_attributes)


def latest_application(spark: SparkSession, root: str) -> DataFrame:
    """Latest application at or before each cohort entry, ties kept."""
    t = Tables(spark, root)
    _, cohort = cohort_from(t)
    return plan.latest_application(cohort, t.applications)


def home_location(spark: SparkSession, root: str) -> DataFrame:
    """Home county, state, country and ZIP at admission per cohort entry."""
    t = Tables(spark, root)
    _, cohort = cohort_from(t)
    apps = plan.latest_application(cohort, t.applications)
    return plan.home_location(apps, t.addresses, t.code_values, DEFAULT_CONFIG)


def cumulative_gpa(spark: SparkSession, root: str) -> DataFrame:
    """Institutional undergraduate GPA before one and two falls after entry."""
    t = Tables(spark, root)
    _, cohort = cohort_from(t)
    return plan.cohort_gpas(cohort, t.term_grades, DEFAULT_CONFIG).select(
        "term", "student_id", "year_one_gpa", "year_two_gpa"
    )


def lifetime_gpa(spark: SparkSession, root: str) -> DataFrame:
    """All-rows undergraduate GPA, present when a year-one row exists."""
    t = Tables(spark, root)
    _, cohort = cohort_from(t)
    gpas = plan.cohort_gpas(cohort, t.term_grades, DEFAULT_CONFIG)
    return gpas.select("term", "student_id", gpas["lifetime_gpa"].alias("year_two_gpa"))


def cohort_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows per entry term and how many feature joins would multiply."""
    t = Tables(spark, root)
    _, cohort = cohort_from(t)
    apps = plan.latest_application(cohort, t.applications)
    return plan.cohort_multiplicity(cohort, t.school_records, apps)


def score_gpa_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Freshman cohort with best ACT scores, latest high-school GPA and college GPAs."""
    t = Tables(spark, root)
    _, cohort = cohort_from(t)
    return datasets.score_gpa_dataset(
        cohort, t.test_scores, t.school_records, t.term_grades, DEFAULT_CONFIG
    )


def base_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The 25-column cohort table behind the persistence models."""
    t = Tables(spark, root)
    roster, cohort = stored_cohort(t)
    return datasets.base_dataset(
        roster,
        cohort,
        t.credentials,
        t.applications,
        t.term_grades,
        t.admission_index,
        t.persons,
        t.test_scores,
        t.school_records,
        t.addresses,
        t.student_attributes,
        t.code_values,
        DEFAULT_CONFIG,
    )


def retention_by_demographic(spark: SparkSession, root: str) -> DataFrame:
    """Persistence rates by entry fall, race category and first-generation flag."""
    t = Tables(spark, root)
    roster, cohort = stored_cohort(t)
    status = cohort_plan.retention_status(cohort_plan.horizon_facts(cohort, roster, t.credentials))
    people = datasets.cohort_demographics(cohort, t.persons, t.code_values, t.student_attributes)
    return datasets.retention_by_demographic(status, people)


def gpa_by_act_band(spark: SparkSession, root: str) -> DataFrame:
    """High-school and first-year college GPA by ACT composite band."""
    return datasets.gpa_by_act_band(score_gpa_dataset(spark, root))
