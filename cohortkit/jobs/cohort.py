"""Cohort jobs: enrollment, roster, entry cohorts and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.config import DEFAULT_CONFIG
from cohortkit.plans import cohort as plan
from cohortkit.session import reuse_point, run_dir
from cohortkit.sources.parquet import Tables


def roster_from(t: Tables) -> DataFrame:
    return plan.build_roster(t.registrations, t.code_values, t.student_records, DEFAULT_CONFIG)


def cohort_from(t: Tables) -> tuple[DataFrame, DataFrame]:
    roster = roster_from(t)
    return roster, plan.entry_cohort(roster, DEFAULT_CONFIG)


def stored_cohort(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Roster and entry cohort, each computed once and checkpointed.

    For jobs where the roster or the cohort feeds many branches (horizon
    facts, GPA horizons, every feature join of the cohort table, the model
    frames): the long lineage from registrations is cut, so a lost executor
    recomputes from the checkpoint, and no branch depends on exchange reuse
    to avoid a second scan of registrations.
    """
    roster = reuse_point(roster_from(t))
    return roster, reuse_point(plan.entry_cohort(roster, DEFAULT_CONFIG))


def facts_from(t: Tables) -> tuple[DataFrame, DataFrame]:
    roster, cohort = stored_cohort(t)
    return cohort, plan.horizon_facts(cohort, roster, t.credentials)


def enrolled_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms in which each student held a qualifying undergraduate registration,
    read with the declared schema and written as a table under the shared
    folder; returns the written table."""
    t = Tables(spark, root)
    out = f"{run_dir(spark, 'enrolled_terms')}/enrolled_terms.parquet"
    plan.enrolled_terms(t.registrations, t.code_values, DEFAULT_CONFIG).write.mode("error").parquet(out)
    return spark.read.schema("term string, student_id bigint").parquet(out)


def asof_student_record(spark: SparkSession, root: str) -> DataFrame:
    """The student record in force at every enrolled term."""
    t = Tables(spark, root)
    enrolled = plan.enrolled_terms(t.registrations, t.code_values, DEFAULT_CONFIG)
    return plan.asof_student_record(enrolled, t.student_records)


def active_roster(spark: SparkSession, root: str) -> DataFrame:
    """Active students per fall with type, first-term flag and follow-up falls."""
    return roster_from(Tables(spark, root))


def entry_cohort(spark: SparkSession, root: str) -> DataFrame:
    """First-time freshmen by entry fall."""
    return cohort_from(Tables(spark, root))[1]


def credential_horizon_counts(spark: SparkSession, root: str) -> DataFrame:
    """Credentials dated at or before one and two falls after entry."""
    return plan.credential_horizon_counts(facts_from(Tables(spark, root))[1])


def retention_status(spark: SparkSession, root: str) -> DataFrame:
    """Graduated, Retained or Did not retain one and two falls after entry."""
    return plan.retention_status(facts_from(Tables(spark, root))[1])


def retention_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each outcome per entry fall."""
    return plan.retention_summary(plan.retention_status(facts_from(Tables(spark, root))[1]))


def roster_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Active headcount, first-term students and new freshmen per fall."""
    return plan.roster_headcount(roster_from(Tables(spark, root)), DEFAULT_CONFIG)
