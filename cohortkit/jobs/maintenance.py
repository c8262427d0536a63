"""Incremental jobs: roster refresh and streaming enrolled terms."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cohortkit.config import DEFAULT_CONFIG
from cohortkit.jobs.cohort import cohort_from
from cohortkit.plans.refresh import read_refreshed, refresh_partitions
from cohortkit.session import job_dir
from cohortkit.sources.parquet import Tables, require_columns, table_path
from cohortkit.streaming.enrolled import EnrolledTermsStream, source_generation

ROSTER_SCHEMA = "student_id bigint, student_type string, first_term_flag string, term string"
COHORT_SCHEMA = "student_id bigint, term string"


def _key(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def roster_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored roster and cohort tables in line with the current
    source tables, rewriting only falls that changed; returns the stored roster."""
    base = f"{job_dir(spark, 'roster_refresh')}/{_key(root)}"
    roster, cohort = cohort_from(Tables(spark, root))
    roster = roster.select("term", "student_id", "student_type", "first_term_flag").checkpoint()
    cohort = cohort.checkpoint()
    refresh_partitions(spark, roster, f"{base}/roster", ROSTER_SCHEMA)
    refresh_partitions(spark, cohort, f"{base}/entry_cohort", COHORT_SCHEMA)
    stored = read_refreshed(spark, f"{base}/roster", ROSTER_SCHEMA)
    if stored is None:  # no fall has ever had an active student
        return roster
    return stored.select("term", "student_id", "student_type", "first_term_flag")


def enrolled_terms_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the enrolled-terms stream over every registration file present,
    resuming from its checkpoint, and return the maintained table."""
    base = f"{job_dir(spark, 'enrolled_terms_stream')}/{_key(root)}"
    source = table_path(root, "registrations")
    require_columns(spark, root, "registrations")
    base = f"{base}/{source_generation(spark, source, f'{base}/files')}"
    stream = EnrolledTermsStream(
        source=source,
        table=f"{base}/enrolled_terms",
        checkpoint=f"{base}/checkpoint",
    )
    return stream.run_available(spark, Tables(spark, root).code_values, DEFAULT_CONFIG)
