"""Enrollment, the active roster, entry cohorts and retention outcomes.

The flow is registrations -> enrolled terms -> as-of student record ->
active fall roster -> first-time freshman cohort -> status one and two falls
later.  Registrations are by far the largest table and carry a placeholder
student owning a large share of rows; they are reduced to distinct
(term, student) pairs with map-side partial aggregation before any shuffle on
the student key, so the skew never reaches a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_CONFIG, CohortConfig
from cohortkit.functions.codes import clean_code, clean_code_or_null
from cohortkit.functions.periods import shift_term
from cohortkit.operators.asof import asof_join
from cohortkit.operators.lookup import checked_broadcast


def enrolling_statuses(code_values: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registration status codes whose lookup row says they count as enrolled."""
    return (
        code_values.filter(
            (clean_code("code_domain") == F.lit(cfg.status_domain))
            & (clean_code("enrolled_flag") == F.lit(cfg.enrolled_flag))
        )
        .select(clean_code("code").alias("status_code"))
        .distinct()
    )


def fall_term_filter(term: str, cfg: CohortConfig = DEFAULT_CONFIG) -> F.Column:
    """Falls of the roster range.  The plain range reaches the Parquet reader
    as a pushed filter; the season test is applied after."""
    col = F.col(term)
    return (
        (col >= F.lit(cfg.first_fall))
        & (col <= F.lit(cfg.last_fall))
        & (F.substring(col, 5, 2) == F.lit(cfg.fall_season))
    )


def enrolled_terms(
    registrations: DataFrame,
    code_values: DataFrame,
    cfg: CohortConfig = DEFAULT_CONFIG,
    falls_only: bool = False,
) -> DataFrame:
    """Distinct (term, student_id) with a qualifying undergraduate registration.

    A registration qualifies when its campus is present and not the excluded
    campus, its level is undergraduate and its status is an enrolling code.
    Codes compare trimmed and upper-cased; an empty campus counts as missing.
    ``falls_only`` restricts the scan to roster falls (pushed to the reader).
    """
    regs = registrations
    if falls_only:
        regs = regs.filter(fall_term_filter("term", cfg))
    return qualifying_registrations(regs, code_values, cfg).distinct()


def qualifying_registrations(
    registrations: DataFrame, code_values: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG
) -> DataFrame:
    """(term, student_id) of every qualifying registration, repeats kept.
    Works on a batch or a streaming ``registrations``."""
    campus = clean_code_or_null("campus")
    qualifying = registrations.filter(
        campus.isNotNull()
        & (campus != F.lit(cfg.excluded_campus))
        & (clean_code("level") == F.lit(cfg.enrolled_level))
    ).select("term", "student_id", clean_code_or_null("status").alias("status_code"))
    statuses = checked_broadcast(enrolling_statuses(code_values, cfg), source=code_values)
    return qualifying.join(statuses, "status_code", "left_semi").select("term", "student_id")


def clean_student_records(student_records: DataFrame) -> DataFrame:
    """Distinct (student_id, effective_term, type, status), codes trimmed and
    upper-cased; exact repeats and re-entered copies collapse to one."""
    return student_records.select(
        "student_id",
        "effective_term",
        clean_code("student_type").alias("student_type"),
        clean_code("status").alias("status"),
    ).distinct()


def asof_student_record(enrolled: DataFrame, student_records: DataFrame) -> DataFrame:
    """The student record in force at each enrolled term, chosen before any
    status test; tied records give one row per distinct (type, status)."""
    records = clean_student_records(student_records)
    return asof_join(enrolled, records, "student_id", "term", "effective_term").select(
        "term", "student_id", "effective_term", "student_type", "status"
    )


def active_roster(
    asof_records: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Active students per roster fall with type, first-term flag and the two
    following falls."""
    first_term = (F.col("effective_term") == F.col("term")) & F.col("student_type").isNotNull()
    return (
        asof_records.filter(fall_term_filter("term", cfg) & (F.col("status") == cfg.active_status))
        .select(
            "term",
            "student_id",
            "student_type",
            F.when(first_term, F.lit("Y")).otherwise(F.lit("N")).alias("first_term_flag"),
            shift_term("term", 1).alias("next_fall"),
            shift_term("term", 2).alias("second_fall"),
        )
    )


def build_roster(
    registrations: DataFrame,
    code_values: DataFrame,
    student_records: DataFrame,
    cfg: CohortConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Active roster straight from the source tables, scanning only roster falls."""
    enrolled = enrolled_terms(registrations, code_values, cfg, falls_only=True)
    return active_roster(asof_student_record(enrolled, student_records), cfg)


def entry_cohort(roster: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (term, student_id) whose record starts that fall with the freshman type."""
    return (
        roster.filter(
            (F.col("first_term_flag") == F.lit("Y"))
            & (F.col("student_type") == F.lit(cfg.freshman_type))
        )
        .select("term", "student_id")
        .distinct()
    )


def horizon_facts(cohort: DataFrame, roster: DataFrame, credentials: DataFrame) -> DataFrame:
    """Per cohort row: credentials dated at or before each horizon and roster
    presence at each horizon.

    Credentials and roster falls are stacked into one narrow event table, so a
    single join on student_id and one aggregate (which reuses the join's
    partitioning) serve both horizons and both facts.
    """
    creds = (
        credentials.filter(F.col("grad_term").isNotNull())
        .groupBy("student_id", F.col("grad_term").alias("event_term"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("kind", F.lit("credential"))
    )
    present = (
        roster.select("student_id", F.col("term").alias("event_term"))
        .distinct()
        .withColumn("n", F.lit(1).cast("long"))
        .withColumn("kind", F.lit("roster"))
    )
    events = creds.unionByName(present).withColumnRenamed("student_id", "_sid")
    c = cohort.select(
        "term",
        "student_id",
        shift_term("term", 1).alias("h1"),
        shift_term("term", 2).alias("h2"),
    )
    joined = c.join(events, c["student_id"] == events["_sid"], "left")
    is_cred = F.col("kind") == F.lit("credential")
    is_roster = F.col("kind") == F.lit("roster")

    def count_if(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return joined.groupBy("term", "student_id").agg(
        count_if(is_cred & (F.col("event_term") <= F.col("h1"))).alias("credentials_year_one"),
        count_if(is_cred & (F.col("event_term") <= F.col("h2"))).alias("credentials_year_two"),
        (count_if(is_roster & (F.col("event_term") == F.col("h1"))) > 0).alias("on_roster_year_one"),
        (count_if(is_roster & (F.col("event_term") == F.col("h2"))) > 0).alias("on_roster_year_two"),
    )


def credential_horizon_counts(facts: DataFrame) -> DataFrame:
    return facts.select("term", "student_id", "credentials_year_one", "credentials_year_two")


def _status(credentials: str, on_roster: str) -> F.Column:
    return (
        F.when(F.col(credentials) > 0, F.lit("Graduated"))
        .when(F.col(on_roster), F.lit("Retained"))
        .otherwise(F.lit("Did not retain"))
    )


def retention_status(facts: DataFrame) -> DataFrame:
    """Graduated outranks Retained; Retained means on the roster that exact fall."""
    return facts.select(
        "term",
        "student_id",
        _status("credentials_year_one", "on_roster_year_one").alias("status_year_one"),
        _status("credentials_year_two", "on_roster_year_two").alias("status_year_two"),
    )


def retention_summary(status: DataFrame) -> DataFrame:
    def n(col: str, value: str) -> F.Column:
        return F.count(F.when(F.col(col) == value, F.lit(1)))

    return status.groupBy("term").agg(
        F.count(F.lit(1)).alias("students"),
        n("status_year_one", "Graduated").alias("graduated_year_one"),
        n("status_year_one", "Retained").alias("retained_year_one"),
        n("status_year_one", "Did not retain").alias("left_year_one"),
        n("status_year_two", "Graduated").alias("graduated_year_two"),
        n("status_year_two", "Retained").alias("retained_year_two"),
        n("status_year_two", "Did not retain").alias("left_year_two"),
    )


def roster_headcount(roster: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active headcount, first-term students and new freshmen per fall.

    One aggregate per (term, student) collapses the roster's type rows (it
    reuses the roster's student partitioning), then a small one per term.
    """
    per_student = roster.groupBy("term", "student_id").agg(
        F.max(F.col("first_term_flag") == F.lit("Y")).alias("first_term"),
        F.max(
            (F.col("first_term_flag") == F.lit("Y"))
            & (F.col("student_type") == F.lit(cfg.freshman_type))
        ).alias("freshman"),
    )
    return per_student.groupBy("term").agg(
        F.count(F.lit(1)).alias("active_students"),
        F.count(F.when(F.col("first_term"), F.lit(1))).alias("first_term_students"),
        F.count(F.when(F.col("freshman"), F.lit(1))).alias("new_freshmen"),
    )
