"""Declared schemas of the twelve student-record source tables.

Timestamps are SQL ``TIMESTAMP`` without time zone, which Spark names
``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DECLARED_SCHEMAS: dict[str, str] = {
    "registrations": (
        "student_id bigint, term string, crn string, campus string, level string, "
        "status string, activity_ts timestamp_ntz"
    ),
    "student_records": (
        "student_id bigint, effective_term string, student_type string, status string, "
        "activity_ts timestamp_ntz"
    ),
    "applications": (
        "student_id bigint, entry_term string, appl_no int, county_code string, state string, "
        "nation_code string, applied_ts timestamp_ntz"
    ),
    "credentials": (
        "student_id bigint, seq int, grad_term string, degree_code string, award_status string"
    ),
    "term_grades": (
        "student_id bigint, term string, level string, gpa_type string, "
        "quality_points decimal(12,3), gpa_hours decimal(12,3)"
    ),
    "admission_index": (
        "student_id bigint, index_score double, act_score double, hs_gpa double"
    ),
    "persons": (
        "student_id bigint, birth_date date, gender string, citizenship string, "
        "ethnicity string, race_codes array<string>"
    ),
    "test_scores": "student_id bigint, test_code string, score string, test_date date",
    "school_records": (
        "student_id bigint, school_code string, class_rank int, class_size int, "
        "percentile double, gpa double, graduation_date date"
    ),
    "addresses": (
        "student_id bigint, address_type string, seq int, street string, city string, "
        "state string, zip string, updated_ts timestamp_ntz"
    ),
    "student_attributes": (
        "student_id bigint, entity string, attribute string, seq int, value string"
    ),
    "code_values": (
        "code_domain string, code string, description string, enrolled_flag string, "
        "city string, state string, zip string"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(DECLARED_SCHEMAS)


def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(DECLARED_SCHEMAS[table])
