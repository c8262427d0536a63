"""Feature rules on hand-built rows (all made up for the tests)."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cohortkit.functions.numbers import rounded_ratio
from cohortkit.plans import features as plan
from tests.builders import table

D = Decimal


def cohort_of(spark, *pairs):
    return spark.createDataFrame(list(pairs), "term string, student_id bigint")


def grade(student, term, points, hours, gpa_type="I", level="UG"):
    return (student, term, level, gpa_type, None if points is None else D(points), D(hours))


def test_year_one_lifetime_and_bounded_gpa(spark):
    grades = table(spark, "term_grades", [
        grade(1, "201540", 45, 15), grade(1, "201620", 60, 15), grade(1, "201640", 30, 15),
        grade(1, "201740", 15, 15), grade(1, "201520", 40, 10, gpa_type="T"),
        grade(2, "201640", 30, 15),
    ])
    out = plan.cohort_gpas(cohort_of(spark, ("201540", 1), ("201540", 2)), grades)
    got = {r["student_id"]: (r["year_one_gpa"], r["lifetime_gpa"], r["year_two_gpa"]) for r in out.collect()}
    assert got[1] == (3.5, 2.71, 3.0)
    assert got[2] == (None, None, 2.0)


def test_null_points_add_nothing_but_hours_count(spark):
    grades = table(spark, "term_grades", [grade(1, "201540", None, 15), grade(1, "201620", 60, 15)])
    out = plan.cohort_gpas(cohort_of(spark, ("201540", 1)), grades).first()
    assert out["year_one_gpa"] == 2.0


def test_ratio_rounds_half_up_and_zero_hours_give_null(spark):
    df = spark.createDataFrame([(D("201"), D("200")), (D("0"), D("0"))], "p decimal(12,3), h decimal(12,3)")
    assert [r[0] for r in df.select(rounded_ratio(F.col("p"), F.col("h"))).collect()] == [1.01, None]


def test_race_categories_follow_precedence(spark):
    persons = table(spark, "persons", [
        (1, None, "F", "2", "2", ["W"]),
        (2, None, "F", "1", "1", ["H", "W"]),
        (3, None, "F", "1", "1", ["W", "W"]),
        (4, None, "F", "1", "1", ["Z"]),
        (5, None, "F", "1", "1", None),
        (6, None, "F", "1", "1", []),
        (7, None, "F", "1", "1", [" w ", None]),
        (8, None, "F", "1", "1", ["HL"]),
    ])
    code_values = table(spark, "code_values", [("RACE", "W", "White", None, None, None, None),
                                                ("RACE", "H", "Hispanic or Latino", None, None, None, None)])
    got = {r["student_id"]: r["race_desc"] for r in plan.race_category(persons, code_values).collect()}
    assert got == {1: "Nonresident alien", 2: "Hispanic", 3: "Two or more races", 4: None,
                   5: "Unknown", 6: "Unknown", 7: "White", 8: "Hispanic"}


def test_race_code_list_keeps_repeats_and_drops_nulls(spark):
    persons = table(spark, "persons", [(1, None, "F", "1", "1", ["W", " B", "W"]), (2, None, "F", "1", "1", [None]),
                                       (3, None, "F", "1", "1", None)])
    got = {r[0]: (r[1], r[2]) for r in plan.race_code_list(persons).collect()}
    assert got == {1: ("B|W|W", 3), 2: (None, 0), 3: (None, 0)}


def test_placeholder_and_missing_counties_are_unknown(spark):
    apps = spark.createDataFrame(
        [("201540", 1, 1, "201540", "030", "UT", "1"), ("201540", 2, 1, "201540", None, "UT", None),
         ("201540", 3, 1, "201540", "00555", "UT", "9"), ("201540", 4, 1, "201540", "00001", "UT", "1")],
        "term string, student_id bigint, appl_no int, entry_term string, county_code string, state string, nation_code string",
    )
    code_values = table(spark, "code_values", [("COUNTY", "00001", "Nemite County", None, None, None, None),
                                                ("NATION", "1", "Home Nation", None, None, None, None)])
    addresses = table(spark, "addresses", [(1, "00", 1, "1 Main", "Town", "UT", "01234", datetime.datetime(2015, 1, 1))])
    out = plan.home_location(apps, addresses, code_values)
    got = {r["student_id"]: (r["home_county"], r["home_country"], r["home_zip"]) for r in out.collect()}
    assert got == {1: ("Unknown", "Home Nation", "01234"), 2: ("Unknown", None, None),
                   3: (None, None, None), 4: ("Nemite County", "Home Nation", None)}


def test_latest_application_keeps_ties(spark):
    apps = table(spark, "applications", [
        (1, "201540", 1, "00001", "UT", "1", datetime.datetime(2015, 1, 1)),
        (1, "201540", 2, "00002", "UT", "1", datetime.datetime(2015, 2, 1)),
        (1, "201640", 3, "00003", "UT", "1", datetime.datetime(2016, 1, 1)),
    ])
    out = plan.latest_application(cohort_of(spark, ("201540", 1)), apps)
    assert sorted(r["appl_no"] for r in out.collect()) == [1, 2]


def test_scores_compare_as_numbers(spark):
    scores = table(spark, "test_scores", [
        (1, "A05", "9", None), (1, "A05", "21", None), (1, "a02", " 017", None), (1, "A02N", "N/A", None),
        (2, "A05", "", None), (3, "S01", "700", None),
    ])
    got = {r[0]: (r[1], r[2]) for r in plan.best_test_scores(scores).collect()}
    assert got == {1: (21.0, 17.0), 2: (None, None)}


def test_undated_school_record_counts_as_most_recent(spark):
    schools = table(spark, "school_records", [
        (1, "100001", 10, 100, 90.0, 3.9, datetime.date(2015, 5, 25)),
        (1, "100002", 20, 100, 80.0, 2.5, None),
    ])
    assert plan.latest_school(schools).first()["gpa"] == 2.5
