"""Cohort rules on hand-built rows (all made up for the tests)."""


from cohortkit.plans import cohort as plan
from tests.builders import codes, rec, reg, table


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_enrolled_terms_collapse_sections_and_drop_missing_campus(spark):
    regs = table(spark, "registrations", [
        reg(1, "201540", crn="1"), reg(1, "201540", crn="2"), reg(1, "201540", crn="2"),
        reg(2, "201540", campus=None), reg(3, "201540", campus=""), reg(4, "201540", campus="XXX"),
        reg(5, "201540", campus="A01 ", level="ug", status="re"),
        reg(6, "201540", status=None), reg(7, "201540", status="DD"), reg(8, "201540", status="ZZ"),
        reg(9, "201540", level="GR"),
    ])
    out = plan.enrolled_terms(regs, codes(spark))
    assert rows(out, "term", "student_id") == [("201540", 1), ("201540", 5)]


def _roster(spark, regs, recs):
    return plan.build_roster(table(spark, "registrations", regs), codes(spark), table(spark, "student_records", recs))


def test_asof_record_is_chosen_before_the_status_test(spark):
    recs = [rec(1, "201440", "F", "AS"), rec(1, "201520", "C", "IS"), rec(1, "201640", "C", "AS")]
    enrolled = plan.enrolled_terms(table(spark, "registrations", [reg(1, "201540")]), codes(spark))
    asof = plan.asof_student_record(enrolled, table(spark, "student_records", recs))
    assert rows(asof, "term", "effective_term", "status") == [("201540", "201520", "IS")]
    assert _roster(spark, [reg(1, "201540")], recs).count() == 0


def test_asof_never_looks_ahead_and_keeps_distinct_ties(spark):
    recs = [rec(1, "201540", "F", "AS"), rec(1, "201540", "T", "AS"), rec(1, "201540", "F", "AS"),
            rec(1, "201640", "C", "AS")]
    enrolled = plan.enrolled_terms(table(spark, "registrations", [reg(1, "201540")]), codes(spark))
    asof = plan.asof_student_record(enrolled, table(spark, "student_records", recs))
    assert rows(asof, "effective_term", "student_type") == [("201540", "F"), ("201540", "T")]


def test_first_term_flag_requires_a_record_starting_that_term(spark):
    roster = _roster(spark, [reg(1, "201540")], [rec(1, "201530", "F", "AS")])
    assert rows(roster, "term", "student_type", "first_term_flag") == [("201540", "F", "N")]
    assert plan.entry_cohort(roster).count() == 0


def test_lower_case_freshman_type_enters_the_cohort(spark):
    roster = _roster(spark, [reg(1, "201540")], [rec(1, "201540", "f", "as")])
    assert rows(plan.entry_cohort(roster), "term", "student_id") == [("201540", 1)]
    assert rows(roster, "next_fall", "second_fall") == [("201640", "201740")]


def _status(spark, regs, recs, creds):
    roster = _roster(spark, regs, recs)
    cohort = plan.entry_cohort(roster)
    facts = plan.horizon_facts(cohort, roster, table(spark, "credentials", creds))
    return rows(plan.retention_status(facts), "term", "student_id", "status_year_one", "status_year_two")


def test_graduated_outranks_retained_and_counts_early_credentials(spark):
    regs = [reg(1, "201540"), reg(1, "201640"), reg(2, "201540")]
    recs = [rec(1, "201540"), rec(2, "201540")]
    creds = [(1, 1, "201640", "BS", "AW"), (2, 1, "201520", "AS", "AW"), (2, 2, None, "BS", "SO")]
    assert _status(spark, regs, recs, creds) == [
        ("201540", 1, "Graduated", "Graduated"),
        ("201540", 2, "Graduated", "Graduated"),
    ]


def test_late_cohorts_are_censored_after_the_last_roster_fall(spark):
    regs = [reg(1, "201940"), reg(1, "202040"), reg(1, "202140")]
    assert _status(spark, regs, [rec(1, "201940")], []) == [("201940", 1, "Retained", "Did not retain")]


def test_a_student_who_leaves_and_returns_is_retained_that_fall(spark):
    regs = [reg(1, "201540"), reg(1, "201740")]
    assert _status(spark, regs, [rec(1, "201540")], []) == [("201540", 1, "Did not retain", "Retained")]


def test_headcount_counts_students_once_per_fall(spark):
    regs = [reg(1, "201540"), reg(2, "201540"), reg(2, "201640")]
    recs = [rec(1, "201540"), rec(2, "201540", "T"), rec(2, "201640", "C")]
    out = plan.roster_headcount(_roster(spark, regs, recs))
    assert rows(out, "term", "active_students", "first_term_students", "new_freshmen") == [
        ("201540", 2, 2, 1),
        ("201640", 1, 1, 0),
    ]
