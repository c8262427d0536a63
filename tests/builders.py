"""Small source tables built inside tests, in declared column order.

All rows are made up for the tests."""

from __future__ import annotations

import datetime

from cohortkit.sources.schemas import declared_schema

TS = datetime.datetime(2015, 9, 1, 8, 0, 0)

REG_STATUS = [
    ("REG_STATUS", "RE", "Registered", "Y", None, None, None),
    ("REG_STATUS", "RW", "Web Registered", "Y", None, None, None),
    ("REG_STATUS", "DD", "Dropped", "N", None, None, None),
]


def table(spark, name, rows):
    return spark.createDataFrame(rows, declared_schema(name))


def reg(student, term, campus="A01", level="UG", status="RE", crn="10001", ts=TS):
    return (student, term, crn, campus, level, status, ts)


def rec(student, term, stype="F", status="AS", ts=TS):
    return (student, term, stype, status, ts)


def codes(spark, extra=()):
    return table(spark, "code_values", REG_STATUS + list(extra))
