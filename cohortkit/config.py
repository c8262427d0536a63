"""Site codes, year ranges and horizons used by the cohort jobs.

All values live in one frozen object so a deployment can change a campus code
or a year range without touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CohortConfig:
    # Registrations that count toward enrollment.
    excluded_campus: str = "XXX"
    enrolled_level: str = "UG"
    status_domain: str = "REG_STATUS"
    enrolled_flag: str = "Y"
    # Falls on the active roster, inclusive, as six-character term codes.
    fall_season: str = "40"
    first_fall: str = "201240"
    last_fall: str = "202040"
    active_status: str = "AS"
    freshman_type: str = "F"
    # Grade rows that enter the institutional GPA.
    gpa_level: str = "UG"
    gpa_type: str = "I"
    undated_term: str = "000000"
    # Demographic recodes.
    nonresident_citizenship: str = "2"
    hispanic_ethnicity: str = "2"
    hispanic_race_marker: str = "H"
    # County codes that mean unknown or out of state.
    unknown_counties: tuple[str, ...] = ("00030", "00097", "00099", "030")
    # Test codes: ACT composite and ACT math (old and new scale).
    act_composite_codes: tuple[str, ...] = ("A05",)
    act_math_codes: tuple[str, ...] = ("A02", "A02N")
    # Home address: type and sequence number.
    home_address_type: str = "00"
    home_address_seq: int = 1
    # Named attribute holding the first-generation flag.
    attribute_entity: str = "PERSON"
    first_gen_attribute: str = "FIRST_GEN_STUDENT"
    attribute_seq: int = 1
    # Year-two GPA of the analysis datasets: over all grade rows, or with
    # ``year_two_gpa`` over those before the second fall.
    year_two_gpa: str = "lifetime_gpa"
    # Modeling: cohort years kept, and the holdout year.
    model_first_year: int = 2012
    model_last_year: int = 2018
    holdout_year: int = 2018
    folds: int = 10
    fold_seed: str = "cohortkit"


DEFAULT_CONFIG = CohortConfig()
