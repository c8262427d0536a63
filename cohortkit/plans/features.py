"""Student features attached to cohort rows.

Every fact table is reduced to one row per student (or per student and term)
before it meets the cohort, with aggregates whose partial step runs on the map
side.  The remaining joins are on ``student_id`` only, and code lookups are
broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import DEFAULT_CONFIG, CohortConfig
from cohortkit.functions.codes import clean_code, is_digits
from cohortkit.functions.numbers import rounded_ratio
from cohortkit.functions.periods import shift_term
from cohortkit.operators.asof import asof_join
from cohortkit.operators.latest import desc_nulls_first_date, first_per_group
from cohortkit.operators.lookup import code_lookup, decode
from cohortkit.operators.skew import salted_left_join

# ---------------------------------------------------------------- test scores


def numeric_score() -> F.Column:
    """The sitting's score as a number when its trimmed text is all digits."""
    return F.when(is_digits("score"), F.trim(F.col("score")).try_cast("double"))


def best_test_scores(test_scores: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """Highest numeric ACT composite and ACT math score per student."""
    code = clean_code("test_code")
    wanted = list(cfg.act_composite_codes) + list(cfg.act_math_codes)
    return (
        test_scores.select("student_id", code.alias("code"), numeric_score().alias("value"))
        .filter(F.col("code").isin(wanted))
        .groupBy("student_id")
        .agg(
            F.max(F.when(F.col("code").isin(list(cfg.act_composite_codes)), F.col("value"))).alias(
                "act_composite"
            ),
            F.max(F.when(F.col("code").isin(list(cfg.act_math_codes)), F.col("value"))).alias(
                "act_math"
            ),
        )
    )


# ---------------------------------------------------------------- schools


def latest_school(school_records: DataFrame) -> DataFrame:
    """Each student's most recent high-school record; an undated record counts
    as most recent, and ties break on school code."""
    order = desc_nulls_first_date("graduation_date") + [F.col("school_code")]
    return first_per_group(
        school_records,
        ["student_id"],
        order,
        ["school_code", "graduation_date", "gpa", "percentile", "class_size"],
    )


def school_lookup(code_values: DataFrame) -> DataFrame:
    return code_lookup(
        code_values,
        "SCHOOL",
        {"hs_name": "description", "hs_city": "city", "hs_state": "state", "hs_zip": "zip"},
        key="school_key",
    )


def school_profile(school_records: DataFrame, code_values: DataFrame) -> DataFrame:
    """Every high-school record with the school's name and address decoded."""
    decoded = decode(school_records, F.col("school_code"), school_lookup(code_values), "school_key")
    return decoded.select(
        "student_id",
        "school_code",
        "class_rank",
        "class_size",
        "percentile",
        "hs_name",
        "hs_city",
        "hs_state",
        "hs_zip",
    )


# ---------------------------------------------------------------- demographics


def _race_codes(trim_only: bool) -> F.Column:
    present = F.filter(F.col("race_codes"), lambda x: x.isNotNull())
    if trim_only:
        return F.transform(present, lambda x: F.trim(x))
    return F.transform(present, lambda x: F.upper(F.trim(x)))


def race_code_list(persons: DataFrame) -> DataFrame:
    """Each person's race codes, trimmed and sorted, joined with ``|``."""
    codes = F.array_sort(_race_codes(trim_only=True))
    n = F.greatest(F.coalesce(F.size(codes), F.lit(0)), F.lit(0))
    return persons.select(
        "student_id",
        F.when(n > 0, F.array_join(codes, "|")).alias("race_list"),
        n.cast("int").alias("code_count"),
    )


def with_race_category(
    persons: DataFrame, code_values: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Adds ``race_desc``: the first rule that holds among nonresident,
    Hispanic ethnicity, any code containing the Hispanic marker, several codes,
    the single code's description (NULL if not in the lookup), else Unknown."""
    codes = _race_codes(trim_only=False)
    n = F.coalesce(F.size(codes), F.lit(0))
    races = code_lookup(code_values, "RACE", {"race_lookup_desc": "description"}, key="race_key")
    staged = persons.withColumn("_codes", codes).withColumn("_n", n)
    decoded = decode(staged, F.when(F.col("_n") == 1, F.col("_codes")[0]), races, "race_key")
    has_marker = F.coalesce(
        F.exists(F.col("_codes"), lambda x: x.contains(cfg.hispanic_race_marker)), F.lit(False)
    )
    category = (
        F.when(clean_code("citizenship") == cfg.nonresident_citizenship, F.lit("Nonresident alien"))
        .when(clean_code("ethnicity") == cfg.hispanic_ethnicity, F.lit("Hispanic"))
        .when(has_marker, F.lit("Hispanic"))
        .when(F.col("_n") > 1, F.lit("Two or more races"))
        .when(F.col("_n") == 1, F.col("race_lookup_desc"))
        .otherwise(F.lit("Unknown"))
    )
    return decoded.withColumn("race_desc", category).drop("_codes", "_n", "race_lookup_desc")


def race_category(persons: DataFrame, code_values: DataFrame) -> DataFrame:
    return with_race_category(persons, code_values).select("student_id", "race_desc")


def first_gen_flag(student_attributes: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-generation flag per student; the attribute key is unique per student."""
    return student_attributes.filter(
        (F.col("entity") == cfg.attribute_entity)
        & (F.col("attribute") == cfg.first_gen_attribute)
        & (F.col("seq") == cfg.attribute_seq)
    ).select("student_id", clean_code("value").alias("first_gen"))


def person_demographics(
    persons: DataFrame, code_values: DataFrame, student_attributes: DataFrame
) -> DataFrame:
    people = with_race_category(persons, code_values)
    flags = first_gen_flag(student_attributes)
    return people.join(flags, "student_id", "left").select(
        "student_id",
        F.date_format("birth_date", "yyyyMMdd").alias("birth_dt"),
        "gender",
        "race_desc",
        "first_gen",
    )


# ---------------------------------------------------------------- admission


def latest_application(cohort: DataFrame, applications: DataFrame) -> DataFrame:
    """Per cohort row, every application with the greatest entry term at or
    before the cohort term (ties kept); rows without one are dropped."""
    apps = applications.select(
        "student_id", "appl_no", "entry_term", "county_code", "state", "nation_code"
    )
    return asof_join(cohort.select("term", "student_id"), apps, "student_id", "term", "entry_term").select(
        "term", "student_id", "appl_no", "entry_term", "county_code", "state", "nation_code"
    )


def home_addresses(addresses: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    return addresses.filter(
        (F.trim(F.col("address_type")) == cfg.home_address_type)
        & (F.col("seq") == cfg.home_address_seq)
    ).select("student_id", F.col("zip").alias("home_zip"))


def county_name(county: F.Column, cfg: CohortConfig = DEFAULT_CONFIG) -> F.Column:
    """Unknown for a missing or placeholder county, else its looked-up name."""
    code = F.trim(county)
    unknown = code.isNull() | (code == "") | code.isin(list(cfg.unknown_counties))
    return F.when(unknown, F.lit("Unknown")).otherwise(F.col("county_lookup_desc"))


def decode_home(df: DataFrame, code_values: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds home_county and home_country from county_code and nation_code."""
    counties = code_lookup(code_values, "COUNTY", {"county_lookup_desc": "description"}, "county_key")
    nations = code_lookup(code_values, "NATION", {"home_country": "description"}, "nation_key")
    out = decode(df, F.trim(F.col("county_code")), counties, "county_key")
    out = decode(out, F.trim(F.col("nation_code")), nations, "nation_key")
    return out.withColumn("home_county", county_name(F.col("county_code"), cfg)).drop(
        "county_lookup_desc"
    )


def home_location(
    latest_apps: DataFrame,
    addresses: DataFrame,
    code_values: DataFrame,
    cfg: CohortConfig = DEFAULT_CONFIG,
) -> DataFrame:
    decoded = decode_home(latest_apps, code_values, cfg)
    return salted_left_join(decoded, home_addresses(addresses, cfg), "student_id").select(
        "term",
        "student_id",
        "appl_no",
        "home_county",
        F.col("state").alias("home_state"),
        "home_country",
        "home_zip",
    )


# ---------------------------------------------------------------- grades


def grade_totals(term_grades: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """Undergraduate grade rows summed per (student, term, qualifying).

    Qualifying rows are institutional and dated; the others enter only the
    lifetime ratio.  A NULL quality_points adds nothing but its hours count.
    """
    ug = term_grades.filter(clean_code("level") == cfg.gpa_level)
    qualifying = (clean_code("gpa_type") == cfg.gpa_type) & (F.col("term") != cfg.undated_term)
    return ug.groupBy(
        "student_id",
        F.col("term").alias("grade_term"),
        F.coalesce(qualifying, F.lit(False)).alias("qualifying"),
    ).agg(
        F.sum(F.coalesce(F.col("quality_points"), F.lit(0).cast("decimal(12,3)"))).alias("points"),
        F.sum("gpa_hours").alias("hours"),
        F.count(F.lit(1)).alias("rows"),
    )


def cohort_gpas(cohort: DataFrame, term_grades: DataFrame, cfg: CohortConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per cohort row: GPA before one fall and before two falls after entry
    (qualifying rows only), and the lifetime GPA over all undergraduate rows,
    present only when a year-one qualifying row exists."""
    totals = grade_totals(term_grades, cfg).withColumnRenamed("student_id", "_sid")
    c = cohort.select(
        "term", "student_id", shift_term("term", 1).alias("h1"), shift_term("term", 2).alias("h2")
    )
    joined = c.join(totals, c["student_id"] == totals["_sid"], "left")
    y1 = F.col("qualifying") & (F.col("grade_term") < F.col("h1"))
    y2 = F.col("qualifying") & (F.col("grade_term") < F.col("h2"))
    sums = joined.groupBy("term", "student_id").agg(
        F.sum(F.when(y1, F.col("points"))).alias("p1"),
        F.sum(F.when(y1, F.col("hours"))).alias("h1_sum"),
        F.sum(F.when(y2, F.col("points"))).alias("p2"),
        F.sum(F.when(y2, F.col("hours"))).alias("h2_sum"),
        F.sum(F.col("points")).alias("p_all"),
        F.sum(F.col("hours")).alias("h_all"),
        F.coalesce(F.sum(F.when(y1, F.col("rows"))), F.lit(0)).alias("n1"),
    )
    return sums.select(
        "term",
        "student_id",
        rounded_ratio(F.col("p1"), F.col("h1_sum")).alias("year_one_gpa"),
        rounded_ratio(F.col("p2"), F.col("h2_sum")).alias("year_two_gpa"),
        F.when(F.col("n1") > 0, rounded_ratio(F.col("p_all"), F.col("h_all"))).alias(
            "lifetime_gpa"
        ),
    )


# ---------------------------------------------------------------- multiplicity


def cohort_multiplicity(
    cohort: DataFrame, school_records: DataFrame, latest_apps: DataFrame
) -> DataFrame:
    """Per entry term: cohort rows, and rows whose feature joins multiply them."""
    schools = school_records.groupBy("student_id").agg(
        (F.count(F.lit(1)) >= 2).alias("several"),
        F.max(F.col("graduation_date").isNull()).alias("undated"),
    )
    apps = latest_apps.groupBy("term", "student_id").agg(
        (F.count(F.lit(1)) >= 2).alias("tied")
    )
    rows = cohort.join(schools, "student_id", "left").join(apps, ["term", "student_id"], "left")

    def flag(c: str) -> F.Column:
        return F.count(F.when(F.coalesce(F.col(c), F.lit(False)), F.lit(1)))

    return rows.groupBy("term").agg(
        F.count(F.lit(1)).alias("cohort_rows"),
        flag("several").alias("several_schools"),
        flag("undated").alias("undated_school"),
        flag("tied").alias("tied_applications"),
    )
