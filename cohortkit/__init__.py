"""cohortkit: cohort analytics and persistence modeling on Apache Spark.

The package turns student-record extracts into point-in-time entry cohorts,
attaches admission, school, demographic and grade features, labels retention
and graduation at later falls, profiles data quality, and fits and compares
logistic persistence models.  Every step is a DataFrame plan that Spark
partitions and shuffles on ``student_id``; nothing is collected beyond
fixed-size aggregates such as model coefficients.
"""

from cohortkit.config import CohortConfig, DEFAULT_CONFIG

__all__ = ["CohortConfig", "DEFAULT_CONFIG"]
