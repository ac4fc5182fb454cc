"""Cohort and outcome analytics for survey, support and transaction event tables on Spark.

The library builds an exposed and a control cohort of survey respondents from raw event tables,
rolls the cohort up into conversion, repeat-activity and value measures, and estimates effects
with distributed rank and chi-square tests, bootstrap intervals and regression models. Every
operator takes and returns Spark DataFrames; only results whose size does not grow with the
data (coefficients, test statistics) are brought to the driver.
"""

from cohortlab.config import StudyConfig
from cohortlab.plans.study import Study

__all__ = ["StudyConfig", "Study"]
