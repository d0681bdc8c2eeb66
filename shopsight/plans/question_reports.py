"""Answers to the analysts' recurring questions, and routing of new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import drivers, questions
from shopsight.sources.tables import analyst_questions, telco_customers

DRIVER_CANDIDATES = ["count", "latitude", "longitude", "tenure_months", "monthly_charges",
                     "churn_score", "cltv"]


def route_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Route each analyst question to sales, churn or both."""
    return questions.route_questions(analyst_questions(spark, folder))


def top_churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The three numeric attributes most correlated with churn."""
    return drivers.churn_drivers(telco_customers(spark, folder), "churn_value",
                                 DRIVER_CANDIDATES, 3)


def high_payer_drivers(spark: SparkSession, folder: str, q_level: float = 0.75) -> DataFrame:
    """Churn drivers among customers above the monthly-charge quantile."""
    return drivers.segment_drivers(telco_customers(spark, folder), "monthly_charges", q_level,
                                   "churn_value", DRIVER_CANDIDATES, 3)
