"""Churn dashboard reports over a folder holding the ``telco_customers`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import breakdowns, cleaning, insights, kpis
from shopsight.sources.tables import telco_customers


def churn_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate, mean charge, mean tenure and top reason over the raw export."""
    return kpis.churn_kpis(telco_customers(spark, folder))


def churn_kpis_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The churn figures as the dashboard shows them: after generic cleaning."""
    used = telco_customers(spark, folder).select("churn_value", "monthly_charges", "tenure_months", "churn_reason")
    return kpis.churn_kpis(cleaning.basic_cleaning(used))


def churn_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per contract type."""
    return kpis.churn_by_contract(telco_customers(spark, folder))


def churn_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per payment method."""
    return kpis.churn_by_payment(telco_customers(spark, folder))


def churn_by_contract_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Churned count, customers and rate per (contract, payment method)."""
    return breakdowns.churn_by_pair(telco_customers(spark, folder), "contract",
                                    "payment_method")


def churn_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate for every value of every service column."""
    return breakdowns.churn_by_service(telco_customers(spark, folder))


def churn_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based churn findings over the raw export."""
    return insights.churn_insights(telco_customers(spark, folder))


def top_churn_reason(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent churn reason over all customers ('N/A' when none)."""
    return kpis.top_value(telco_customers(spark, folder), "churn_reason", "N/A",
                          "top_churn_reason")


def churn_level_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The churn-level finding alone."""
    return insights.churn_level_rule(telco_customers(spark, folder))


def riskiest_contract_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The riskiest-contract finding alone."""
    return insights.riskiest_contract_rule(telco_customers(spark, folder))


def riskiest_payment_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The riskiest-payment-method finding alone."""
    return insights.riskiest_payment_rule(telco_customers(spark, folder))
