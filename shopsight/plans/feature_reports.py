"""Model-input reports over the churn export: split, weights, scaling,
encodings and the feature tables of the modelling recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import features
from shopsight.sources.tables import telco_customers

ID, LABEL = "customer_id", "churn_value"
SCALED = ["count", "latitude", "longitude", "tenure_months", "monthly_charges", "churn_score",
          "cltv"]
ENCODED_TRAIN_LEVELS = ["contract", "payment_method", "internet_service"]


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return features.stratified_split(telco_customers(spark, folder), ID, LABEL, 0.2, 42)


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).where(F.col("split") == "train")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact seeded 80/20 split keeping churn proportions."""
    return _split(spark, folder).select(ID, LABEL, "split")


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return features.balanced_weights(_train(spark, folder), LABEL)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns as z-scores with the training rows' statistics."""
    return features.standardize(telco_customers(spark, folder), _train(spark, folder), SCALED,
                                keep=[ID])


def one_hot_drop_first(spark: SparkSession, folder: str) -> DataFrame:
    """Contract and payment-method indicators without the first level."""
    return features.one_hot_drop_first(telco_customers(spark, folder),
                                       ["contract", "payment_method"], [ID])


def one_hot_ignore_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators for levels seen in training; unseen and missing are zeros."""
    return features.one_hot_ignore_unknown(telco_customers(spark, folder), _train(spark, folder),
                                           ENCODED_TRAIN_LEVELS, [ID])


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe A feature table in long form."""
    return features.recipe_a_features(telco_customers(spark, folder), ID, LABEL).long()


def prepare_features_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe C (leak-free, complete rows) feature table in long form."""
    return features.recipe_c_features(telco_customers(spark, folder), ID, LABEL).long()
