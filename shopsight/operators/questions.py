"""Routing analysts' free-text questions to the data that can answer them.

A question goes to the sales data, the churn data or both by plain substring
match of lower-cased keywords; the match runs as built-in string functions
over the whole question column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.columns import q

# Keywords that point a question at the sales (superstore) data.
SALES_KEYWORDS = ("order", "profit", "sales", "discount", "category", "segment", "shipment",
                  "ship", "region", "superstore", "customer segment")
# Keywords that point a question at the telecom churn data.
CHURN_KEYWORDS = ("churn", "contract", "tenure", "monthly charges", "payment method", "telco",
                  "phone", "internet service")


def _any_contains(text: Column, words: Sequence[str]) -> Column:
    hit = F.lit(False)
    for w in words:
        hit = hit | text.contains(F.lit(w.lower()))
    return hit


def route(text: Column, sales: Sequence[str] = SALES_KEYWORDS,
          churn: Sequence[str] = CHURN_KEYWORDS) -> Column:
    """'both', 'churn' or 'super' for a question; NULL for a NULL question."""
    low = F.lower(text)
    s, c = _any_contains(low, sales), _any_contains(low, churn)
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(s & c, F.lit("both")).when(c, F.lit("churn")).otherwise(F.lit("super")))


def route_questions(df: DataFrame, id_col: str = "question_id",
                    text_col: str = "question") -> DataFrame:
    """(id, route) for every question."""
    return df.select(q(id_col).alias(id_col), route(q(text_col)).alias("route"))
