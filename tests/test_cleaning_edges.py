"""Hand-worked edge cases of the cleaning operators."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopsight.operators import cleaning


def test_header_names_are_trimmed(spark):
    df = spark.createDataFrame([(1.0,)], "` Sales ` double")
    assert cleaning.strip_column_names(df).columns == ["Sales"]


def test_trimmed_names_that_collide_are_refused(spark):
    df = spark.createDataFrame([(1, 2)], "`a ` int, ` a` int")
    with pytest.raises(ValueError):
        cleaning.strip_column_names(df)


def test_commas_are_deleted_from_text_only(spark):
    df = spark.createDataFrame([("1,200", 1.5), ("Lee, Sam", None), (None, 2.0), ("", 0.0)],
                               "t string, x double")
    rows = cleaning.strip_commas(df).collect()
    assert [r.t for r in rows] == ["1200", "Lee Sam", None, ""]
    assert cleaning.strip_commas(df).schema["x"].dataType.simpleString() == "double"


def test_median_fill_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v long")
    out = cleaning.impute_median(df, ["v"])
    assert [r.v for r in out.collect()] == [1.0, 2.0, 3.0, 10.0, 2.5]
    assert out.schema["v"].dataType.simpleString() == "double"


def test_median_ignores_nan_and_keeps_all_null_columns(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (3.0, None)],
                               "v double, w double")
    out = cleaning.impute_median(df, ["v", "w"]).collect()
    assert [r.v for r in out] == [1.0, 2.0, 3.0]
    assert [r.w for r in out] == [None, None, None]


def test_median_does_not_depend_on_partitioning(spark):
    values = [(float(i * 7 % 101),) for i in range(400)] + [(None,)] * 5
    df = spark.createDataFrame(values, "v double")
    one = cleaning.impute_median(df.coalesce(1), ["v"]).where(F.col("v").isNotNull())
    many = cleaning.impute_median(df.repartition(13), ["v"])
    assert sorted(r.v for r in one.collect()) == sorted(r.v for r in many.collect())


def test_mode_fill_takes_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "t string")
    assert [r.t for r in cleaning.impute_mode(df, ["t"]).collect()] == ["b", "a", "b", "a", "a"]


def test_mode_of_a_hot_value_across_partitions(spark):
    # one value holds most rows; the mode must not depend on how rows are split
    rows = [("hot",)] * 300 + [(f"v{i}",) for i in range(100)] + [(None,)]
    df = spark.createDataFrame(rows, "t string").repartition(7)
    filled = cleaning.impute_mode(df, ["t"]).where(F.col("t") == "hot").count()
    assert filled == 301


def test_blank_to_zero_and_strict_failure(spark):
    df = spark.createDataFrame([(" ",), ("20.5",), (None,)], "c string")
    assert [r.c for r in cleaning.blank_to_zero(df, "c").collect()] == [0.0, 20.5, None]
    bad = spark.createDataFrame([("x",)], "c string")
    with pytest.raises(PySparkException):
        cleaning.blank_to_zero(bad, "c").collect()


def test_yes_no_encoding_nulls_every_other_value(spark):
    df = spark.createDataFrame([("Yes", "DSL"), ("No", "Fiber"), ("Maybe", None), (" Yes", "x")],
                               "a string, b string")
    out = cleaning.encode_yes_no(df)
    assert [r.a for r in out.collect()] == [1, 0, None, None]
    assert out.schema["b"].dataType.simpleString() == "string"


def test_only_binary_leaves_mixed_columns(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("No phone service",)], "a string")
    assert cleaning.yes_no_columns(df, only_binary=True) == []
    assert cleaning.yes_no_columns(df) == ["a"]


def test_promotion_needs_every_value_to_parse(spark):
    df = spark.createDataFrame([("1", "1", "1.5", " ", None), ("2", "x", "2", "3", None)],
                               "a string, b string, c string, d string, e string")
    out = cleaning.promote_numeric(df).schema
    assert out["a"].dataType.simpleString() == "bigint"
    assert out["b"].dataType.simpleString() == "string"
    assert out["c"].dataType.simpleString() == "double"
    assert out["d"].dataType.simpleString() == "string"
    assert out["e"].dataType.simpleString() == "string"


def test_coercion_never_fails(spark):
    df = spark.createDataFrame([(" 12.5 ",), (" ",), ("",), ("1d",), ("NaN",), (None,), ("-3",)],
                               "c string")
    out = [r.c for r in cleaning.coerce_numeric(df, "c").collect()]
    assert out == [12.5, None, None, None, None, None, -3.0]


def test_day_first_dates_and_impossible_dates(spark):
    df = spark.createDataFrame(
        [("8/11/2016",), ("31/02/2016",), ("11/23/2016",), ("2016-11-08",), ("08-11-2016",),
         (" 8/11/2016",), ("unknown",), ("",), (None,)], "order_date string")
    out = [r.order_date for r in cleaning.parse_order_date(df).collect()]
    day = datetime.date(2016, 11, 8)
    assert out == [day, day, day]


def test_label_flag_is_never_null(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), (None,), ("No",)], "churn_label string")
    out = [r.churn_flag for r in cleaning.label_to_flag(df).collect()]
    assert out == [1, 0, 0, 0]


def test_basic_cleaning_keeps_every_row(spark):
    df = spark.createDataFrame([("a,b", 1.0), ("a,b", None), (None, 2.0), ("a,b", 1.0)],
                               "t string, x double")
    out = cleaning.basic_cleaning(df).collect()
    assert len(out) == 4
    assert [r.t for r in out] == ["ab", "ab", "ab", "ab"]
    assert [r.x for r in out] == [1.0, 1.0, 2.0, 1.0]
