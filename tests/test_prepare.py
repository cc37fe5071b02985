import math

import pytest
from pyspark.sql import functions as F

from canopy.operators import prepare, sampling


def test_fill_missing_keeps_types_and_non_numeric_nulls(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None, None)],
                               "i int, d double, s string, b boolean, label int")
    out = prepare.fill_missing(df, exclude=["label"])
    row = out.first()
    assert (row.i, row.d, row.s, row.b, row.label) == (0, 0.0, None, None, None)
    assert dict(out.dtypes) == {"i": "int", "d": "double", "s": "string", "b": "boolean",
                                "label": "int"}


def test_drop_columns_keeps_order_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, B int, c int, d int")
    out = prepare.drop_columns(df, ["c", "b", "zz", "c"])
    assert out.columns == ["a", "B", "d"]


def test_model_rows_order_and_label(spark):
    df = spark.createDataFrame([("k1", "1.0", 5, None, "x", "acme", 2.5)],
                               "mbl_no string, label string, n int, m double, junk string, "
                               "term_brand string, v double")
    out = prepare.model_rows(df, ["acme"], ["junk", "term_brand"], label="label",
                             label_source="label", label_kind="text")
    assert out.columns == ["mbl_no", "n", "m", "v", "brand", "label"]
    row = out.first()
    assert (row.n, row.m, row.brand, row.label) == (5, 0.0, "acme", 1)


def test_column_roles_reject_strings_and_label_features(spark):
    df = spark.createDataFrame([("k", "1", 1, "s")], "mbl_no string, label string, n int, t string")
    with pytest.raises(ValueError, match="t"):
        prepare.column_roles(df, [], key="mbl_no", label="label", category="brand",
                             index_col="brand_index")
    roles = prepare.column_roles(df, ["t"], key="mbl_no", label="label", category="brand",
                                 index_col="brand_index")
    assert [(r[0], r[2], r[3]) for r in roles] == [
        ("mbl_no", "id", None), ("label", "label", None), ("n", "feature", 0),
        ("t", "dropped", None), ("brand", "category", None), ("brand_index", "feature", 1)]


def test_null_nan_counts(spark):
    df = spark.createDataFrame([(None, float("nan"), "a"), (1, None, None), (2, 1.0, "b")],
                               "i int, d double, s string")
    got = {r[0]: (r[1], r[2]) for r in prepare.null_nan_counts(df).collect()}
    assert got == {"i": (1, 0), "d": (1, 1)}


def test_rebalance_is_one_filter_and_drops_other_labels(spark):
    rows = [(f"k{i}", i % 3 - (1 if i % 7 == 0 else 0)) for i in range(300)] + [("n", None)]
    df = spark.createDataFrame(rows, "mbl_no string, label int")
    out = sampling.rebalance(df, "mbl_no", "label", {1: 1.0, 0: 0.3})
    labels = {r.label for r in out.collect()}
    assert labels <= {0, 1}
    ones = df.where(F.col("label") == 1).count()
    assert out.where(F.col("label") == 1).count() == ones
    zeros = df.where(F.col("label") == 0).count()
    kept = out.where(F.col("label") == 0).count()
    assert abs(kept - 0.3 * zeros) <= 4 * math.sqrt(zeros * 0.21) + 1


def test_bernoulli_sample_monotone_in_fraction(spark):
    df = spark.range(400).select(F.col("id").cast("string").alias("mbl_no"))
    small = {r[0] for r in sampling.bernoulli_sample(df, "mbl_no", 0.2).collect()}
    large = {r[0] for r in sampling.bernoulli_sample(df, "mbl_no", 0.5).collect()}
    assert small <= large


def test_source_of_the_label_is_never_a_feature(spark):
    df = spark.createDataFrame([("k1", 0, 5, "acme")], "mbl_no string, flag int, n int, term_brand string")
    out = prepare.model_rows(df, ["acme"], ["term_brand"], label="newflag", label_source="flag",
                             label_kind="flag")
    assert out.columns == ["mbl_no", "n", "brand", "newflag"]
