"""What a table's columns hold: missing and distinct values, and the spread of numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.operators.prepare import FLOAT_TYPES, NUMERIC_TYPES

#: Distinct values are exact up to 2^14 and within 1% (one standard error) beyond.
SKETCH_BITS = 14
#: Quantiles are off by at most a thousandth of the rows in rank.
QUANTILE_ACCURACY = 1000
PROFILE = ("column_name string, n_missing long, n_distinct long, min_value double, q25 double, q50 double, "
           "q75 double, max_value double")


def known(df: DataFrame, column: str) -> Column:
    """The column with NaN as NULL."""
    c = df[f"`{column}`"]
    return F.when(~F.isnan(c), c) if isinstance(df.schema[column].dataType, FLOAT_TYPES) else c


def column_profiles(df: DataFrame) -> DataFrame:
    """One row for each column: missing (NULL or NaN) and distinct values, and quantiles of numbers.

    All columns are summed up in a single pass by sketches that tasks merge, so nothing is
    shuffled but one row a task. An empty table has counts of 0 and no quantiles.
    """
    sums = []
    for i, field in enumerate(df.schema.fields):
        value = known(df, field.name)
        plain = isinstance(field.dataType, (T.IntegerType, T.LongType, T.DoubleType))
        # a sketch ignores empty text, so texts get a first letter
        hashed = value if plain else F.concat(F.lit("="), value.cast("string"))
        sums += [F.count_if(value.isNull()).alias(f"missing{i}"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(hashed, SKETCH_BITS)).alias(f"distinct{i}")]
        if isinstance(field.dataType, NUMERIC_TYPES):
            number = value.cast("double")
            sums += [F.min(number).alias(f"least{i}"), F.max(number).alias(f"most{i}"),
                     F.percentile_approx(number, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(f"middle{i}")]
    found = df.agg(*sums).first().asDict()
    rows = [(name, found[f"missing{i}"], found[f"distinct{i}"] or 0, found.get(f"least{i}"),
             *(found.get(f"middle{i}") or [None] * 3), found.get(f"most{i}")) for i, name in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, PROFILE)
