"""Reproducible splits and samples driven by keyed uniforms.

Spark's ``randomSplit`` and ``sample`` depend on partitioning, and a DuckDB
check cannot mimic them.  Here every decision is a filter on
:func:`canopy.functions.keyed_uniform` of the row key, so it is an ordinary
predicate: it pushes down, needs no shuffle, keeps all rows of one key on the
same side and gives the same rows under any partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.columns import keyed_uniform

SPLIT_SALT = "split"
SAMPLE_SALT = "sample"
WATCH_SALT = "valid"


def with_split(df: DataFrame, key: str, *, train_share: float = 0.8,
               seed: int = 888888, u_col: str = "u",
               test_col: str = "is_test") -> DataFrame:
    """Add the split uniform and ``is_test`` (``u >= train_share``)."""
    u = keyed_uniform(key, SPLIT_SALT, seed)
    return df.withColumn(u_col, u).withColumn(test_col, F.col(u_col) >= train_share)


def train_side(df: DataFrame, key: str, *, train_share: float = 0.8,
               seed: int = 888888) -> DataFrame:
    return df.where(keyed_uniform(key, SPLIT_SALT, seed) < train_share)


def test_side(df: DataFrame, key: str, *, train_share: float = 0.8,
              seed: int = 888888) -> DataFrame:
    return df.where(keyed_uniform(key, SPLIT_SALT, seed) >= train_share)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, *,
                     seed: int = 888888, salt: str = SAMPLE_SALT) -> DataFrame:
    """Keep each row when ``u(salt) < fraction``; raising the fraction only adds rows."""
    return df.where(keyed_uniform(key, salt, seed) < fraction)


def rebalance(df: DataFrame, key: str, label: str,
              fractions: Mapping[int, float], *, seed: int = 888888,
              salt: str = SAMPLE_SALT) -> DataFrame:
    """Keep a class-dependent share of rows in one filter.

    ``fractions`` maps a label value to the share kept (1.0 keeps the class
    whole).  Rows whose label is not listed, NULL included, are dropped.  One
    pass replaces a filter per class followed by a union.
    """
    u = keyed_uniform(key, salt, seed)
    cond = None
    for value, share in sorted(fractions.items()):
        term = F.col(label) == F.lit(value)
        if share < 1.0:
            term = term & (u < F.lit(share))
        cond = term if cond is None else (cond | term)
    return df.where(cond)


def with_watch(df: DataFrame, key: str, *, fit_share: float = 0.3,
               seed: int = 888888, col: str = "is_watch") -> DataFrame:
    """Mark watch rows for early stopping: fitted on when ``u(valid) < fit_share``."""
    return df.withColumn(col, keyed_uniform(key, WATCH_SALT, seed) >= fit_share)


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
