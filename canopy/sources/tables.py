"""Source tables and the fixed parameter lists that steer the jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest list that is pulled to the driver and inlined into a plan.  The
# allow-list and deny-lists are configuration, a few dozen rows; anything
# larger is rejected rather than silently broadcast.
MAX_INLINE_LIST = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    With ``catalog:<database>`` as the folder, ``name`` is a table of that
    catalog database; with ``catalog:`` alone, of the current one, or a view.
    """
    if folder.startswith("catalog:"):
        database = folder.removeprefix("catalog:")
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def small_list(df: DataFrame, column: str) -> list:
    """Distinct non-NULL values of a configuration column, size-checked."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    rows = values.limit(MAX_INLINE_LIST + 1).collect()
    if len(rows) > MAX_INLINE_LIST:
        raise ValueError(f"{column}: more than {MAX_INLINE_LIST} values; "
                         "join against the table instead of inlining it")
    return sorted(r[0] for r in rows)


def allowed_brands(spark: SparkSession, folder: str) -> list[str]:
    """The brand allow-list: exact names kept as their own category."""
    return small_list(read_table(spark, folder, "brand_allow"), "brand")


def denied_columns(spark: SparkSession, folder: str, job: str) -> list[str]:
    """Source columns the given job must not use as features."""
    drop = read_table(spark, folder, "drop_list").where(F.col("job") == job)
    return small_list(drop, "column_name")
