"""Turn a raw wide table into model rows.

Steps, each a projection that Catalyst collapses into one ``Project`` over the
scan: bucket the category, derive the integer label, zero-fill numbers, drop
deny-listed columns and order the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.columns import bucket_category, label_from_flag, label_from_text

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns, in source order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def zero_filled(df: DataFrame, name: str) -> Column:
    """The column with NULL (and NaN for floating types) replaced by zero."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, FLOAT_TYPES):
        return F.when(c.isNull() | F.isnan(c), F.lit(0).cast(dtype)).otherwise(c).alias(name)
    return F.coalesce(c, F.lit(0).cast(dtype)).alias(name)


def fill_missing(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """NULL and NaN -> 0 in every numeric column except ``exclude``.

    Types are kept (ints stay ints); strings, booleans and timestamps keep
    their NULLs.
    """
    targets = set(numeric_columns(df, exclude))
    return df.select([zero_filled(df, c) if c in targets else F.col(c)
                      for c in df.columns])


def drop_columns(df: DataFrame, deny: Iterable[str]) -> DataFrame:
    """Remove deny-listed columns, keeping the order of the rest.

    Matching is exact and case-sensitive; names the table lacks are ignored.
    """
    gone = set(deny)
    return df.select([F.col(c) for c in df.columns if c not in gone])


def model_rows(raw: DataFrame, allowed: Sequence[str], deny: Iterable[str], *,
               label: str, label_source: str, label_kind: str,
               category_source: str = "term_brand",
               category: str = "brand",
               carry: Sequence[str] = ()) -> DataFrame:
    """Raw table -> model rows: kept source columns, then category, then label.

    ``label_kind`` is ``"text"`` (parse ``label_source`` as text) or
    ``"flag"`` (derive from an activity count).  The label is derived before
    the zero fill and is never filled; its source column never becomes a feature.
    ``carry`` names deny-listed source columns to keep, unchanged, after the label.
    """
    if label_kind == "text":
        lab = label_from_text(F.col(label_source))
    elif label_kind == "flag":
        lab = label_from_flag(F.col(label_source))
    else:
        raise ValueError(f"unknown label kind {label_kind!r}")
    gone = set(deny)
    kept = [c for c in raw.columns if c not in gone and c not in (label, label_source, category)]
    filled = set(numeric_columns(raw.select(kept)))
    cols = [zero_filled(raw, c) if c in filled else F.col(c) for c in kept]
    cols.append(bucket_category(F.col(category_source), allowed).alias(category))
    cols.append(lab.alias(label))
    cols.extend(F.col(c) for c in carry if c not in kept)
    return raw.select(cols)


def model_rows_unlabelled(raw: DataFrame, allowed: Sequence[str],
                          deny: Iterable[str], *,
                          category_source: str = "term_brand",
                          category: str = "brand",
                          carry: Sequence[str] = ()) -> DataFrame:
    """As :func:`model_rows` for rows that carry no label (a scoring pool).

    ``carry`` names deny-listed source columns to keep, unchanged, after the
    category (for example a load time to report next to each score); they
    are never features.
    """
    gone = set(deny)
    kept = [c for c in raw.columns if c not in gone and c != category]
    filled = set(numeric_columns(raw.select(kept)))
    cols = [zero_filled(raw, c) if c in filled else F.col(c) for c in kept]
    cols.append(bucket_category(F.col(category_source), allowed).alias(category))
    cols.extend(F.col(c) for c in carry if c not in kept)
    return raw.select(cols)


def feature_names(rows: DataFrame, reserved: Iterable[str],
                  index_col: str) -> list[str]:
    """Feature slots: every column but the reserved ones, then the category index.

    The order defines the vector slots.  Fails early, naming the columns,
    when a non-numeric column is left over, because the assembler cannot
    take it.
    """
    skip = set(reserved)
    names = [c for c in rows.columns if c not in skip]
    bad = [c for c in names if not isinstance(rows.schema[c].dataType, NUMERIC_TYPES)
           and not isinstance(rows.schema[c].dataType, T.BooleanType)]
    if bad:
        raise ValueError(f"columns cannot be features: {', '.join(bad)}")
    return names + [index_col]


def column_roles(raw: DataFrame, deny: Iterable[str], *, key: str, label: str,
                 category: str, index_col: str) -> list[tuple[str, str, str, int | None]]:
    """Role of every source column plus the derived category and its index.

    Returns ``(column_name, data_type, role, slot)`` tuples.  Roles: ``id``,
    ``label``, ``dropped``, ``category``, ``feature`` or ``rejected`` (a
    non-numeric column that is not dropped).  Raises when any column is
    rejected or when the label would also be a feature.
    """
    gone = set(deny)
    out: list[tuple[str, str, str, int | None]] = []
    slot = 0
    rejected = []
    for f in raw.schema.fields:
        name, dtype = f.name, f.dataType
        if name == key:
            role = "id"
        elif name == label:
            role = "label"
        elif name in gone:
            role = "dropped"
        elif isinstance(dtype, NUMERIC_TYPES):
            role = "feature"
        else:
            role = "rejected"
            rejected.append(name)
        out.append((name, dtype.simpleString(), role,
                    slot if role == "feature" else None))
        if role == "feature":
            slot += 1
    out.append((category, "string", "category", None))
    out.append((index_col, "double", "feature", slot))
    if rejected:
        raise ValueError(f"columns cannot be features: {', '.join(rejected)}")
    features = {r[0] for r in out if r[2] == "feature"}
    if label in features:
        raise ValueError(f"label {label!r} is also a feature")
    return out


def null_nan_counts(df: DataFrame) -> DataFrame:
    """Per numeric column: rows where it is NULL and rows where it is NaN.

    One aggregation pass computes every count; the result is unpivoted to
    ``(column_name, n_null, n_nan)``.
    """
    cols = numeric_columns(df)
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_null__{c}"))
        if isinstance(df.schema[c].dataType, FLOAT_TYPES):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"n_nan__{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"n_nan__{c}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `n_null__{c}`, `n_nan__{c}`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {pairs}) AS (column_name, n_null, n_nan)")
