"""Pure column expressions: category buckets, label parsing, keyed uniforms.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and push no Python into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket tokens used by both training jobs: the brand of a row whose handset
# brand is missing, and the brand of a row whose handset brand is not listed.
UNKNOWN_BRAND = "未知品牌"
MINOR_BRAND = "小品牌"

# Text labels: optional sign, ASCII digits, optional fraction.
_LABEL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]*)?\z"


def bucket_category(col: Column | str, allowed: Iterable[str],
                    unknown: str = UNKNOWN_BRAND,
                    other: str = MINOR_BRAND) -> Column:
    """NULL -> ``unknown``; an exact member of ``allowed`` -> itself; else ``other``.

    Matching is exact and case-sensitive: blanks, case and Unicode form count.
    ``allowed`` is a bounded list; Catalyst turns the ``IN`` into a hash-set
    lookup.
    """
    c = F.col(col) if isinstance(col, str) else col
    keep = sorted(set(allowed))
    return (F.when(c.isNull(), F.lit(unknown))
            .when(c.isin(keep), c)
            .otherwise(F.lit(other)))


def label_from_text(col: Column | str) -> Column:
    """Parse a text label to int, truncating toward zero.

    Surrounding spaces are removed; tabs and line breaks are not blanks.  Text that is not an optional sign, ASCII
    digits and an optional ``.`` fraction, or that is outside the int range,
    becomes NULL.  Never raises, whatever the ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return (F.when(t.rlike(_LABEL_PATTERN), whole.try_cast("int"))
            .otherwise(F.lit(None).cast("int")))


def label_from_flag(col: Column | str) -> Column:
    """Activity count to label: positive -> 0, zero -> 1, negative or NULL -> NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, F.lit(0)).when(c == 0, F.lit(1)).cast("int")


def keyed_uniform(key: Column | str, salt: str, seed: int = 888888) -> Column:
    """A reproducible uniform number in [0, 1) per key.

    The first 8 hex digits of ``md5('<salt>:<seed>:<key>')`` read as an
    unsigned 32-bit number and divided by 2^32.  It depends only on the key,
    so a split or sample does not change with row order or partitioning, and
    all rows of one key fall on the same side.  Use a different salt per
    purpose so that samples are independent.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
            / F.lit(4294967296.0))
