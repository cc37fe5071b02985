"""Column expressions shared by the preparation and sampling steps."""

from canopy.functions.columns import (
    MINOR_BRAND,
    UNKNOWN_BRAND,
    bucket_category,
    keyed_uniform,
    label_from_flag,
    label_from_text,
)

__all__ = [
    "MINOR_BRAND",
    "UNKNOWN_BRAND",
    "bucket_category",
    "keyed_uniform",
    "label_from_flag",
    "label_from_text",
]
