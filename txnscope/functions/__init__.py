"""Column expressions shared by the operators: all built-in Spark functions."""

from txnscope.functions.columns import (
    classify_fences,
    fill_unknown_name,
    fill_unknown_region,
    legacy_date,
    money_cents,
    money_mean,
    negative_flag,
    normalize_status,
    same_region,
    utc_date,
    year_month,
)

__all__ = [
    "classify_fences",
    "fill_unknown_name",
    "fill_unknown_region",
    "legacy_date",
    "money_cents",
    "money_mean",
    "negative_flag",
    "normalize_status",
    "same_region",
    "utc_date",
    "year_month",
]
