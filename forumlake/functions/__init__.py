"""Column expressions: everything here builds Catalyst expressions, no Python UDFs."""

from forumlake.functions.columns import (
    month_start,
    normalize_location,
    post_type_label,
    reputation_band,
    split_tags,
    timestamp_literal,
    week_start,
)

__all__ = [
    "month_start",
    "normalize_location",
    "post_type_label",
    "reputation_band",
    "split_tags",
    "timestamp_literal",
    "week_start",
]
