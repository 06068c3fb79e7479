"""Reusable column expressions: text cleaning, strict parsing and JSON field access."""

from trendlake.functions.json_fields import integral_from, parse_object, text_from
from trendlake.functions.parsing import (
    clean_text,
    digits_as,
    is_blank,
    iso_date,
    region_key,
    strip_ws,
    utc_millis_timestamp,
    utc_timestamp,
)
from trendlake.functions.stats import percent_of, round_half_up

__all__ = [
    "clean_text",
    "digits_as",
    "integral_from",
    "is_blank",
    "iso_date",
    "parse_object",
    "percent_of",
    "region_key",
    "round_half_up",
    "strip_ws",
    "text_from",
    "utc_millis_timestamp",
    "utc_timestamp",
]
