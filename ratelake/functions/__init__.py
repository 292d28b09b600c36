"""Column expressions shared by every job. All are built-in Spark expressions except ``fold_text``."""

from ratelake.functions.scalars import (
    STATE_NAMES, clean_text, count_delimited, first_piece, format_timestamp, map_codes, map_state,
    nan_to_null, parse_timestamp_ntz, snapshot_id, to_decimal, trim_space, parse_utc_instant, whole_int_text,
)
from ratelake.functions.text import fold_text

__all__ = [
    "STATE_NAMES", "clean_text", "count_delimited", "first_piece", "format_timestamp", "map_codes", "map_state",
    "nan_to_null", "parse_timestamp_ntz", "snapshot_id", "to_decimal", "trim_space",
    "parse_utc_instant", "whole_int_text", "fold_text",
]
