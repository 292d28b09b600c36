"""Scalar Column functions: state names, decimals, delimited lists, dates and text cleaning."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The 26 state and province codes the business feed expands to full names. Any other value,
# including a lower-case or padded code, passes through unchanged.
STATE_NAMES = {
    "WA": "Washington", "VT": "Vermont", "VI": "Virgin Islands", "UT": "Utah", "TX": "Texas",
    "TN": "Tennessee", "SD": "South Dakota", "PA": "Pennsylvania", "NV": "Nevada",
    "NJ": "New Jersey", "NC": "North Carolina", "MT": "Montana", "MO": "Missouri",
    "MI": "Michigan", "MA": "Massachusetts", "LA": "Louisiana", "IN": "Indiana",
    "IL": "Illinois", "ID": "Idaho", "HI": "Hawaii", "FL": "Florida", "DE": "Delaware",
    "CO": "Colorado", "CA": "California", "AZ": "Arizona", "AB": "Alberta",
}

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
SNAPSHOT_PATTERN = "yyyy-MM-dd-HH-mm-ss"
_STRICT_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(c: Column | str, mapping: dict[str, str]) -> Column:
    """The mapped value for a known code; other values, and null, pass through unchanged."""
    if not mapping:
        return _col(c)
    names = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(names, _col(c)), _col(c))


def map_state(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Full state name for a known code; other values, and null, pass through."""
    return map_codes(c, STATE_NAMES if mapping is None else mapping)


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with an empty result as null."""
    return F.nullif(trim_space(c), F.lit(""))


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal(p, s) rounded half up from the double's shortest text; NaN or overflow is null."""
    return _col(c).try_cast(DecimalType(precision, scale))


def count_delimited(c: Column | str, sep: str = ",") -> Column:
    """Number of pieces of the text split on ``sep``; null stays null."""
    return F.array_size(F.split(_col(c), re.escape(sep), -1)).cast("int")


def first_piece(c: Column | str, sep: str = ", ") -> Column:
    """The text up to the first ``sep`` (all of it when there is none)."""
    return F.substring_index(_col(c), sep, 1)


def parse_timestamp_ntz(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly into a timestamp without time zone.

    Any other layout or an impossible date or time gives null. The result does not depend on
    the session time zone.
    """
    c = _col(c)
    part = [F.regexp_extract(c, _STRICT_TS, i).cast("int") for i in range(1, 7)]
    ok = c.rlike(_STRICT_TS)
    return F.when(ok, F.try_make_timestamp_ntz(*part[:5], part[5].cast("decimal(16,6)")))


def parse_utc_instant(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly as a UTC wall-clock time into an instant."""
    c = _col(c)
    part = [F.regexp_extract(c, _STRICT_TS, i).cast("int") for i in range(1, 7)]
    return F.when(c.rlike(_STRICT_TS), F.try_make_timestamp(*part[:5], part[5].cast("decimal(16,6)"), F.lit("UTC")))


def format_timestamp(c: Column | str, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Render a timestamp as text."""
    return F.date_format(_col(c), pattern)


def snapshot_id(as_of: dt.datetime) -> str:
    """The snapshot name for a point in time, ``yyyy-MM-dd-HH-mm-ss``."""
    return as_of.strftime("%Y-%m-%d-%H-%M-%S")


def whole_int_text(c: Column | str) -> Column:
    """An int from text holding a whole number (``5`` or ``5.0``); anything else is null."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?\d+(\.0*)?$"), F.regexp_extract(c, r"^([+-]?\d+)", 1).try_cast("int"))
