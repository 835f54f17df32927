"""Column expressions for parsing and normalizing raw feed text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in a landed CSV field (after stripping).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>"]

# Optional sign, digits with optional fraction or a leading-dot fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# yyyy-MM-dd, optionally followed by one space and HH:mm:ss.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

_STRIP_PATTERN = r"(?U)^\s+|\s+$"
_PADDED_PATTERN = r"(?U)^\s|\s$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove surrounding Unicode whitespace (tabs and no-break spaces included)."""
    # Few texts have any, and finding none costs less than replacing none.
    return F.when(_col(c).rlike(_PADDED_PATTERN), F.regexp_replace(_col(c), _STRIP_PATTERN, "")).otherwise(_col(c))


def is_missing_token(stripped: Column) -> Column:
    """True when stripped text is null or one of the missing tokens."""
    return stripped.isNull() | stripped.isin(MISSING_TOKENS)


def parse_number(c, stripped: bool = False) -> Column:
    """Parse text as a double; missing tokens and malformed text give null."""
    s = _col(c) if stripped else strip_text(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_timestamp(c, stripped: bool = False) -> Column:
    """Parse yyyy-MM-dd or yyyy-MM-dd HH:mm:ss into timestamp_ntz; anything else is null."""
    s = _col(c) if stripped else strip_text(c)
    # Straight to a time without zone: going through the session's zone would shift times that it skips.
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("timestamp_ntz"))


def parse_fails(stripped, parsed) -> Column:
    """True when stripped text is present, but the value parsed from it is null."""
    return _col(parsed).isNull() & ~is_missing_token(_col(stripped))


def date_fails(c) -> Column:
    """True when the text is present but is not a real yyyy-MM-dd[ HH:mm:ss] time."""
    return parse_fails(strip_text(c), parse_timestamp(c))


def normalize_code(c) -> Column:
    """Upper-case a stripped category code; null stays null."""
    return F.upper(strip_text(c))


def normalized_equals(a, b) -> Column:
    """1 when both stripped texts match in lower case (two nulls match), else 0."""
    return F.lower(_col(a)).eqNullSafe(F.lower(_col(b))).cast("bigint")


def list_items(c) -> Column:
    """Comma-separated text to an array of stripped, non-empty items (null gives [])."""
    parts = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), strip_text)
    return F.filter(parts, lambda x: x != "")


def list_count(c) -> Column:
    """Number of items in comma-separated text, repeats counted."""
    return F.size(list_items(c)).cast("bigint")


def days_between(start, end) -> Column:
    """Whole elapsed days from start to end, floored (may be negative)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("double")


def format_date(c) -> Column:
    """Print a timestamp as yyyy-MM-dd; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def round_half_even(c, digits: int = 2) -> Column:
    """Scale, round half to even, and scale back (the rule of pandas' round)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def itemset_label(c) -> Column:
    """Sort an array of items by code point and join them with ', '."""
    return F.array_join(F.array_sort(_col(c)), ", ")


def row_hash(seed: int, *keys) -> Column:
    """A deterministic 60-bit pseudo-random number from a seed and row keys.

    The first 15 hex digits of md5('seed:key1:key2...') read as a bigint; it
    does not depend on partitioning, so splits and samples repeat exactly.
    """
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
