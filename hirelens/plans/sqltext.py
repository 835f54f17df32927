"""Helpers that spell the library's parsing rules as DuckDB SQL text.

The reference SQL constants beside each query are built with them, so tests
can compute the same results with an independent engine.
"""

from __future__ import annotations

from hirelens.functions.columns import DATE_PATTERN, MISSING_TOKENS, NUMBER_PATTERN

# Unicode white space: ASCII controls, next line, and every separator.
_WS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"


def sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _missing(s: str) -> str:
    tokens = ", ".join(sql_str(t) for t in MISSING_TOKENS)
    return f"({s} IS NULL OR {s} IN ({tokens}))"


def number(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN NOT {_missing(s)} AND regexp_full_match({s}, {sql_str(NUMBER_PATTERN)}) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def number_fails(x: str) -> str:
    s = strip(x)
    return f"(NOT {_missing(s)} AND NOT regexp_full_match({s}, {sql_str(NUMBER_PATTERN)}))"


def _ts(s: str) -> str:
    return (f"(CASE WHEN regexp_full_match({s}, {sql_str(DATE_PATTERN)}) THEN "
            f"coalesce(try_strptime({s}, '%Y-%m-%d %H:%M:%S'), try_strptime({s}, '%Y-%m-%d')) END)")


def timestamp(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN NOT {_missing(s)} THEN {_ts(s)} END)"


def date_fails(x: str) -> str:
    s = strip(x)
    return f"(NOT {_missing(s)} AND {_ts(s)} IS NULL)"


def list_items(x: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), lambda t: {strip('t')}), "
            f"lambda t: t <> '')")


def days_between(a: str, b: str) -> str:
    return f"floor(date_diff('microsecond', {a}, {b}) / 86400000000.0)"


def round2(x: str) -> str:
    """Round half to even at two places, as Spark's rint(x * 100) / 100."""
    return f"(round_even({x} * 100, 0) / 100)"
