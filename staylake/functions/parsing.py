"""Parsers that convert raw strings to typed values.

Each takes the name of a string column and returns null for malformed input, whether or not the
session is in ANSI mode. Spark's casts alone are too permissive: they accept `1e3` as a number
and `2025-3` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++) *\z"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

# JSON grammar for an array of strings. Spark's parser alone would also accept numbers and trailing text.
_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_STRING_PATTERN = rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_JSON_WHITESPACE_PATTERN}'
_JSON_STRING_ARRAY_PATTERN = rf"^{_JSON_WHITESPACE_PATTERN}\[{_JSON_WHITESPACE_PATTERN}(?:{_JSON_STRING_PATTERN}(?:,{_JSON_WHITESPACE_PATTERN}{_JSON_STRING_PATTERN})*+)?\]{_JSON_WHITESPACE_PATTERN}\z"


def _decimal_cast_sql(expr: str, precision: int, scale: int) -> str:
    return f"if({expr} RLIKE r'{_NUMBER_PATTERN}', try_cast({expr} AS decimal({precision}, {scale})), NULL)"


def parse_whole(column: str) -> Column:
    """Parse an id or count as bigint. Padding is ignored and fractions round half away from zero."""
    quoted_col = f"`{column}`"
    # Fast path: nearly every value is plain digits, which a direct cast parses several times faster.
    digits_at_both_ends = f"{quoted_col} >= '0' AND {quoted_col} < ':' AND right({quoted_col}, 1) BETWEEN '0' AND '9'"
    return F.expr(
        f"coalesce(if({digits_at_both_ends}, try_cast({quoted_col} AS bigint), NULL),"
        f" try_cast({_decimal_cast_sql(quoted_col, 38, 0)} AS bigint))"
    )


def parse_money(column: str) -> Column:
    """Parse an amount such as `$1,250.00` as decimal(10,2)."""
    return F.expr(_decimal_cast_sql(f"replace(replace(`{column}`, '$'), ',')", 10, 2))


def parse_rating(column: str) -> Column:
    """Parse a rating below ten as decimal(3,2)."""
    return F.expr(_decimal_cast_sql(f"`{column}`", 3, 2))


def parse_percent(column: str) -> Column:
    """Parse a percentage such as `97%` as a decimal(38,6) fraction, rounded to a whole percent."""
    percent_sql = _decimal_cast_sql(f"replace(`{column}`, '%')", 34, 0)
    return F.expr(f"cast({percent_sql} * 0.01 AS decimal(38, 6))")


def parse_degrees(column: str) -> Column:
    """Parse a latitude or longitude as decimal(9,6)."""
    return F.expr(_decimal_cast_sql(f"`{column}`", 9, 6))


def parse_string_array(column: str) -> Column:
    """Parse a JSON array containing only strings as array<string>."""
    return F.when(
        F.col(column).rlike(_JSON_STRING_ARRAY_PATTERN),
        F.from_json(column, "array<string>"),
    )


def parse_flag(column: str) -> Column:
    """Return true for exactly `t` and false for any other string."""
    return F.expr(f"`{column}` = 't'")


def parse_date(column: str) -> Column:
    """Parse a valid date in YYYY-MM-DD format. Year zero is rejected."""
    quoted_col = f"`{column}`"
    return F.expr(
        rf"if({quoted_col} RLIKE r'^(?!0000){_DATE_PATTERN}\z', try_cast({quoted_col} AS date), NULL)"
    )


def snapshot_date_from_path(column: str) -> Column:
    """Return the date in a path's first `dt=YYYY-MM-DD`, or null if it is missing or invalid."""
    date_sql = (
        rf"regexp_extract(`{column}`, r'dt=(?:0000-\d\d-\d\d|({_DATE_PATTERN}))')"
    )
    return F.expr(f"try_cast(nullif({date_sql}, '') AS date)")


def extract_snapshot_dates(column: str) -> Column:
    """Return an array of the date strings from every `dt=YYYY-MM-DD` in a path."""
    return F.expr(f"regexp_extract_all(`{column}`, r'dt=({_DATE_PATTERN})')")
