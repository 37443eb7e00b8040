"""Strict parsing of individual CSV lines and fields.

Spark's CSV reader assumes the same column order in all files, silently repairs malformed quotes and does not expose
line numbers. Landed files need per-file column order, strict quoting and line numbers, so they use these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from panelcast.functions.cleaning import finite_or_null

# A field is either quoted, with inner quotes doubled, or has no leading quote and runs to the next comma.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_NUMBER_OR_MISSING_PATTERN = (
    r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|)\z"
)


def split_fields(line: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quoted field is not properly closed."""
    return expr(f"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN concat({line}, ',') RLIKE r'{_LINE_PATTERN}'
            THEN regexp_extract_all(concat({line}, ','), r'{_NEXT_FIELD_PATTERN}')
        END""")


def unquote(field: str) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return expr(
        f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
    )


def quote(text: str) -> Column:
    """Quote a string as a CSV field, doubling inner quotes, if it contains a comma, quote or line break."""
    return expr(
        rf"""if({text} RLIKE r'[,"\r\n]', concat('"', replace({text}, '"', '""'), '"'), {text})"""
    )


def find_header_index(header: str, col_name: str) -> Column:
    """Return the zero-based index of the first header field matching a column name, or null if there is none."""
    plain_pos, quoted_pos = (
        f"nullif(array_position({header}, '{text}'), 0)"
        for text in (col_name, f'"{col_name}"')
    )
    return expr(f"int(least({plain_pos}, {quoted_pos})) - 1")


def parse_strict_date(text: str) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for any other format or an invalid date."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS date) END"
    )


def is_number_or_missing(text: str) -> Column:
    """Check whether a string is a decimal number (exponent allowed), ``NaN``, empty or null."""
    return expr(f"{text} IS NULL OR {text} RLIKE r'{_NUMBER_OR_MISSING_PATTERN}'")


def parse_number(text: str) -> Column:
    """Parse a string as a finite double, or return null. Empty strings are common, so they bypass the failing cast."""
    return finite_or_null(f"try_cast(if({text} = '', NULL, {text}) AS double)")
