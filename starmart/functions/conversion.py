"""Validate raw sheet values and cast them to Silver types.

Spark's casts are more lenient than the warehouse allows: they accept exponents, tabs and partial
dates. A value is therefore valid only if it matches the expected format and casts successfully.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    rtrim,
    substring,
    trim,
    upper,
    when,
)

from starmart.schema import DATE, INTEGER, SHEET, TEXT, Field

NOT_AVAILABLE = "N/A"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2})?\z"
_DATE_WIDTH = len("yyyy-MM-dd")
_DATE_TIME_WIDTH = len("yyyy-MM-dd HH:mm:ss")


def parse_number(text: Column, number_type: str) -> Column:
    """Parse digits with an optional sign (and point, for decimals); return null if invalid."""
    pattern = _INTEGER_PATTERN if number_type == INTEGER else _DECIMAL_PATTERN
    return when(text.rlike(pattern), text.try_cast(number_type))


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a date; return null if invalid."""
    return when(text.rlike(_DATE_PATTERN), _parse_date_prefix(text))


def clean_date_string(text: Column) -> Column:
    """Trim spaces and truncate after the seconds, since exported dates end with a stray period."""
    return substring(trim(text), 1, _DATE_TIME_WIDTH)


def is_unshipped_marker(text: Column) -> Column:
    """Check whether a raw ship date means "not shipped": null, blank or N/A (case-insensitive)."""
    return isnull(text) | upper(trim(text)).isin("", NOT_AVAILABLE)


def rtrimmed_length(text: Column | str) -> Column:
    """Return the length without trailing spaces, as used for max-length checks."""
    return length(rtrim(text))


def is_valid(field: Field, text: Column | None = None) -> Column:
    """Check whether a raw value (default: the field's column) is valid for Silver. Nulls pass."""
    text = col(field.name) if text is None else text
    if field.type == TEXT:
        matches_schema = rtrimmed_length(text) <= field.max_length
    elif field.type == DATE:
        matches_schema = isnotnull(parse_date(clean_date_string(text)))
    else:
        matches_schema = isnotnull(parse_number(text, field.type))
    is_missing = (
        is_unshipped_marker(text) if field.name == "ship_date" else isnull(text)
    )
    return is_missing | matches_schema


def row_is_valid() -> Column:
    return reduce(and_, map(is_valid, SHEET))


def invalid_columns() -> Column:
    """Return a raw row's invalid column names, comma-separated in sheet order."""
    return concat_ws(",", *(when(~is_valid(field), field.name) for field in SHEET))


def typed_columns() -> dict[str, Column]:
    """Return expressions that cast the numeric and date columns to their Silver types.

    Assumes validated rows, so formats are not rechecked. Unshipped markers cast to null.
    """
    return {
        field.name: (
            _parse_date_prefix(trim(field.name))
            if field.type == DATE
            else col(field.name).try_cast(field.type)
        )
        for field in SHEET
        if field.type != TEXT
    }


def _parse_date_prefix(text: Column) -> Column:
    return substring(text, 1, _DATE_WIDTH).try_cast(DATE)
