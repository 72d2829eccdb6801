"""Column profiling. Each profile covers all of its columns in a single full table scan."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    translate,
    trim,
    upper,
    when,
)

from starmart.functions.conversion import (
    NOT_AVAILABLE,
    is_valid,
    parse_date,
    parse_number,
)
from starmart.functions.measures import sum_columns
from starmart.functions.text import fold
from starmart.operators.reshape import (
    fill_missing_labels,
    labelled_rows,
    aggregate_per_column,
)
from starmart.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    sketch_merge_salt,
)
from starmart.schema import (
    COMMON_DECIMAL,
    DATE,
    INTEGER,
    MONEY,
    SHEET_FIELDS,
    sheet_columns,
)


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, blank and N/A values in each text column."""
    return aggregate_per_column(
        df,
        columns,
        lambda name: {
            "null_count": count_if(isnull(name)),
            "blank_count": count_if(trim(name) == ""),
            "sentinel_count": count_if(upper(trim(name)) == NOT_AVAILABLE),
        },
    )


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, non-numeric count and numeric range of each string column."""
    parsed = df.withColumns(
        {f"{name}_number": parse_number(col(name), COMMON_DECIMAL) for name in columns}
    )
    return aggregate_per_column(
        parsed,
        columns,
        lambda name: {
            "null_count": count("*") - count(name),
            "non_numeric_count": count(name) - count(f"{name}_number"),
            "min_value": F.min(f"{name}_number"),
            "max_value": F.max(f"{name}_number"),
        },
    )


def profile_whitespace(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values with leading or trailing spaces in each column."""
    return aggregate_per_column(
        df,
        columns,
        lambda name: {
            "leading_count": count_if(col(name).startswith(" ")),
            "trailing_count": count_if(col(name).endswith(" ")),
        },
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per unmodified ``raw_value`` in each text column, including nulls."""
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("total_rows"))
    )


def cast_failures(bronze: DataFrame) -> DataFrame:
    """Find raw numbers and dates that fail to cast, and flag those that Silver repairs."""
    is_date = col("column_name").isin(sheet_columns(DATE))
    is_parseable_date = when(is_date, isnotnull(parse_date(trim("raw_value"))))
    cast_failed = ~is_parseable_date.otherwise(col("is_valid"))
    # Referencing the count stops Catalyst from pushing the predicate down to every input row.
    failures = _validate_distinct_values(bronze).filter(
        when(col("total_rows") > 0, cast_failed)
    )
    return failures.withColumnRenamed("is_valid", "repairable")


def value_formats(bronze: DataFrame) -> DataFrame:
    """Profile number and date formats by masking every digit as 9.

    The few dozen resulting rows expose patterns that are easy to miss in the full value list,
    such as a trailing period on every date.
    """
    format_mask = translate("raw_value", string.digits, "9" * len(string.digits))
    invalid_rows = F.sum(when(col("is_valid"), 0).otherwise(col("total_rows")))
    return (
        _validate_distinct_values(bronze)
        .groupBy("column_name", format_mask.alias("format"))
        .agg(
            *sum_columns("total_rows"),
            invalid_rows.alias("invalid_rows"),
            F.min("raw_value").alias("example"),
        )
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values with multiple spellings that loads normalize to the same value."""
    return (
        value_counts(df, columns)
        .groupBy("column_name", fold("raw_value").alias("folded_value"))
        .agg(
            count("raw_value").alias("spellings"),
            F.min("raw_value").alias("least_spelling"),
            *sum_columns("total_rows"),
        )
        .filter(col("spellings") > 1)
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate distinct count of each text column."""
    sketches = {
        name: {"non_null_rows": count(name), "sketch": distinct_sketch(name)}
        for name in columns
    }
    totals = (
        df.select(sketch_merge_salt(), *columns)
        .groupBy("merge_group")
        .agg(labelled_rows("column_name", sketches))
        .groupBy("column_name")
        .agg(
            *sum_columns("non_null_rows"),
            distinct_estimate("sketch").alias("approx_distinct"),
        )
    )
    return fill_missing_labels(totals, "column_name string", zip(columns))


def _validate_distinct_values(bronze: DataFrame) -> DataFrame:
    """Return distinct raw numbers and dates with an ``is_valid`` flag, parsing each only once."""
    columns = sheet_columns(INTEGER, MONEY, DATE)
    value = col("raw_value")
    validity_checks = [
        when(col("column_name") == name, is_valid(SHEET_FIELDS[name], value))
        for name in columns
    ]
    counts = value_counts(bronze, columns).filter(value.isNotNull())
    return counts.withColumn("is_valid", coalesce(*validity_checks))
