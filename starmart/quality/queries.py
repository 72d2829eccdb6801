"""Named profiling and data quality queries over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.quality import (
    constraints,
    duplicates,
    identity,
    profiling,
    readiness,
    validation,
)
from starmart.schema import (
    BRONZE,
    CALENDAR,
    CUSTOMER,
    DATE,
    DIMENSIONS,
    FACT,
    INTEGER,
    MONEY,
    SHEET_COLUMNS,
    SILVER,
    TEXT,
    sheet_columns,
)
from starmart.sources.warehouse import open_tables


def validation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in all eight tables, and unshipped sales in Silver and the fact table."""
    return validation.validate(open_tables(spark, data_dir))


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows after ingestion."""
    return validation.validate(open_tables(spark, data_dir), [BRONZE]).drop(
        "null_ship_dates"
    )


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows and null ship dates after cleaning."""
    return validation.validate(open_tables(spark, data_dir), [SILVER])


def validate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in each of the five dimensions after they are loaded."""
    tables = open_tables(spark, data_dir)
    return validation.validate(tables, [*DIMENSIONS, CALENDAR]).drop("null_ship_dates")


def validate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows and null ship date ids after the fact load."""
    return validation.validate(open_tables(spark, data_dir), [FACT])


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and N/A markers in Bronze's text and date columns."""
    bronze = open_tables(spark, data_dir)[BRONZE]
    return profiling.profile_text(bronze, sheet_columns(TEXT, DATE))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, non-numeric values and ranges in Bronze's numeric columns."""
    bronze = open_tables(spark, data_dir)[BRONZE]
    return profiling.profile_numbers(bronze, sheet_columns(INTEGER, MONEY))


def profile_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values with leading or trailing spaces in Silver's text columns."""
    return profiling.profile_whitespace(
        open_tables(spark, data_dir)[SILVER], sheet_columns(TEXT)
    )


def find_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze values that fail to cast without cleaning."""
    return profiling.cast_failures(open_tables(spark, data_dir)[BRONZE])


def profile_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Bronze's number and date formats, with the invalid row count for each."""
    return profiling.value_formats(open_tables(spark, data_dir)[BRONZE])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full value counts for every Bronze column to expose anomalies that sampling misses."""
    return profiling.value_counts(open_tables(spark, data_dir)[BRONZE], SHEET_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each Bronze column."""
    return profiling.estimate_cardinality(
        open_tables(spark, data_dir)[BRONZE], SHEET_COLUMNS
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural key values with multiple spellings in Silver."""
    key_columns = [name for dimension in DIMENSIONS for name in dimension.key]
    return profiling.spelling_variants(
        open_tables(spark, data_dir)[SILVER], key_columns
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the Silver columns that Gold requires."""
    return constraints.count_nulls(open_tables(spark, data_dir)[SILVER])


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze values that violate their column's length or type constraint."""
    return constraints.count_domain_violations(open_tables(spark, data_dir)[BRONZE])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness of the star schema's six primary and four natural keys."""
    return constraints.count_repeated_keys(open_tables(spark, data_dir))


def repeated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members with a duplicate natural key so they can be merged."""
    return duplicates.find_duplicate_members(open_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each of the fact table's six foreign keys."""
    return constraints.count_orphans(open_tables(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with an unresolved foreign key so they can be repaired."""
    return validation.orphan_facts(open_tables(spark, data_dir))


def find_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate Silver sales by customer, product, purchase date and price."""
    return duplicates.duplicate_sales(open_tables(spark, data_dir)[SILVER])


def doubled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that a replayed append may have duplicated."""
    return duplicates.find_duplicate_facts(open_tables(spark, data_dir)[FACT])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group existing and incoming contact numbers by shared email addresses."""
    tables = open_tables(spark, data_dir)
    return identity.identity_groups(tables[CUSTOMER], tables[SILVER])


def find_unstable_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys with conflicting attribute values in Silver."""
    return readiness.unstable_attributes(open_tables(spark, data_dir)[SILVER])


def dimension_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing dimension members whose attribute an insert-only merge leaves stale."""
    tables = open_tables(spark, data_dir)
    return readiness.attribute_drift(tables[SILVER], tables)


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contact numbers with multiple names or emails in Silver."""
    tables = open_tables(spark, data_dir)
    return readiness.customer_conflicts(tables[SILVER], tables[CUSTOMER])


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lookups that would fail against the current dimensions, per Silver load."""
    tables = open_tables(spark, data_dir)
    return readiness.unresolved_lookups(tables[SILVER], tables)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the date dimension."""
    return readiness.calendar_gaps(open_tables(spark, data_dir)[CALENDAR])
