"""Stage new star schema rows from Silver sales. The caller is responsible for publishing them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from starmart.functions.nulls import any_null, null_reason
from starmart.operators.numbering import add_row_numbers
from starmart.plans import facts
from starmart.plans.calendar import build_calendar, find_missing_dates
from starmart.plans.dimensions import conflict_reason, resolve_members
from starmart.plans.load_log import LOAD_LOG, build_refresh_log
from starmart.quality.constraints import enforce_constraints
from starmart.schema import (
    ATTRIBUTE_DIMENSIONS,
    CALENDAR,
    CUSTOMER,
    DATE_ROLES,
    FACT,
    REQUIRED_COLUMNS,
    SHEET_COLUMNS,
    STAR,
    Dimension,
    Table,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Draft

CONFLICTING_CUSTOMERS = Table("conflicting_customers", "Gold", CUSTOMER.fields[1:])

# Sales that tie on all of these columns produce identical facts, so no tiebreaker is needed.
_SALE_ORDER = tuple(dict.fromkeys(["purchase_date", CUSTOMER.id, *SHEET_COLUMNS]))


@dataclass(frozen=True)
class StarBuilder:
    """Stages new dates, dimension members and facts in a draft, given the ``stored`` dimensions.

    Surrogate keys continue after ``last_ids``, or start at 1 for tables not in that mapping.
    """

    draft: Draft
    scratch: ScratchSpace
    stored: Tables
    last_ids: Mapping[Table, int]
    admit_conflicts: bool = False
    repeatable_ids: bool = False

    def write(self, silver: DataFrame, *, with_log: bool = False) -> None:
        """Stage the six star schema tables and rejected rows, raising on constraint violations.

        ``with_log`` also stages a load log that marks every Silver load as complete.
        """
        # Resolve customers first, as their conflicts determine which sales later steps can use.
        customers = self._members(silver.filter(~any_null(REQUIRED_COLUMNS)), CUSTOMER)
        sales = self._screen(silver, customers)
        valid_sales = sales.filter(isnull("reason"))
        aggregates = self.scratch.materialize(_aggregate_sales(sales))
        valid_aggregates = aggregates.filter("admitted")

        calendar, *resolved = run_concurrently(
            self.draft.spark,
            partial(self._write_calendar, valid_aggregates),
            *(
                partial(self._members, valid_aggregates, dim)
                for dim in ATTRIBUTE_DIMENSIONS
            ),
        )
        attribute_members = dict(zip(ATTRIBUTE_DIMENSIONS, resolved))
        members = {CUSTOMER: customers, **attribute_members}

        dated_sales = facts.with_date_ids(
            valid_sales.filter(isnotnull("purchase_date")), calendar
        )
        outputs = {
            FACT: facts.with_member_ids(dated_sales, attribute_members),
            facts.REJECTED_SALES: sales.filter(isnotnull("reason")),
            **{dim: df.filter("is_new") for dim, df in members.items()},
        }
        if self.admit_conflicts:
            outputs[CONFLICTING_CUSTOMERS] = customers.filter("is_new AND conflicting")
        if with_log:
            outputs[LOAD_LOG] = build_refresh_log(aggregates)
        self.draft.write_all(outputs)

        parent_keys = {dim: self._usable_ids(dim, df) for dim, df in members.items()}
        enforce_constraints(self.draft, STAR, {**parent_keys, CALENDAR: calendar})

    def _members(self, sales: DataFrame, dimension: Dimension) -> DataFrame:
        return resolve_members(
            sales,
            dimension,
            self.stored[dimension],
            self.last_ids.get(dimension, 0),
            self.scratch,
            admit_conflicts=self.admit_conflicts,
            repeatable_ids=self.repeatable_ids,
        )

    def _screen(self, silver: DataFrame, customers: DataFrame) -> DataFrame:
        """Return all rows with a customer id, a ``reason`` if rejected, and a sale id if a fact.

        The remaining lookups always match, so sale ids can be assigned at this stage. Numbering
        also materializes the result, so later steps avoid recomputing the customer join.
        """
        conflict = when(isnull(CUSTOMER.id), conflict_reason(CUSTOMER))
        reason = coalesce(null_reason(REQUIRED_COLUMNS), conflict)
        enriched = facts.with_member_ids(
            silver, {CUSTOMER: customers}, ~any_null(REQUIRED_COLUMNS)
        )
        return add_row_numbers(
            facts.nullify_member_columns(
                enriched.withColumn("reason", reason), CUSTOMER
            ),
            FACT.id,
            self.scratch,
            after=self.last_ids.get(FACT, 0),
            order_by=_SALE_ORDER if self.repeatable_ids else (),
            only=isnull("reason") & isnotnull("purchase_date"),
        )

    def _write_calendar(self, sales: DataFrame) -> DataFrame:
        """Stage the missing dates and return the union of existing and staged dates."""
        existing_dates = self.stored[CALENDAR]
        self.draft.write(
            CALENDAR, find_missing_dates(build_calendar(sales), existing_dates)
        )
        return existing_dates.unionByName(self.draft[CALENDAR])

    def _usable_ids(self, dimension: Dimension, members: DataFrame) -> DataFrame:
        """Return staged and matched existing ids, which scale with the load, not the dimension."""
        matched_ids = members.filter("NOT is_new").select(dimension.id).dropna()
        return matched_ids.union(self.draft[dimension].select(dimension.id))


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales in one pass for the three attribute dimensions, calendar and load log.

    Each row covers one spelling variant of a dimension's key, or one load; the other keys are null.
    ``purchase_date`` and ``ship_date`` hold the group's earliest and latest date in either role.
    """
    groups = [*(dim.text_columns for dim in ATTRIBUTE_DIMENSIONS), ["load_date_time"]]
    return (
        sales.withColumn("admitted", isnull("reason"))
        .groupingSets(
            [["admitted", *group] for group in groups], "admitted", *chain(*groups)
        )
        .agg(
            count("*").alias("uses"),
            *(
                F.min(dim.attribute).alias(dim.attribute)
                for dim in ATTRIBUTE_DIMENSIONS
            ),
            F.min(least(*DATE_ROLES)).alias("purchase_date"),
            F.max(greatest(*DATE_ROLES)).alias("ship_date"),
        )
    )
