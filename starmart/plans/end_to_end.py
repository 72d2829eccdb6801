"""End-to-end pipelines from a folder of sheets to a validated star schema and its standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.plans.bronze import append_bronze, load_bronze
from starmart.plans.gold import refresh_gold
from starmart.plans.silver import clean_load, load_silver
from starmart.plans.successive import apply_pending_loads
from starmart.quality.validation import reconcile, validate
from starmart.reports.standard import STANDARD_REPORTS
from starmart.schema import BRONZE, SILVER, Table
from starmart.sources.sheets import read_lines, reject_hidden_sheets
from starmart.sources.warehouse import Warehouse


def refresh_warehouse(warehouse: Warehouse, sheet_folder: str) -> None:
    """Fully refresh all three layers from the sheets in a folder, then publish checks and reports."""
    refresh_layers(warehouse, sheet_folder)
    publish_reports(warehouse)


def refresh_layers(warehouse: Warehouse, sheet_folder: str) -> None:
    """Rebuild Bronze, Silver and Gold, storing each layer's rejected rows. Stops at the first failure."""
    warehouse.create()
    load_bronze(warehouse, sheet_folder, start_over=True)
    load_silver(warehouse)
    refresh_gold(warehouse, warehouse[SILVER])


def load_new_sheets(warehouse: Warehouse, sheet_folder: str) -> None:
    """Incrementally load the new sheets in a folder through all three layers."""
    reject_hidden_sheets(warehouse.spark, sheet_folder)
    carry_lines(warehouse, read_lines(warehouse.spark.read, sheet_folder))


def carry_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load complete sheets into the star schema exactly once, even if they are redelivered.

    Sheets arrive in arbitrary batches, and batching must not affect which sales are stored.
    Conflicting customers are therefore accepted and reported.
    """
    for load in append_bronze(warehouse, lines):
        clean_load(warehouse, load)
        silver = load.rows_in(warehouse.with_lineage(SILVER, load.batch))
        apply_pending_loads(
            warehouse, silver.select(*SILVER.columns), admit_conflicts=True
        )


def publish_reports(warehouse: Warehouse) -> None:
    """Write the row-count checks and the six standard reports to ``report_<name>`` tables."""
    jobs = {"validation": validate, "reconciliation": reconcile, **STANDARD_REPORTS}
    results = {f"report_{name}": job(warehouse) for name, job in jobs.items()}
    warehouse.replace(
        {Table.like(name, "Gold", df): df for name, df in results.items()}
    )
