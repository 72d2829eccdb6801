"""Load a sales warehouse, or run a named query on one."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.errors import ConstraintViolation
from starmart.plans import bronze, facts, gold, history, repairs, resends, silver
from starmart.plans.compaction import compact
from starmart.plans.end_to_end import load_new_sheets, refresh_warehouse
from starmart.plans.successive import apply_pending_loads
from starmart.quality.validation import validate
from starmart.registry import GROWING_TABLES, QUERIES
from starmart.schema import CUSTOMER, SILVER
from starmart.session import start_session
from starmart.sources.sheets import archive_sheets
from starmart.sources.warehouse import Warehouse
from starmart.streaming.layers import stream_to_warehouse

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse"},
    "sheets": {"help": "folder of CSV sheets"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name from the list command",
    },
    "tables": {"help": "a warehouse, or a folder of <table>.parquet"},
    "--name": {"help": "prefix of the warehouse's two databases in the catalog"},
    "--strict": {
        "action": "store_true",
        "help": "refuse the load instead of setting rows aside",
    },
    "--skip-replays": {
        "action": "store_true",
        "help": "hold back sales that the star has already",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {"type": int, "default": 40, "help": "rows to print without --output"},
}
_WAREHOUSE_ARGS = ("warehouse", "--name")
_OUTPUT_ARGS = ("--output", "--rows")
_COMMANDS = {
    "setup": ("create the databases and tables that are absent", *_WAREHOUSE_ARGS),
    "refresh": (
        "replace all layers and the standard reports from sheets",
        *_WAREHOUSE_ARGS,
        "sheets",
    ),
    "load": (
        "carry the sheets that are new through all layers",
        *_WAREHOUSE_ARGS,
        "sheets",
    ),
    "ingest": ("replace Bronze with sheets", *_WAREHOUSE_ARGS, "sheets"),
    "clean": ("replace Silver from Bronze", *_WAREHOUSE_ARGS, "--strict"),
    "refresh-gold": ("rebuild the star from Silver", *_WAREHOUSE_ARGS, "--strict"),
    "append-gold": (
        "add Silver's pending loads to the star",
        *_WAREHOUSE_ARGS,
        "--skip-replays",
    ),
    "merge-ship-dates": (
        "mark stored sales as shipped from re-sent Silver rows",
        *_WAREHOUSE_ARGS,
    ),
    "merge-members": ("merge the members that repeat a natural key", *_WAREHOUSE_ARGS),
    "repair-keys": (
        "add missing days, and quarantine facts that do not resolve",
        *_WAREHOUSE_ARGS,
    ),
    "customer-history": (
        "record the changes of name and e-mail in Silver's loads",
        *_WAREHOUSE_ARGS,
    ),
    "compact": (
        "merge small files, and list the folders that are no longer needed",
        *_WAREHOUSE_ARGS,
    ),
    "export": ("write the star as one wide table", *_WAREHOUSE_ARGS),
    "clear-gold": ("empty the star", *_WAREHOUSE_ARGS),
    "stream": (
        "carry newly arrived sheets into the star",
        *_WAREHOUSE_ARGS,
        "sheets",
        "--every",
    ),
    "audit": ("account for every line of delivered sheets", "sheets", *_OUTPUT_ARGS),
    "query": (
        "run a named query; stored tables do not change",
        "query",
        "tables",
        *_OUTPUT_ARGS,
    ),
    "list": ("list the named queries",),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit status 1 if a load fails with a constraint violation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        _run_command(args)
    except ConstraintViolation as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (summary, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _run_command(args: argparse.Namespace) -> None:
    match args.command:
        case "list":
            for name, query in QUERIES.items():
                print(f"{name:30} {query.__doc__}")
        case "query":
            _write_or_show(QUERIES[args.query](start_session(), args.tables), args)
        case "audit":
            _write_or_show(
                bronze.audit_sheets(archive_sheets(start_session(), args.sheets)), args
            )
        case _:
            warehouse = Warehouse(start_session(), args.warehouse, args.name)
            _run_warehouse_command(warehouse, args)
            validate(warehouse).show(truncate=False)


def _run_warehouse_command(warehouse: Warehouse, args: argparse.Namespace) -> None:
    match args.command:
        case "setup":
            warehouse.create()
        case "refresh":
            refresh_warehouse(warehouse, args.sheets)
        case "load":
            load_new_sheets(warehouse, args.sheets)
        case "ingest":
            bronze.load_bronze(warehouse, args.sheets)
        case "clean":
            silver.load_silver(warehouse, strict=args.strict)
        case "refresh-gold":
            gold.refresh_gold(warehouse, warehouse[SILVER], strict=args.strict)
        case "append-gold":
            apply_pending_loads(
                warehouse, warehouse[SILVER], skip_replays=args.skip_replays
            )
        case "merge-ship-dates":
            resends.merge_ship_dates(warehouse, warehouse[SILVER])
        case "merge-members":
            repairs.merge_repeated_members(warehouse)
        case "repair-keys":
            repairs.repair_foreign_keys(warehouse)
        case "customer-history":
            history.update_customer_history(
                warehouse, warehouse[CUSTOMER], warehouse[SILVER]
            )
        case "compact":
            compact(warehouse, GROWING_TABLES)
            for table in GROWING_TABLES:
                for path in warehouse.expire(table):
                    print(f"superseded: {path}")
        case "export":
            facts.export_flat_sales(warehouse, star=warehouse)
        case "clear-gold":
            gold.clear_gold(warehouse)
        case "stream":
            stream_to_warehouse(warehouse, args.sheets, args.every).awaitTermination()


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
