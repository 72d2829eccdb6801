"""A star-schema sales warehouse on Spark that loads CSV sheets through Bronze, Silver and Gold."""

from starmart.errors import ConstraintViolation
from starmart.plans.end_to_end import load_new_sheets, refresh_warehouse
from starmart.plans.gold import append_gold, refresh_gold
from starmart.plans.successive import apply_pending_loads
from starmart.session import start_session
from starmart.sources.warehouse import Warehouse, open_tables

__all__ = [
    "ConstraintViolation",
    "Warehouse",
    "append_gold",
    "apply_pending_loads",
    "load_new_sheets",
    "open_tables",
    "refresh_gold",
    "refresh_warehouse",
    "start_session",
]
