"""Models for shipment probability and days to ship.

Both models score every sale but are trained only on older sales. The most recent purchases are
flagged as ``held_out``, so accuracy can be evaluated on unseen data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, unix_date

from starmart.functions.dates import days_to_ship
from starmart.functions.text import normalized_columns
from starmart.models.group_means import fit_group_means
from starmart.operators.lookup import join_lookups
from starmart.operators.star import date_lookup, dimension_lookup
from starmart.schema import FACT, LOCATION
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

HOLD_OUT_DAYS = 180

_SERVICE_COLUMNS = ("priority", "channel")
# Normalized text is lowercase, so this placeholder cannot collide with a real continent.
_UNKNOWN_LOCATION = "Unknown"


def predict_days_to_ship(
    tables: Tables, hold_out_days: int = HOLD_OUT_DAYS
) -> DataFrame:
    """Predict each sale's days to ship from priority, channel and continent, alongside actuals."""
    facts = _facts_with_holdout_flag(
        tables, hold_out_days, LOCATION.id, *normalized_columns(*_SERVICE_COLUMNS)
    )
    sales = join_lookups(
        facts,
        date_lookup(tables, "ship_date", "left"),
        dimension_lookup(
            tables, LOCATION.id, *normalized_columns("continent"), how="left"
        ),
    )
    sales = sales.fillna({"continent": _UNKNOWN_LOCATION}).withColumn(
        "actual_days", days_to_ship()
    )
    model = fit_group_means(
        sales.filter("NOT held_out"), "actual_days", _SERVICE_COLUMNS, "continent"
    )
    scored = model.predict(sales, "predicted_days")
    return scored.select(FACT.id, "held_out", "actual_days", "predicted_days")


def predict_shipment(tables: Tables, hold_out_days: int = HOLD_OUT_DAYS) -> DataFrame:
    """Predict each sale's shipment probability from priority, channel and payment method."""
    facts = _facts_with_holdout_flag(
        tables, hold_out_days, *normalized_columns(*_SERVICE_COLUMNS, "payment_method")
    )
    sales = facts.withColumn("shipped", isnotnull("ship_date_id"))
    model = fit_group_means(
        sales.filter("NOT held_out"), "shipped", _SERVICE_COLUMNS, "payment_method"
    )
    scored = model.predict(sales, "ship_probability")
    return scored.select(FACT.id, "held_out", "shipped", "ship_probability")


def _facts_with_holdout_flag(
    tables: Tables, hold_out_days: int, *features: Column | str
) -> DataFrame:
    """Return facts with a known purchase date, flagging the last ``hold_out_days`` as held out."""
    facts = tables[FACT].select(FACT.id, "purchase_date_id", "ship_date_id", *features)
    dated_facts = materialize(
        join_lookups(facts, date_lookup(tables, "purchase_date")).drop(
            "purchase_date_id"
        )
    )
    day = unix_date("purchase_date")
    last_day = dated_facts.agg(F.max(day)).first()[0]
    return dated_facts.withColumn("held_out", lit(last_day) - day < hold_out_days)
