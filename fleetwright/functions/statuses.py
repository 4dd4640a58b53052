"""Package lifecycle statuses, also used as the action values of tracking events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.text import trim_and_lower

SHIPPED = "shipped"
OUT_FOR_DELIVERY = "out_for_delivery"
DELIVERED = "delivered"
DELIVERY_FAILED = "delivery_failed"
RETURNING = "on_the_way_back_to_shipper"
RETURNED = "returned_to_shipper"
CLOSED = "package_closed"
CANCELLED = "package_cancelled"

IN_PROGRESS = (
    "created",
    "picked_up",
    "in_sort_center",
    SHIPPED,
    OUT_FOR_DELIVERY,
    "attempt_failed",
)
WRITTEN_OFF = ("package_scrapped", "package_damaged", "package_lost")
CLOSING = (CLOSED, *WRITTEN_OFF)
# The delivery has an outcome, so the package is included in the weekly extract.
REPORTABLE = (DELIVERED, DELIVERY_FAILED, RETURNING, RETURNED, *CLOSING)
# Terminal statuses: no further tracking events are expected.
FINAL = (DELIVERED, RETURNED, CANCELLED, *CLOSING)
ALL = (*IN_PROGRESS, *REPORTABLE, CANCELLED)


def is_reportable(status: Column) -> Column:
    """Check whether the status is included in the weekly extract. Case-insensitive; does not trim whitespace."""
    return F.lower(status).isin(*REPORTABLE)


def normalize_status(status: Column) -> Column:
    """Trim and lowercase the status. Nearly all values are already canonical and skip the conversion."""
    return F.when(status.isin(*ALL), status).otherwise(trim_and_lower(status))
