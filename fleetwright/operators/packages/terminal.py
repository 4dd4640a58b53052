"""Derive each package's terminal time: the local timestamp at which its delivery lifecycle ended."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import statuses
from fleetwright.functions.clock import MINUTES_BEHIND_SERVER, timestamp_ntz_literal
from fleetwright.functions.rules import first_match
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.packages.histories import compute_closing_times
from fleetwright.operators.packages.snapshots import with_local_times

# From this local date on, the return time is used as the terminal time if a package has no failure time.
RETURNS_START_DATE = date(2022, 1, 1)


def with_terminal_time(
    snapshot: DataFrame,
    events: DataFrame,
    minutes_behind: Mapping[str, int] = MINUTES_BEHIND_SERVER,
) -> DataFrame:
    """Add local times, closing times and the terminal time. Joining events never duplicates snapshot rows."""
    closing_times = compute_closing_times(events, minutes_behind)
    packages = lookup_join(
        with_local_times(snapshot, minutes_behind),
        closing_times,
        ["package_id"],
        "left",
    )
    return resolve_terminal_time(packages)


def resolve_terminal_time(packages: DataFrame) -> DataFrame:
    """Add ``terminal_status`` (a nullable timestamp) and the matching ``rule_no`` from local and closing times.

    Status matching is exact and case-sensitive, so ``Delivered`` is treated as an unknown status.
    """
    status = F.col("lvl1_current_status")
    closed_at = F.col("closed_updated")
    delivered_at = F.col("delivered_date")
    failed_at = F.col("delivery_failed_updated")
    is_closed = status.isin(*statuses.CLOSING)
    failed_or_returned_at = F.coalesce(
        failed_at, "back_to_shipper", "returned_to_shipper"
    )
    timestamp_by_status = {
        statuses.DELIVERED: delivered_at,
        statuses.CANCELLED: F.col("cancelled_updated"),
        statuses.DELIVERY_FAILED: failed_at,
    }
    rules = [
        *(
            (status == name, timestamp)
            for name, timestamp in timestamp_by_status.items()
        ),
        # Closing is an administrative step, so an earlier delivery or delivery failure takes precedence.
        *(
            (is_closed & (outcome_at < closed_at), outcome_at)
            for outcome_at in (delivered_at, failed_at)
        ),
        (is_closed, closed_at),
        (failed_or_returned_at < timestamp_ntz_literal(RETURNS_START_DATE), failed_at),
        (F.lit(True), failed_or_returned_at),
    ]
    rule_numbers = [
        (condition, rule_no) for rule_no, (condition, _) in enumerate(rules, start=1)
    ]
    return packages.withColumns(
        {"rule_no": first_match(rule_numbers), "terminal_status": first_match(rules)}
    )
