"""Allocate a city's limited fleet across its warehouses to minimize the total shortfall.

Adding a rider to a warehouse reduces its shortfall by one rider-hour for each hour whose need still
exceeds supply. With the hourly needs sorted ascending, riders up to the first need therefore help in
every hour, those up to the second in all but one, and so on. Greedily filling these *tiers* across the
whole pool is optimal, and within the tier where the fleet runs out all allocations are equally good.

One city may hold most warehouses, so each pool is salted by warehouse to avoid a skewed window
partition. The fleet is split across salt buckets (``lane``) by their totals, then within each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import excess, sum_columns, floor_div
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.forecast.riders import DAY_KEY
from fleetwright.operators.staffing.coverage import compute_baseline_capacity
from fleetwright.operators.staffing.demand import slice_shift_needs, unpivot_shifts
from fleetwright.shifts import Shift, Skeleton

POOL_KEYS = ("city", "forecast_date", "start_hour")
SALT_BITS = 10


def allocate_pooled_fleet(
    needs: DataFrame, cities: DataFrame, skeleton: Skeleton, fleet_percent: int
) -> DataFrame:
    """Return one row per warehouse day and shift with the number of riders ``assigned`` to it.

    Each pool (city, date and shift) gets ``fleet_percent`` of its total baseline capacity, rounded
    down. Warehouses without a city are excluded.
    """
    skeleton.require_disjoint()
    if not 0 <= fleet_percent <= 100:
        raise ValueError(
            f"the fleet must be 0 to 100 percent of the plan, not {fleet_percent}"
        )
    num_tiers = max(shift.length for shift in skeleton)

    def build_demand_columns(shift: Shift) -> dict[str, Column]:
        padding = F.array_repeat(F.lit(0).cast("long"), num_tiers + 1 - shift.length)
        return {
            "planned": compute_baseline_capacity(shift),
            "steps": F.concat(padding, F.sort_array(slice_shift_needs(shift))),
        }

    needs_with_city = lookup_join(
        needs, cities.filter(F.col("city").isNotNull()), ["warehouse"]
    )
    salt = F.shiftrightunsigned(F.xxhash64("warehouse"), 64 - SALT_BITS)
    shift_demand = unpivot_shifts(
        needs_with_city, skeleton, build_demand_columns, keep=[*DAY_KEY, "city"]
    ).withColumn("lane", salt)
    bucket_window = Window.partitionBy(*POOL_KEYS, "lane").orderBy("warehouse")
    return (
        shift_demand.join(
            _compute_salt_bucket_shares(shift_demand, num_tiers, fleet_percent),
            [*POOL_KEYS, "lane"],
        )
        .withColumn(
            "assigned", F.get("steps", "tier") + _compute_last_tier_share(bucket_window)
        )
        .select(*DAY_KEY, "start_hour", "city", "fleet", "assigned", "pool_shortfall")
    )


def _compute_salt_bucket_shares(
    shift_demand: DataFrame, num_tiers: int, fleet_percent: int
) -> DataFrame:
    """Return, per salt bucket, the ``tier`` where its pool's fleet runs out and its ``spare`` riders in that tier."""
    step_indices = range(num_tiers + 1)
    bucket_totals = shift_demand.groupBy(*POOL_KEYS, "lane").agg(
        F.sum("planned").alias("planned"),
        F.array(*(F.sum(F.col("steps")[i]) for i in step_indices)).alias("steps"),
    )
    pool_window = Window.partitionBy(*POOL_KEYS)
    fleet = F.col("fleet")
    pool_steps = F.col("pool_steps")
    return (
        bucket_totals.withColumns(
            {
                "fleet": floor_div(
                    F.sum("planned").over(pool_window) * fleet_percent, 100
                ),
                "pool_steps": F.array(
                    *(F.sum(F.col("steps")[i]).over(pool_window) for i in step_indices)
                ),
            }
        )
        .withColumn(
            "tier",
            F.size(
                F.filter(
                    F.slice(pool_steps, 2, num_tiers - 1),
                    lambda threshold: threshold <= fleet,
                )
            ),
        )
        .withColumn("spare", fleet - F.get(pool_steps, "tier"))
        .select(
            *POOL_KEYS,
            "lane",
            "fleet",
            "tier",
            _compute_last_tier_share(pool_window.orderBy("lane")).alias("spare"),
            sum_columns(excess(pool_steps[i], fleet) for i in step_indices).alias(
                "pool_shortfall"
            ),
        )
    )


def _compute_last_tier_share(window: WindowSpec) -> Column:
    """Return a row's share of the ``spare`` riders, filling each row's last-tier capacity in window order."""
    tier_capacity = F.get("steps", F.col("tier") + 1) - F.get("steps", "tier")
    preceding_capacity = (
        F.sum(tier_capacity).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - tier_capacity
    )
    return F.least(tier_capacity, excess(F.col("spare"), preceding_capacity))
