"""Transfer idle riders to warehouses in the same city that have a shortfall in the same hour.

In each pool (city, date and hour), surpluses and shortfalls form two queues that are matched FIFO.
Warehouse days are shuffled before being exploded into hours, so most city days need no further shuffle.
One city may hold most warehouses, so skewed pools avoid a single window partition: queue positions come
from the totals of salt buckets (``lane``, a range of warehouse names), and queues are matched by section.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import excess, sum_if, floor_div
from fleetwright.operators.common.hot_keys import split_hot_keys
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.common.queues import match_fifo_queues
from fleetwright.operators.staffing.coverage import compute_hourly_coverage
from fleetwright.shifts import Skeleton
from fleetwright.sources.scratch import materialize

CITY_DAY_KEYS = ("city", "forecast_date")
SALTED_CITY_DAY_KEYS = (*CITY_DAY_KEYS, "lane")
POOL_KEYS = (*CITY_DAY_KEYS, "forecast_hour")
SECTION_KEYS = (*POOL_KEYS, "section")

# Maximum warehouse hours per salt bucket and day, and maximum riders per queue section.
CHUNK_SIZE = 2**16

# Sorting uses a few hundred bytes of task memory per warehouse hour.
HOURS_PER_TASK = 2**17


def transfer_idle_riders(
    needs: DataFrame, cities: DataFrame, skeleton: Skeleton, piece: int = CHUNK_SIZE
) -> DataFrame:
    """Return one row per hour, lender and borrower, with ``riders`` sent and the remaining shortfall (``still_short``).

    The largest surplus is matched to the largest shortfall until either runs out, with ties broken by name.
    Only shift hours are considered, and warehouses without a city are excluded.
    """
    bucket_size = max(piece // len(skeleton.hours), 1)
    salt = floor_div(F.monotonically_increasing_id(), bucket_size)
    salted_cities = materialize(
        cities.dropna(subset="city")
        .orderBy("city", "warehouse")
        .withColumn("lane", salt),
        "lanes",
    )
    daily_needs = materialize(
        lookup_join(needs, salted_cities, ["warehouse"]), "city-needs"
    )
    total_hours = daily_needs.count() * len(skeleton.hours)
    num_partitions = max(
        math.ceil(total_hours / HOURS_PER_TASK),
        needs.sparkSession.sparkContext.defaultParallelism,
    )
    regular_needs, skewed_needs = split_hot_keys(
        daily_needs.withColumn("city_day", F.struct(*CITY_DAY_KEYS)),
        "city_day",
        bucket_size,
    )

    regular_queues = _with_cumulative_gaps(
        _compute_supply_gaps(
            regular_needs.repartition(num_partitions, *CITY_DAY_KEYS), skeleton
        )
    )
    skewed_queues = _with_cumulative_gaps_salted(
        _compute_supply_gaps(
            skewed_needs.repartition(num_partitions, *SALTED_CITY_DAY_KEYS), skeleton
        ),
        num_partitions,
    )
    sections = _explode_sections(skewed_queues, piece).repartition(
        num_partitions, *SECTION_KEYS
    )
    end = F.col("end")
    return _match_transfers(
        regular_queues.withColumn("position", end), POOL_KEYS
    ).unionByName(
        _match_transfers(
            sections.withColumn(
                "position", F.least(end, (F.col("section") + 1) * piece)
            ),
            SECTION_KEYS,
        )
    )


def _compute_supply_gaps(daily_needs: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Return the shift hours where a warehouse has a surplus (``lends``) or shortfall, with its size as ``gap``."""
    coverage = compute_hourly_coverage(daily_needs, skeleton, "city", "lane")
    return coverage.filter(
        F.col("in_shift") & (F.col("need") != F.col("supply"))
    ).select(
        *POOL_KEYS,
        "lane",
        "warehouse",
        (F.col("idle") > 0).alias("lends"),
        F.greatest("idle", "shortfall").alias("gap"),
    )


def _with_cumulative_gaps(gaps: DataFrame) -> DataFrame:
    """Add each warehouse's ``end`` offset in its queue (the running total of gaps) and its pool's idle riders."""
    gap, is_lender = F.col("gap"), F.col("lends")
    queue_window = Window.partitionBy(*POOL_KEYS).orderBy(gap.desc(), "warehouse")
    running_window = queue_window.rowsBetween(Window.unboundedPreceding, 0)
    pool_window = queue_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end = F.when(is_lender, sum_if(is_lender, gap).over(running_window)).otherwise(
        sum_if(~is_lender, gap).over(running_window)
    )
    return gaps.withColumns(
        {"end": end, "pool_idle": sum_if(is_lender, gap).over(pool_window)}
    )


def _with_cumulative_gaps_salted(gaps: DataFrame, num_partitions: int) -> DataFrame:
    """Add the columns of ``_with_cumulative_gaps`` for pools salted across ``num_partitions`` partitions.

    Only the total of each block (equal gaps within a salt bucket) is shuffled. It is unioned back as a header
    row with a null warehouse, which sorts first and holds the block's offset (``ahead``). A join would shuffle all gaps.
    """
    block_keys = [*POOL_KEYS, "lends", "gap", "lane"]
    riders = F.col("riders")
    pool_window = Window.partitionBy(*POOL_KEYS)
    queue_window = Window.partitionBy(*POOL_KEYS, "lends").orderBy(
        F.desc("gap"), "lane"
    )
    block_headers = (
        gaps.groupBy(block_keys)
        .agg(F.sum("gap").alias("riders"))
        .withColumn("pool_idle", sum_if(F.col("lends"), riders).over(pool_window))
        .withColumn("ahead", F.sum(riders).over(queue_window) - riders)
        .repartition(num_partitions, *SALTED_CITY_DAY_KEYS)
    )
    running_window = (
        Window.partitionBy(block_keys)
        .orderBy("warehouse")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    queue_columns = {
        "end": F.sum(F.coalesce("ahead", "gap")).over(running_window),
        "pool_idle": F.first("pool_idle").over(running_window),
    }
    return (
        gaps.unionByName(block_headers, allowMissingColumns=True)
        .withColumns(queue_columns)
        .dropna(subset="warehouse")
    )


def _explode_sections(queues: DataFrame, piece: int) -> DataFrame:
    """Explode each warehouse into one row per queue ``section`` that its riders span."""
    gap, end = F.col("gap"), F.col("end")
    section = F.explode(
        F.sequence(floor_div(end - gap, piece), floor_div(end - 1, piece))
    )
    return queues.select(
        *POOL_KEYS,
        section.alias("section"),
        "pool_idle",
        "lends",
        gap,
        end,
        "warehouse",
    )


def _match_transfers(queues: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Match lenders to borrowers. A transfer that spans several sections is emitted only by the last one."""
    queue_entry = F.struct(
        "end", (F.col("end") - F.col("gap")).alias("start"), "warehouse"
    )
    is_lender, position, lender, borrower = map(
        F.col, ["lends", "position", "lender", "borrower"]
    )
    boundaries = queues.select(
        *partition_keys,
        position,
        "pool_idle",
        F.when(is_lender, queue_entry).alias("lender"),
        F.when(~is_lender, queue_entry).alias("borrower"),
    )
    matches = match_fifo_queues(
        boundaries, partition_keys, "lender", "borrower"
    ).dropna(subset=["lender", "borrower"])
    return matches.filter(
        (F.col("units") > 0) & (position == F.least(lender.end, borrower.end))
    ).select(
        *POOL_KEYS,
        lender.warehouse.alias("from_warehouse"),
        borrower.warehouse.alias("to_warehouse"),
        (position - F.greatest(lender.start, borrower.start)).alias("riders"),
        excess(borrower.end, F.greatest(borrower.start, "pool_idle")).alias(
            "still_short"
        ),
    )
