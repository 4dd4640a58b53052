"""Metrics on how units (packages and bags) move through the current tracking system.

The history can be heavily skewed by a test label that stations scan all day, so these operators avoid
collecting a hot key's events in a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions import labels, statuses
from fleetwright.functions.clock import fractional_seconds_between
from fleetwright.functions.rules import is_false_or_null
from fleetwright.operators.common.hot_keys import HOT_KEY_ROW_THRESHOLD, split_hot_keys
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.common.sequences import with_next_event

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def compute_status_transitions(
    history: DataFrame, hot_above: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Compute the transition count, unit count and mean duration for each pair of consecutive actions.

    Regular units are sorted and counted after one shuffle. Hot keys (units with more than ``hot_above``
    rows) are sorted within time buckets. Duplicate events count once.
    """
    # Unit codes share a prefix, so sorting by their hash is faster.
    unit_keys = ["unit_hash", "unit_code"]
    events_df = history.dropna(subset=["unit_code", "action", "create_at"]).select(
        F.xxhash64("unit_code").alias("unit_hash"),
        "unit_code",
        "create_at",
        statuses.normalize_status(F.col("action")).alias("action"),
    )
    event = F.struct("create_at", "action")
    duration_seconds = fractional_seconds_between(
        F.col("create_at"), F.col("next.create_at")
    )

    def aggregate_unit_transitions(event_pairs: DataFrame) -> DataFrame:
        return (
            event_pairs.filter(F.col("next") != event)
            .groupBy(
                *unit_keys,
                F.col("action").alias("from_action"),
                F.col("next.action").alias("to_action"),
            )
            .agg(F.count("*").alias("steps"), F.sum(duration_seconds).alias("seconds"))
        )

    regular_df, hot_df = split_hot_keys(events_df, "unit_code", hot_above)
    unit_window = Window.partitionBy(unit_keys).orderBy("create_at", "action")
    transitions_df = aggregate_unit_transitions(
        regular_df.withColumn("next", F.lead(event).over(unit_window))
    ).unionByName(
        aggregate_unit_transitions(
            with_next_event(hot_df.distinct(), "unit_code", "create_at", ["action"])
        )
    )
    return transitions_df.groupBy("from_action", "to_action").agg(
        F.sum("steps").alias("transitions"),
        F.count("*").alias("units"),
        (F.sum("seconds") / F.sum("steps")).alias("mean_seconds"),
    )


def count_delivery_attempts(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Count total and delivered packages by venture, provider and number of delivery attempts."""
    events_df = history.dropna(subset=["unit_code", "create_at"]).withColumnRenamed(
        "unit_code", "package_id"
    )
    deliveries_df = (
        events_df.filter(F.col("action") == statuses.DELIVERED)
        .groupBy("package_id")
        .agg(F.min("create_at").alias("arrived_at"))
    )
    attempts_df = events_df.filter(F.col("action") == statuses.OUT_FOR_DELIVERY).select(
        "package_id", "create_at"
    )
    attempt_counts_df = (
        lookup_join(attempts_df, deliveries_df, ["package_id"], "left")
        .filter(is_false_or_null(F.col("create_at") > F.col("arrived_at")))
        .groupBy("package_id")
        .agg(
            F.count_distinct("create_at").alias("attempts"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )
    provider = labels.shipping_provider(
        F.col("venture"), F.col("lm_3pl_name"), F.col("lm_node_name")
    )
    # Both sides are already aggregated by package, so the join needs no additional shuffle.
    carriers = F.collect_set(F.struct("venture", provider.alias("provider")))
    packages_df = snapshot.groupBy("package_id").agg(carriers.alias("carriers"))
    return (
        packages_df.join(attempt_counts_df, "package_id")
        .select("attempts", "arrived_at", F.inline("carriers"))
        .groupBy("venture", "provider", "attempts")
        .agg(F.count("*").alias("packages"), F.count("arrived_at").alias("delivered"))
    )


def estimate_active_units(history: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct units per venture for each day and for the trailing window ending on that day.

    The history is scanned once to build daily HyperLogLog sketches, which are merged for each window.
    """
    daily_sketches_df = (
        history.dropna(subset=["unit_code", "venture", "create_at"])
        .groupBy("venture", F.col("create_at").cast("date").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("unit_code"), SKETCH_BITS).alias("units"))
    )
    estimates_df = (
        daily_sketches_df.withColumn(
            "later", F.explode(F.lit(list(range(trailing_days))))
        )
        .groupBy("venture", F.date_add("day", "later").alias("event_date"))
        .agg(
            F.max(F.when(F.col("later") == 0, F.hll_sketch_estimate("units"))).alias(
                "units_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("units")).alias("units_week"),
        )
    )
    active_days_df = estimates_df.filter(F.col("units_day").isNotNull())
    return active_days_df.withColumn(
        "units_week", F.greatest("units_day", "units_week")
    )
