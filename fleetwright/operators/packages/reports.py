"""Delivery performance reports: success rates, failures and lead times."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions import labels
from fleetwright.functions.clock import seconds_between, timestamp_ntz_literal
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.common.percentiles import exact_percentiles

# Accuracy for ``percentile_approx``; the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_success_rollup(extract: DataFrame) -> DataFrame:
    """Roll up the success rate by venture, provider and category; ``depth`` is the number of grouping keys used."""
    keys = ["venture", "provider", "category"]
    renamed_df = extract.withColumnsRenamed(
        {"LMSP": "provider", "Shipping_Catgegory": "category"}
    )
    return (
        renamed_df.rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("packages"),
            F.sum("Delivered_Packages").alias("delivered"),
            F.avg("Delivered_Packages").alias("success_rate"),
        )
        .select("depth", *keys, "packages", "delivered", "success_rate")
    )


def compute_success_trend(dated_extracts: DataFrame) -> DataFrame:
    """Compute each station's weekly, previous-week and cumulative success rates."""
    weekly_df = dated_extracts.groupBy(
        "venture", F.col("current_lm_node_name").alias("node"), "week_start"
    ).agg(
        F.count("*").alias("packages"), F.sum("Delivered_Packages").alias("delivered")
    )
    cumulative_window = Window.partitionBy("venture", "node").orderBy(
        F.unix_date("week_start")
    )
    previous_week_window = cumulative_window.rangeBetween(-7, -7)
    success_rate = F.col("delivered") / F.col("packages")
    return weekly_df.withColumns(
        {
            "success_rate": success_rate,
            "previous_rate": F.max(success_rate).over(previous_week_window),
            "rate_to_date": F.sum("delivered").over(cumulative_window)
            / F.sum("packages").over(cumulative_window),
        }
    ).drop("delivered")


def compute_excess_failures(extract: DataFrame) -> DataFrame:
    """Compare each station's undelivered count with the count ``expected`` for its package mix.

    Raw rates are noisy for small stations and biased against those with a difficult mix, so each package
    is assigned the failure rate of its segment (venture, provider and category). ``z_score`` is the excess
    in standard deviations; values above about 3 are unlikely to be due to chance.
    """
    segment = F.struct("venture", "LMSP", "Shipping_Catgegory").alias("kind")
    package_count = F.col("packages")
    failure_rate = F.col("rate")
    station_counts_df = extract.groupBy(
        segment, F.col("current_lm_node_name").alias("node")
    ).agg(
        F.count("*").alias("packages"),
        F.count_if(F.col("Delivered_Packages") == 0).alias("undelivered"),
    )
    segment_rates_df = station_counts_df.groupBy("kind").agg(
        (F.sum("undelivered") / F.sum(package_count)).alias("rate")
    )
    expected = F.sum(package_count * failure_rate)
    variance = F.sum(package_count * failure_rate * (1 - failure_rate))
    return (
        lookup_join(station_counts_df, segment_rates_df, ["kind"])
        .groupBy("kind.venture", "node")
        .agg(
            F.sum(package_count).alias("packages"),
            F.sum("undelivered").alias("undelivered"),
            expected.alias("expected"),
            F.try_divide(F.sum("undelivered") - expected, F.sqrt(variance)).alias(
                "z_score"
            ),
        )
    )


def rank_couriers_by_failures(extract: DataFrame, top_n: int) -> DataFrame:
    """Return each station's ``top_n`` couriers by undelivered count. Spark applies the limit before the shuffle."""
    couriers_df = (
        extract.dropna(subset=["courier_name", "current_lm_node_name"])
        .groupBy("venture", F.col("current_lm_node_name").alias("node"), "courier_name")
        .agg(
            F.count("*").alias("packages"),
            F.count_if(F.col("Delivered_Packages") == 0).alias("undelivered"),
        )
        .filter(F.col("undelivered") > 0)
    )
    rank_window = Window.partitionBy("venture", "node").orderBy(
        F.desc("undelivered"), "packages", "courier_name"
    )
    rank = F.row_number().over(rank_window).alias("place")
    ranked_df = couriers_df.select(
        "venture", "node", rank, "courier_name", "packages", "undelivered"
    )
    return ranked_df.filter(F.col("place") <= top_n)


def compute_lead_time_percentiles(extract: DataFrame) -> DataFrame:
    """Compute exact order-to-delivery percentiles in seconds, by venture, provider and destination city."""
    ordered_at = F.col("order_created_at")
    delivered_at = F.col("delivered_updated")
    deliveries_df = extract.filter(
        (F.col("Delivered_Packages") == 1) & (ordered_at <= delivered_at)
    )
    percentiles_df = exact_percentiles(
        deliveries_df.withColumnRenamed("LMSP", "provider"),
        ["venture", "provider", "destination_city"],
        seconds_between(ordered_at, delivered_at),
        {"p50_seconds": 50, "p90_seconds": 90},
    )
    return percentiles_df.withColumnsRenamed(
        {"size": "packages", "mean": "mean_seconds"}
    )


def estimate_lead_times(snapshot: DataFrame) -> DataFrame:
    """Compute approximate order-to-delivery quantiles for all packages ever delivered, per carrier and overall."""
    ordered_at = F.col("order_creation_ts")
    delivered_at = F.col("lvl1_delivered_updated_ts")
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    lead_times_df = snapshot.filter(ordered_at <= delivered_at).select(
        F.col("lm_3pl_name").alias("carrier"),
        seconds_between(ordered_at, delivered_at).alias("seconds"),
    )
    rollup_df = lead_times_df.rollup("carrier").agg(
        F.when(F.grouping("carrier") == 0, "carrier").otherwise("all").alias("level"),
        F.count("*").alias("packages"),
        F.percentile_approx(
            "seconds", list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return rollup_df.select("level", "carrier", "packages", *estimates)


def compute_on_time_rates(
    snapshot: DataFrame, cutoff_date: date, promised_days: Iterable[int]
) -> DataFrame:
    """Compute the on-time delivery rate per venture, provider and promised number of days.

    Lead times are biased low because they exclude failed and pending deliveries. Here a package is ``due``
    if its deadline is at or before the start of ``cutoff_date`` in server time, regardless of outcome.
    A package with multiple rows counts once, using its earliest timestamps.
    """
    provider = labels.shipping_provider(
        F.col("venture"), F.col("lm_3pl_name"), F.col("lm_node_name")
    )
    packages_df = snapshot.groupBy(
        "package_id", "venture", provider.alias("provider")
    ).agg(
        F.min("order_creation_ts").alias("ordered"),
        F.min("lvl1_delivered_updated_ts").alias("delivered"),
    )

    def count_due_and_on_time(days: int) -> Column:
        deadline = F.col("ordered") + timedelta(days=days)
        is_due = deadline <= timestamp_ntz_literal(cutoff_date)
        is_on_time = is_due & F.col("delivered").between(F.col("ordered"), deadline)
        fields = {
            "promised_days": F.lit(days),
            "due": F.count_if(is_due),
            "kept": F.count_if(is_on_time),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return (
        packages_df.groupBy("venture", "provider")
        .agg(F.array(*map(count_due_and_on_time, promised_days)).alias("promises"))
        .select("venture", "provider", F.inline("promises"))
        .filter(F.col("due") > 0)
        .withColumn("kept_rate", F.col("kept") / F.col("due"))
    )


def find_high_failure_sellers(snapshot: DataFrame, share_threshold: float) -> DataFrame:
    """Return the sellers whose share of all failed deliveries exceeds ``share_threshold``.

    Counts are exact: partial aggregates are no larger than sketches would be, and they merge in parallel,
    whereas sketches would merge in a single task.
    """
    failures_df = snapshot.dropna(
        subset=["seller_name", "lvl1_delivery_failed_updated_ts"]
    )
    sellers_df = failures_df.groupBy("seller_name").agg(F.count("*").alias("failures"))
    return sellers_df.filter(
        F.col("failures") > sellers_df.agg(F.sum("failures")).scalar() * share_threshold
    )
