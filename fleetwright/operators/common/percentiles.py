"""Compute exact percentiles of integer values without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 4096


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's ``size`` and ``mean``, plus one column per entry in ``percentiles``.

    Uses the nearest-rank method: the smallest value whose cumulative share reaches the percentile. Rows
    are weighted by ``weight``, and null keys form their own groups. Rows are first counted by value, then
    cumulative counts are computed across each group's value buckets and within each bucket.
    """
    # Keep the bucket non-nullable. Otherwise the join would filter its sides differently and scan ``df`` twice.
    bucket = F.zeroifnull(F.floor(F.col("value") / BUCKET_WIDTH))
    value_counts = (
        df.groupBy(F.struct(*group_keys).alias("group"), value.alias("value"))
        .agg(F.sum(F.lit(weight)).alias("count"))
        .withColumn("band", bucket)
    )
    group_window = Window.partitionBy("group")
    buckets = value_counts.groupBy("group", "band").agg(F.sum("count").alias("in_band"))
    buckets = buckets.select(
        "group",
        "band",
        (F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band")).alias(
            "below_band"
        ),
        F.sum("in_band").over(group_window).alias("size"),
    )
    cumulative_count = F.col("below_band") + F.sum("count").over(
        Window.partitionBy("group", "band").orderBy("value")
    )
    return (
        value_counts.join(buckets, ["group", "band"])
        .withColumn("reached", cumulative_count)
        .groupBy("group", "size")
        .agg(
            (
                F.sum(F.col("value").cast("double") * F.col("count")) / F.col("size")
            ).alias("mean"),
            *(
                F.min(
                    F.when(
                        F.col("reached") * 100 >= F.col("size") * percentile,
                        F.col("value"),
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
        .select("group.*", "size", "mean", *percentiles)
    )
