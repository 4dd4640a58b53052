"""Isolate hot keys so that only their rows incur the overhead of skew handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

HOT_KEY_ROW_THRESHOLD = 100_000


def split_hot_keys(
    df: DataFrame, key: str, row_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular and hot-key rows. A non-null ``key`` is hot above ``row_threshold`` rows.

    The hot keys are materialized first, so Spark knows their size and can avoid a shuffle if there are few.
    """
    counts = df.groupBy(key).count()
    hot_keys = materialize(
        counts.filter(F.col("count") > row_threshold).select(key), "hot-keys"
    )
    return lookup_join(df, hot_keys, [key], "left_anti"), lookup_join(
        df, hot_keys, [key], "left_semi"
    )
