"""Suggest the intended warehouse for forecast names that match no productivity row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.text import normalize_name
from fleetwright.operators.common.joins import lookup_join
from fleetwright.operators.common.spelling import find_fuzzy_matches
from fleetwright.sources.scratch import materialize


def suggest_names(forecast: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return each unmatched name with its closest ``utilization`` name within two edits and the candidate count.

    Case and separators don't count as edits. Ties are broken by the lexicographically smallest name.
    """
    all_names = forecast.select("warehouse", F.lit(False).alias("listed")).unionByName(
        utilization.select("warehouse", F.lit(True).alias("listed"))
    )
    names = all_names.dropna().groupBy("warehouse").agg(F.max("listed").alias("listed"))
    names = materialize(
        names.withColumn("text", normalize_name(F.col("warehouse"))), "warehouse-names"
    )
    unmatched = names.filter(~F.col("listed"))
    references = names.filter("listed")

    fuzzy_matches = find_fuzzy_matches(
        unmatched.select("text").distinct(), references.select("text").distinct()
    )
    spellings = references.groupBy(F.col("text").alias("match")).agg(
        F.min("warehouse").alias("suggestion"), F.count("*").alias("spellings")
    )
    suggestions = (
        lookup_join(fuzzy_matches, spellings, ["match"])
        .groupBy("text")
        .agg(
            F.min(F.struct("distance", "suggestion")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return lookup_join(unmatched, suggestions, ["text"], "left").select(
        "warehouse",
        "best.suggestion",
        "best.distance",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )
