"""Estimate the delivery probability for each package status from a Markov chain of observed transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import statuses
from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

ITERATIONS_PER_JOB = 5


def compute_delivery_probabilities(
    transitions: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each action's probability of reaching ``delivered`` within ``iterations`` transitions.

    Transitions are weighted by ``units``. Final statuses and those with no outgoing transition are absorbing.
    """
    transitions = materialize(
        transitions.select("from_action", "to_action", "units"), "transitions"
    )
    outgoing = transitions.filter(~F.col("from_action").isin(*statuses.FINAL))
    actions = transitions.select(
        F.explode(F.array("from_action", "to_action")).alias("action")
    ).distinct()
    absorbing_states = actions.join(
        outgoing, F.col("action") == F.col("from_action"), "left_anti"
    )
    edges = outgoing.union(absorbing_states.select("action", "action", F.lit(1))).toDF(
        "action", "target", "weight"
    )
    edges = materialize(edges, "chain-steps")
    probs = edges.select(
        "action", (F.col("action") == statuses.DELIVERED).cast("double").alias("value")
    ).distinct()
    for iteration in range(1, iterations + 1):
        probs = (
            lookup_join(edges, probs.withColumnRenamed("action", "target"), ["target"])
            .groupBy("action")
            .agg(
                (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias(
                    "value"
                )
            )
        )
        if iteration % ITERATIONS_PER_JOB == 0:
            probs = materialize(probs, "chain-values")
    return probs.withColumnRenamed("value", "delivered_probability")
