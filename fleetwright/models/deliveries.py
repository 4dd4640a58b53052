"""Predict delivery failure risk and delivery time for in-progress packages.

Both models are trained only on snapshots up to that of the scored ``week``. The following week's snapshot
is used only to attach the actual outcome to each prediction, so that accuracy can be measured.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions import labels, statuses
from fleetwright.functions.clock import hours_between, timestamp_ntz_literal
from fleetwright.operators.packages.snapshots import get_snapshot
from fleetwright.sources.scratch import materialize
from fleetwright.weeks import ReportingWeek

FAILURE_FEATURES = ["stage", "payment", "origin", "carrier", "seller"]
DURATION_FEATURES = ["stage", "origin", "carrier", "shipping_type", "log_idle_days"]

# Features are hashed, so null and unseen values need no vocabulary and the models have a fixed size.
FAILURE_NUM_FEATURES = 2**16
DURATION_NUM_FEATURES = 2**9

# L2 penalties, expressed as the strength (in packages) of the prior that a feature has no effect.
FAILURE_PENALTY = 4.0
DURATION_PENALTY = 3.0

# Training stops when the loss converges within this relative tolerance, with no iteration limit.
FAILURE_TOLERANCE = 1e-4
UNLIMITED_ITERATIONS = 2**31 - 1

# A package idle for this long is assumed to be missing its final status rather than still in progress.
STALE_AFTER_DAYS = 30


def score_failure_risk(snapshots: DataFrame, week: ReportingWeek) -> DataFrame:
    """Return the failure ``risk`` and actual ``failed`` label of each package still open at the end of ``week``.

    Trains a logistic regression on completed packages, using each package's stage from the previous week
    if it was open then.
    """
    current = _build_package_features(snapshots, week)
    is_open = F.col("failed").isNull()
    previous_stages = (
        _build_package_features(snapshots, week.previous)
        .filter(is_open)
        .select("package_id", "stage")
    )
    completed = (
        current.filter(~is_open)
        .drop("stage")
        .join(previous_stages, "package_id", "left")
    )
    hasher = FeatureHasher(
        inputCols=FAILURE_FEATURES,
        outputCol="features",
        numFeatures=FAILURE_NUM_FEATURES,
    )
    scoring_df = current.filter(is_open)
    train_df = materialize(
        completed.groupBy(*FAILURE_FEATURES, "failed").count(), "failure-cases"
    )
    num_packages, num_failures = train_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("failed"))
    ).first()
    if num_packages and 0 < num_failures < num_packages:
        regression = LogisticRegression(
            labelCol="failed",
            weightCol="count",
            regParam=FAILURE_PENALTY / num_packages,
            standardization=False,
            tol=FAILURE_TOLERANCE,
            maxIter=UNLIMITED_ITERATIONS,
        )
        scoring_df = regression.fit(hasher.transform(train_df)).transform(
            hasher.transform(scoring_df)
        )
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit(((num_failures or 0) + 1) / ((num_packages or 0) + 2))
    outcomes = _build_package_features(snapshots, week.next).select(
        "package_id", "failed"
    )
    predictions = scoring_df.select("package_id", risk.alias("risk"))
    return predictions.join(outcomes, "package_id", "left").select(
        "package_id", "failed", "risk"
    )


def predict_delivery_hours(
    snapshots: DataFrame, week: ReportingWeek, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return predicted and actual order-to-delivery hours for each package undelivered at the end of ``week``.

    For an in-progress package, the prediction is its age plus the remaining time, estimated by a ridge
    regression trained on the packages in progress a week earlier. All other packages, including those
    idle for more than ``stale_after_days``, fall back to the median lead time of all deliveries.
    """
    current = _build_package_features(snapshots, week, stale_after_days)
    lead_time = hours_between(F.col("ordered_at"), F.col("delivered_at"))
    valid_lead_time = F.when(lead_time >= 0, lead_time)
    median_hours = (
        current.agg(F.percentile_approx(valid_lead_time, 0.5)).first()[0] or 0.0
    )

    previous = _build_package_features(snapshots, week.previous, stale_after_days)
    previous = previous.filter(F.col("delivered_at").isNull() & F.col("under_way"))
    remaining_hours = hours_between(
        timestamp_ntz_literal(week.previous.end), F.col("delivered_at")
    )
    # Remaining times are long-tailed. A square-root transform brings the fitted mean close to the median.
    train_df = (
        previous.drop("delivered_at")
        .join(current.select("package_id", "delivered_at"), "package_id")
        .filter(remaining_hours.between(0, stale_after_days * 24))
        .select(*DURATION_FEATURES, F.sqrt(remaining_hours).alias("label"))
    )
    undelivered = current.filter(
        F.col("always_ordered") & F.col("delivered_at").isNull()
    )
    age = hours_between(F.col("ordered_at"), timestamp_ntz_literal(week.end))
    estimate = F.when(
        F.col("under_way"), age + F.coalesce("hours_to_go", F.lit(median_hours / 2))
    ).otherwise(median_hours)
    predictions = _predict_remaining_hours(undelivered, train_df).select(
        "package_id",
        "ordered_at",
        F.greatest(estimate, F.lit(0.0)).alias("predicted_hours"),
    )
    outcomes = _build_package_features(snapshots, week.next).select(
        "package_id", "delivered_at"
    )
    return predictions.join(outcomes, "package_id", "left").select(
        "package_id", valid_lead_time.alias("actual_hours"), "predicted_hours"
    )


def _predict_remaining_hours(packages: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the predicted ``hours_to_go``, or null if the training set is empty or its labels are constant."""
    hasher = FeatureHasher(
        inputCols=DURATION_FEATURES,
        outputCol="features",
        numFeatures=DURATION_NUM_FEATURES,
    )
    train_df = materialize(train_df, "duration-examples")
    num_examples, label_stddev = train_df.agg(
        F.count("*"), F.stddev_pop("label")
    ).first()
    if not label_stddev:
        return packages.withColumn("hours_to_go", F.lit(None).cast("double"))
    regression = LinearRegression(
        regParam=DURATION_PENALTY * label_stddev / num_examples, standardization=False
    )
    model = regression.fit(hasher.transform(train_df))
    predictions = model.transform(hasher.transform(packages))
    return predictions.withColumn(
        "hours_to_go", F.greatest("prediction", F.lit(0.0)) ** 2
    )


def _build_package_features(
    snapshots: DataFrame, week: ReportingWeek, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return one row per package in the week's snapshot, with its features and its outcome to date."""
    stage = statuses.normalize_status(F.col("lvl1_current_status"))
    attributes = {
        "stage": stage,
        "payment": labels.payment_category(F.upper("payment_type")),
        "origin": F.lower("origin_type"),
        "carrier": F.col("lm_3pl_name"),
        "seller": F.col("seller_name"),
        "shipping_type": F.col("shipping_type"),
    }
    last_event_ts = F.max(
        F.greatest(
            "order_creation_ts", "lvl2_in_success_in_sort_center_ts", "lvl1_shipped_ts"
        )
    )
    idle_days = F.greatest(
        hours_between(last_event_ts, timestamp_ntz_literal(week.end)) / 24, F.lit(0.0)
    )
    has_ended = F.count_if(~stage.isin(*statuses.IN_PROGRESS)) > 0
    return (
        get_snapshot(snapshots, week.snapshot_ds)
        .groupBy("package_id")
        .agg(
            *(F.max(value).alias(name) for name, value in attributes.items()),
            F.log1p(idle_days).alias("log_idle_days"),
            (~has_ended & (idle_days <= stale_after_days)).alias("under_way"),
            F.min("order_creation_ts").alias("ordered_at"),
            F.bool_and(F.col("order_creation_ts").isNotNull()).alias("always_ordered"),
            F.min("lvl1_delivered_updated_ts").alias("delivered_at"),
            _failure_label().alias("failed"),
        )
    )


def _failure_label() -> Column:
    """Return an aggregate label: 1 if there is a failure timestamp, else 0 if a delivery timestamp, else null."""
    num_failures = F.count("lvl1_delivery_failed_updated_ts")
    num_deliveries = F.count("lvl1_delivered_updated_ts")
    return F.when(num_failures > 0, 1).when(num_deliveries > 0, 0)
