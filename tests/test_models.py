"""Tests that the models score the expected rows, beat simple baselines on held-out data and avoid data leakage."""

from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwright.models.deliveries import predict_delivery_hours, score_failure_risk
from fleetwright.models.demand import predict_demand
from fleetwright.models.outcomes import compute_delivery_probabilities
from fleetwright.models.profiles import cluster_profiles, build_day_profiles
from fleetwright.queries import predictions
from fleetwright.queries.defaults import WEEK
from fleetwright.queries.deliveries import status_transitions
from fleetwright.queries.deliveries_sql import STATUS_TRANSITIONS
from fleetwright.queries.forecasts_sql import VALID_FORECAST, VALID_TARGETS
from fleetwright.sources.tables import ORDER_FORECAST_TABLE, SNAPSHOTS_TABLE
from tests.support import (
    assert_matches_sql,
    create_df,
    group_records,
    run_sql,
    sorted_rows,
)
from tests.test_hourly_staffing import needs_by_day

TERMINAL_STATUSES = {"delivered", "returned_to_shipper"} | {
    f"package_{suffix}"
    for suffix in ("closed", "cancelled", "scrapped", "damaged", "lost")
}


def assert_same_predictions(actual_df, expected_df, *columns: str) -> None:
    actual_rows, expected_rows = (
        sorted_rows(df.select(*columns)) for df in (actual_df, expected_df)
    )
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    assert [row[-1] for row in actual_rows] == pytest.approx(
        [row[-1] for row in expected_rows], rel=1e-6
    )


def test_demand_is_predicted_for_every_hour_of_the_next_week(spark, data_dir):
    result = predictions.demand_forecast_model(spark, data_dir)
    assert_matches_sql(
        result.where(F.col("predicted_orders").between(0, 1e9)).drop(
            "predicted_orders"
        ),
        data_dir,
        f"""SELECT warehouse, forecast_date, forecast_hour, avg(forecasted_orders) AS held_out_orders
            FROM (
                SELECT warehouse, DATE '2024-01-22' + slot // 24 AS forecast_date, slot % 24 AS forecast_hour
                FROM (
                    SELECT warehouse, unnest(range(168))::INT AS slot
                    FROM (SELECT DISTINCT warehouse FROM ({VALID_FORECAST}) WHERE forecast_date <= '2024-01-21')
                )
            )
            LEFT JOIN ({VALID_FORECAST}) USING (warehouse, forecast_date, forecast_hour) GROUP BY ALL""",
    )


def test_demand_model_beats_seasonal_naive_baseline(spark, sample_dir):
    last_week = run_sql(
        sample_dir,
        f"""SELECT warehouse, forecast_date + 7 AS forecast_date, forecast_hour, avg(forecasted_orders) AS earlier
            FROM ({VALID_FORECAST}) GROUP BY ALL""",
    )
    result = predictions.demand_forecast_model(spark, sample_dir).toArrow()
    scored = result.to_pandas().merge(last_week.to_pandas()).dropna()
    model_mae, baseline_mae = (
        (scored[column] - scored.held_out_orders).abs().mean()
        for column in ("predicted_orders", "earlier")
    )
    assert model_mae <= 0.85 * baseline_mae


def test_demand_model_ignores_dates_after_cutoff(spark, sample_dir):
    forecast_df = ORDER_FORECAST_TABLE.read(spark, sample_dir)
    cutoff_date = date(2024, 1, 21)
    assert_same_predictions(
        predict_demand(forecast_df, cutoff_date),
        predict_demand(
            forecast_df.where(F.col("forecast_date") <= cutoff_date), cutoff_date
        ),
        *forecast_df.columns[:3],
        "predicted_orders",
    )


def test_backtest_evaluates_model_plan_against_held_out_needs(spark, data_dir):
    predicted = (
        predictions.demand_forecast_model(spark, data_dir)
        .toArrow()
        .sort_by("forecast_hour")
    )
    targets = group_records(run_sql(data_dir, VALID_TARGETS), "warehouse")
    expected = defaultdict(int)
    for key, rows in group_records(predicted, "warehouse", "forecast_date").items():
        if key in needs_by_day(data_dir):
            orders = np.floor([row["predicted_orders"] + 0.5 for row in rows[8:]])
            predicted_needs = sum(
                np.ceil(orders / target["productivity"]) for target in targets[key[:1]]
            ).reshape(2, 8)
            held_out_needs = np.reshape(needs_by_day(data_dir)[key][8:], (2, 8))
            plans = (
                np.ceil(needs.mean(axis=1, keepdims=True))
                for needs in (predicted_needs, held_out_needs)
            )
            expected[key[0]] += np.append(
                1,
                [
                    (plan.sum(), np.maximum(held_out_needs - plan, 0).sum())
                    for plan in plans
                ],
            )
    result = sorted_rows(predictions.demand_model_backtest(spark, data_dir))
    assert result == sorted(
        (warehouse, *metrics) for warehouse, metrics in expected.items()
    )


def test_every_open_package_has_risk_score(spark, data_dir):
    result = predictions.delivery_failure_model(spark, data_dir)
    assert_matches_sql(
        result.where(F.col("risk").between(0, 1)).drop("risk"),
        data_dir,
        """WITH outcomes AS (
               SELECT package_id, ds, CASE WHEN count(lvl1_delivery_failed_updated_ts) > 0 THEN 1
                                           WHEN count(lvl1_delivered_updated_ts) > 0 THEN 0 END AS failed
               FROM package_snapshots GROUP BY package_id, ds
           )
           SELECT a.package_id, b.failed
           FROM outcomes a LEFT JOIN outcomes b ON b.package_id = a.package_id AND b.ds = '20240121'
           WHERE a.ds = '20240114' AND a.failed IS NULL""",
    )


def test_failure_model_meets_auc_threshold(spark, sample_dir):
    scored = predictions.delivery_failure_model(spark, sample_dir).toArrow().to_pandas()
    failed_scores, delivered_scores = (
        scored.risk[scored.failed == outcome].to_numpy() for outcome in (1, 0)
    )
    assert (np.sign(failed_scores[:, None] - delivered_scores).mean() + 1) / 2 >= 0.65


def test_every_undelivered_package_has_predicted_delivery_time(spark, data_dir):
    result = predictions.delivery_time_model(spark, data_dir)
    assert_matches_sql(
        result.where(F.col("predicted_hours").between(0, 1e9)).drop("predicted_hours"),
        data_dir,
        """SELECT package_id,
                  if(arrived >= ordered, (epoch_us(arrived) - epoch_us(ordered)) / 3.6e9, NULL) AS actual_hours
           FROM (
               SELECT package_id, min(order_creation_ts) AS ordered FROM package_snapshots WHERE ds = '20240114'
               GROUP BY ALL HAVING count(order_creation_ts) = count(*) AND count(lvl1_delivered_updated_ts) = 0
           )
           LEFT JOIN (
               SELECT package_id, min(lvl1_delivered_updated_ts) AS arrived FROM package_snapshots
               WHERE ds = '20240121' GROUP BY ALL
           ) USING (package_id)""",
    )


@pytest.mark.parametrize("times_lost", [False, True])
def test_delivery_time_model_beats_median_even_with_missing_old_timestamps(
    spark, sample_dir, times_lost
):
    ((median,),) = sorted_rows(
        run_sql(
            sample_dir,
            """SELECT median(epoch(lvl1_delivered_updated_ts - order_creation_ts)) / 3600 FROM package_snapshots
               WHERE ds = '20240114' AND lvl1_delivered_updated_ts >= order_creation_ts""",
        )
    )
    delivered_ts = F.col("lvl1_delivered_updated_ts")
    is_masked = (
        F.lit(times_lost) & (F.col("ds") == "20240114") & (F.year(delivered_ts) < 2023)
    )
    snapshots_df = SNAPSHOTS_TABLE.read(spark, sample_dir).withColumn(
        "lvl1_delivered_updated_ts", F.when(~is_masked, delivered_ts)
    )
    scored = (
        predict_delivery_hours(snapshots_df, WEEK.previous)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    model_mae, baseline_mae = (
        (scored.actual_hours - predicted).abs().mean()
        for predicted in (scored.predicted_hours, median)
    )
    assert model_mae <= 0.8 * baseline_mae


@pytest.mark.parametrize(
    ("model", "column"),
    [(score_failure_risk, "risk"), (predict_delivery_hours, "predicted_hours")],
)
def test_package_models_ignore_snapshots_after_cutoff(spark, sample_dir, model, column):
    snapshots_df = SNAPSHOTS_TABLE.read(spark, sample_dir)
    history_df = snapshots_df.where(F.col("ds") <= "20240114")
    assert_same_predictions(
        model(snapshots_df, WEEK.previous),
        model(history_df, WEEK.previous),
        "package_id",
        column,
    )


def expected_probabilities(data_dir: str, iterations: int) -> dict[str, float]:
    transitions = sorted_rows(run_sql(data_dir, STATUS_TRANSITIONS))
    edges = [(source, target, units) for source, target, _, units, _ in transitions]
    probs = {
        status: float(status == "delivered") for edge in edges for status in edge[:2]
    }
    for _ in range(iterations):
        prev_probs = dict(probs)
        for status in {source for source, _, _ in edges} - TERMINAL_STATUSES:
            target_probs, weights = zip(
                *(
                    (prev_probs[target], units)
                    for source, target, units in edges
                    if source == status
                )
            )
            probs[status] = np.average(target_probs, weights=weights)
    return probs


def test_delivery_probabilities(spark, data_dir):
    result = predictions.status_outcome_probabilities(spark, data_dir)
    assert dict(sorted_rows(result)) == pytest.approx(
        expected_probabilities(data_dir, 20), rel=1e-9
    )


def test_iteration_count_is_configurable(spark, awkward_dir):
    result = compute_delivery_probabilities(
        status_transitions(spark, awkward_dir), iterations=7
    )
    assert dict(sorted_rows(result)) == pytest.approx(
        expected_probabilities(awkward_dir, 7), rel=1e-9
    )


def compute_squared_centroid_distances(
    points: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    centroids = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    return np.array(
        [
            ((point - centroids[cluster]) ** 2).sum()
            for point, cluster in zip(points, clusters)
        ]
    )


def test_clustering_reports_squared_distance_to_centroid(spark, data_dir):
    orders = group_records(
        run_sql(
            data_dir, f"SELECT * FROM ({VALID_FORECAST}) WHERE forecasted_orders > 0"
        ),
        "warehouse",
    )
    hourly_totals = [
        np.bincount(
            [row["forecast_hour"] for row in rows],
            [row["forecasted_orders"] for row in rows],
            24,
        )
        for _, rows in sorted(orders.items())
    ]
    result = sorted_rows(predictions.warehouse_profile_clusters(spark, data_dir))
    assert [row[:2] for row in result] == [
        (*key, totals.argmax()) for key, totals in zip(sorted(orders), hourly_totals)
    ]
    clusters = np.array([row[2] for row in result])
    assert set(clusters) <= {0, 1, 2, 3}
    profiles = np.array([totals / totals.sum() for totals in hourly_totals])
    assert [row[3] for row in result] == pytest.approx(
        compute_squared_centroid_distances(profiles, clusters).tolist()
    )


def cluster_orders(spark, orders: np.ndarray) -> list[tuple]:
    rows = [
        (f"{i:04d}", date(2024, 1, 8), hour, int(count))
        for (i, hour), count in np.ndenumerate(orders)
    ]
    return sorted_rows(
        cluster_profiles(
            build_day_profiles(create_df(spark, ORDER_FORECAST_TABLE, rows)), 4
        )
    )


def test_clustering_cost_is_near_brute_force_optimum(spark):
    orders = np.random.default_rng(4).integers(1, 6, (8, 24)) ** 3
    profiles = orders / orders.sum(axis=1, keepdims=True)
    min_cost = min(
        compute_squared_centroid_distances(profiles, np.array([0, *labels])).sum()
        for labels in product(range(4), repeat=7)
    )
    assert sum(row[3] for row in cluster_orders(spark, orders)) <= 1.05 * min_cost


def test_clustering_detects_rare_profiles_in_noisy_data(spark):
    peaks = np.repeat([8, 12, 19, 2], [400, 300, 200, 3])
    orders = (
        np.random.default_rng(6).integers(10, 13, (len(peaks), 24))
        + 200 * np.eye(24, dtype=int)[peaks]
    )
    assignments = {
        (peak, cluster) for _, peak, cluster, _ in cluster_orders(spark, orders)
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 4


def test_clustering_separates_small_cluster_in_highly_imbalanced_data(spark):
    peaks = np.repeat([8, 13, 18, 2], [10_000, 10_000, 10_000, 3]).tolist()
    forecast_df = create_df(
        spark,
        ORDER_FORECAST_TABLE,
        [(str(i), date(2024, 1, 8), hour, 5) for i, hour in enumerate(peaks)],
    )
    result = sorted_rows(cluster_profiles(build_day_profiles(forecast_df), 4))
    assert len({row[2] for row in result}) == 4
    assert sum(row[3] for row in result) == 0


def test_equal_profiles_share_a_cluster(spark):
    result = cluster_orders(spark, np.outer([1, 2, 3], np.arange(24)))
    assert len({row[2] for row in result}) == 1
    assert [row[3] for row in result] == pytest.approx([0, 0, 0])
