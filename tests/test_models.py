"""Compare models with simple baselines on held-out data, and estimates with exact results."""

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from roadtally import cluster
from roadtally.analytics import calibration, detector, models, profiles, speeds
from roadtally.queries.fragments import CONFIDENT_DETECTIONS_CTE, IS_VIOLATION
from roadtally.sources.inputs import load
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_detection,
    make_path,
    read_rows,
    collect_rows,
    run_sql,
    sample_dir,
    segment,
    table,
)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def data_dir(request) -> str:
    return sample_dir(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def last_week_start(timestamps: pd.Series) -> pd.Timestamp:
    return timestamps.max().normalize() - dt.timedelta(days=6)


def test_type_model_outperforms_best_height_threshold(spark, data_dir):
    sql = f"""WITH {CONFIDENT_DETECTIONS_CTE}
        SELECT confident.*, base_date::TIMESTAMP AS day FROM confident JOIN segments USING (segment_id)"""
    boxes = run_sql(sql, data_dir).to_pandas()
    is_held_out = boxes.day >= last_week_start(boxes.day)
    predictions = models.classify_vehicle_types(
        load(spark, data_dir, "detections"), load(spark, data_dir, "segments")
    )
    scored = boxes[is_held_out].merge(
        to_pandas(predictions), how="outer", validate="1:1"
    )
    assert len(scored) == is_held_out.sum() and scored.truck_score.between(0, 1).all()

    def balanced_accuracy(pdf: pd.DataFrame, predicted_truck: pd.Series) -> float:
        return (
            predicted_truck[pdf.class_id == 7].mean()
            + 1
            - predicted_truck[pdf.class_id == 2].mean()
        ) / 2

    training = boxes[~is_held_out]
    threshold = max(
        sorted(set(training.h)),
        key=lambda height: balanced_accuracy(training, training.h >= height),
    )
    baseline = balanced_accuracy(scored, scored.h >= threshold)
    assert balanced_accuracy(scored, scored.predicted_type == "truck") > baseline


def test_type_model_falls_back_to_height_threshold_when_classes_are_separable(spark):
    heights = [*((2, h) for h in range(20, 58)), *((7, h) for h in range(60, 400))]
    boxes = [
        (1, h, 0, class_id, 0.9, h % 7, h % 11, 40, h, 1) for class_id, h in heights
    ]
    boxes += [(2, h, 0, 5, 0.9, 0, 0, 40, h, 1) for h in (57, 58, 60, 100)]
    segments = [
        (i, "name", timestamp_at(days=day).date(), 500, None, timestamp_at(), 1)
        for i, day in ((1, 0), (2, 7))
    ]
    predictions = models.classify_vehicle_types(
        table(spark, "detections", boxes), table(spark, "segments", segments)
    )
    expected = [(57, "car"), (58, "truck"), (60, "truck"), (100, "truck")]
    assert_same_rows(predictions.select("frame_no", "predicted_type"), expected)


def test_type_model_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(cluster, "TASK_ROWS", 100)
    boxes = [make_detection(1, frame_no, 0, 50, 50) for frame_no in range(2000)]
    detections = table(spark, "detections", boxes + boxes[:100]).coalesce(1)
    predictions = models.classify_vehicle_types(
        detections, table(spark, "segments", [segment(1)])
    )
    partition_sizes = [
        row["count"]
        for row in predictions.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(boxes) and max(partition_sizes) < 150


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, data_dir):
    sql = "SELECT camera_id, date_trunc('hour', timestamp) AS hour FROM tracking_data"
    records = run_sql(sql, data_dir).to_pandas()
    cutoff = last_week_start(records.hour)
    hours = pd.date_range(
        records.hour.min().normalize(),
        cutoff + dt.timedelta(days=7),
        freq="h",
        inclusive="left",
    )
    counts = pd.crosstab(records.hour, records.camera_id).reindex(hours, fill_value=0)
    counts = counts.loc[:, counts[hours < cutoff].sum() > 0]
    training = np.log1p(counts[hours < cutoff])
    actual = counts[hours >= cutoff]
    baseline = np.tile(training.groupby(training.index.hour).mean(), (7, 1))

    forecast = to_pandas(
        models.forecast_hourly_volume(load(spark, data_dir, "tracking_data"))
    )
    forecast = forecast.pivot(index="hour_start", columns="camera_id")
    assert np.array_equal(forecast.actual_count, actual) and (
        forecast.predicted_count >= 0
    ).all(axis=None)

    def mean_squared_error(log_predictions) -> float:
        return np.mean((np.asarray(log_predictions) - np.log1p(actual.to_numpy())) ** 2)

    assert mean_squared_error(
        np.log1p(forecast.predicted_count)
    ) <= 1.05 * mean_squared_error(baseline)


def test_risk_model_is_no_worse_than_per_camera_base_rate(spark, data_dir):
    records = run_sql(
        f"SELECT *, {IS_VIOLATION}::INT AS label FROM tracking_data", data_dir
    ).to_pandas()
    cutoff = last_week_start(records.timestamp)
    valid_records = records.query(
        "speed.notna() and vehicle_type in ['car', 'truck'] and direction in ['inbound', 'outbound']"
    )
    training = valid_records[valid_records.timestamp < cutoff]
    held_out = valid_records[valid_records.timestamp >= cutoff]
    scored = held_out.merge(
        to_pandas(models.predict_speeding_risk(load(spark, data_dir, "tracking_data"))),
        how="outer",
    )
    assert (
        len(scored) == len(held_out)
        and (scored.violated == scored.label).all()
        and scored.risk.between(0, 1).all()
    )

    base_rates = scored.camera_id.map(
        training.groupby("camera_id").label.mean()
    ).fillna(training.label.mean())
    assert ((scored.risk - scored.label) ** 2).mean() <= (
        (base_rates - scored.label) ** 2
    ).mean()


def test_held_out_week_does_not_leak_into_training(spark, data_dirs):
    table_names = ("tracking_data", "detections", "segments")
    records, detections, segments = (
        load(spark, data_dirs["sample"], name) for name in table_names
    )
    cutoff = last_week_start(to_pandas(records).timestamp)
    is_last_week = expr(f"timestamp >= TIMESTAMP_NTZ '{cutoff}'")

    with_higher_speeds = records.withColumn(
        "speed", when(is_last_week, col("speed") + 50).otherwise(col("speed"))
    )
    assert_same_rows(
        *(
            models.predict_speeding_risk(df).drop("violated")
            for df in (records, with_higher_speeds)
        )
    )
    with_higher_volume = records.union(records.where(is_last_week))
    assert_same_rows(
        *(
            models.forecast_hourly_volume(df).drop("actual_count")
            for df in (records, with_higher_volume)
        )
    )

    predictions = collect_rows(models.classify_vehicle_types(detections, segments))
    is_held_out = col("segment_id").isin(list({row[0] for row in predictions}))
    relabelled = detections.withColumn(
        "class_id", when(is_held_out, 7).otherwise(col("class_id"))
    )
    assert_same_rows(models.classify_vehicle_types(relabelled, segments), predictions)


def test_models_handle_empty_training_set(spark):
    records = table(
        spark, "tracking_data", [(1, "car", "inbound", 99.0, timestamp_at(), 1)]
    )
    assert (
        collect_rows(models.predict_speeding_risk(records))
        == collect_rows(models.forecast_hourly_volume(records))
        == []
    )
    boxes = table(spark, "detections", [make_detection(1, 1, 0, 5, 5)])
    segments = table(spark, "segments", [segment(1)])
    assert collect_rows(
        models.classify_vehicle_types(boxes, segments).select("predicted_type")
    ) == [("car",)]


def test_each_camera_is_assigned_to_nearest_centroid(spark, data_dir):
    records = load(spark, data_dir, "tracking_data")
    clustered = profiles.cluster_camera_profiles(records)
    assignments = to_pandas(clustered).set_index("camera_id").sort_index()
    records_pdf = to_pandas(records)

    hourly_shares = pd.crosstab(
        records_pdf.camera_id, records_pdf.timestamp.dt.hour, normalize="index"
    )
    centroids = hourly_shares.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        hourly_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [
        members.min() for members in assignments.groupby("cluster_id").groups.values()
    ]
    assert len(centroids) == 4 and list(
        centroids.index[distances.argmin(axis=1)]
    ) == list(assignments.cluster_id)
    np.testing.assert_allclose(assignments.distance, distances.min(axis=1))


def test_clustering_ignores_row_order_and_groups_identical_profiles(spark, data_dirs):
    records = load(spark, data_dirs["sample"], "tracking_data")
    assert_same_rows(
        *map(
            profiles.cluster_camera_profiles, (records, records.repartition(5, "speed"))
        )
    )

    camera_hours = [(3, 1), (2, 1), (2, 1), (9, 5)]
    rows = [
        (i, "car", "inbound", 1.0, timestamp_at(hours=hour), camera)
        for i, (camera, hour) in enumerate(camera_hours)
    ]
    clustered = profiles.cluster_camera_profiles(table(spark, "tracking_data", rows))
    assert_same_rows(clustered, [(2, 2, 2, 0.0), (3, 1, 2, 0.0), (9, 1, 9, 0.0)])


def two_means(values: list[int]) -> list[tuple[float, int]]:
    values = sorted(values)
    centroids, groups = [
        values[math.ceil(len(values) * quartile / 4) - 1] for quartile in (1, 3)
    ], None
    while True:
        new_groups = [
            [
                v
                for v in values
                if (abs(v - centroids[0]) > abs(v - centroids[1])) == label
            ]
            for label in (0, 1)
        ]
        if new_groups == groups:
            return sorted(
                (float(centroid), len(group))
                for centroid, group in zip(centroids, groups)
                if group
            )
        groups = new_groups
        centroids = [
            Fraction(sum(group), len(group)) if group else centroid
            for centroid, group in zip(centroids, groups)
        ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_lane_centres_match_reference_two_means_on_deduplicated_tracks(
    spark, data_dirs, data
):
    crossings = defaultdict(dict)
    for *track_key, _, _, path, camera_id in read_rows(data_dirs[data], "tracks"):
        if len(path) >= 4 and sum(420 <= point["cy"] <= 550 for point in path) >= 2:
            direction = "inbound" if path[0]["cy"] < path[-1]["cy"] else "outbound"
            crossings[camera_id, direction][tuple(track_key)] = min(
                path, key=lambda point: abs(point["cy"] - 485)
            )["cx"]
    expected = [
        (*group_key, lane, *centre)
        for group_key, cx_by_track in crossings.items()
        for lane, centre in enumerate(two_means(list(cx_by_track.values())), 1)
    ]
    assert_same_rows(
        calibration.lane_centres(load(spark, data_dirs[data], "tracks")), expected
    )


def test_lane_centres_with_ties_and_equal_quartiles(spark):
    cases = [
        [5],
        [5, 5, 5],
        [0, 1, 2],
        [5] * 7 + [90],
        [-90] + [5] * 7,
        [0, *[5] * 6, 10],
        [-3, -2, -1],
    ]
    tracks = [
        (camera_id, track_id, "car", 9, make_path(*[(cx, 485)] * 4), camera_id)
        for camera_id, values in enumerate(cases)
        for track_id, cx in enumerate(values)
    ]
    lanes = calibration.lane_centres(table(spark, "tracks", tracks)).select(
        "camera_id", "centre_x", "n_tracks"
    )
    assert_same_rows(
        lanes,
        [
            (i, *centre)
            for i, values in enumerate(cases)
            for centre in two_means(values)
        ],
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark, data_dir
):
    detections = load(spark, data_dir, "detections")
    estimates = sorted(collect_rows(detector.estimate_distinct_positions(detections)))
    select_list = (
        "camera_id, count(DISTINCT (segment_id, frame_no)), count(DISTINCT (cx, cy))"
    )
    exact = sorted(
        collect_rows(
            run_sql(
                f"WITH {CONFIDENT_DETECTIONS_CTE} SELECT {select_list} FROM confident GROUP BY 1",
                data_dir,
            )
        )
    )
    np.testing.assert_allclose(estimates, exact, rtol=0.03)
    assert_same_rows(
        detector.estimate_distinct_positions(
            detections.union(detections).repartition(7, "score")
        ),
        estimates,
    )


def test_violation_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    spark, data_dir
):
    records = load(spark, data_dir, "tracking_data")
    ranked_sql = f"""
        SELECT id, timestamp, camera_id, vehicle_type, count(*) OVER stratum AS n_violations,
               (row_number() OVER (stratum ORDER BY timestamp, id) - 0.5) / n_violations AS place
        FROM tracking_data WHERE {IS_VIOLATION} WINDOW stratum AS (PARTITION BY camera_id, vehicle_type)"""
    violations = run_sql(ranked_sql, data_dir).to_pandas()
    sample = speeds.sample_violations(records)
    sample_pdf = to_pandas(sample).merge(violations, how="left", validate="1:1")

    strata, sample_strata = (
        pdf.groupby(["camera_id", "vehicle_type"]) for pdf in (violations, sample_pdf)
    )
    assert sample_strata.place.count().equals(strata.size().clip(upper=20))
    np.testing.assert_allclose(sample_strata.weight.sum(), strata.size())
    assert abs(sample_pdf.place.mean() - 0.5) <= 1.5 / math.sqrt(len(sample_pdf))
    assert_same_rows(speeds.sample_violations(records.repartition(5, "speed")), sample)
