"""Models trained on earlier dates and applied to a holdout set of the last week.

Each model is fitted from aggregated sufficient statistics, so training doesn't iterate
over the data and the result is independent of partitioning.
"""

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, hour, lit, log1p

from roadtally.analytics.volumes import fill_missing_hours, hourly_counts
from roadtally.cluster import broadcast_if_small, materialize, materialize_with_metrics
from roadtally.functions.paths import DIRECTIONS
from roadtally.functions.speeds import is_violation
from roadtally.operators.detections import DETECTION_KEY, confident
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.scopes import KeyScope

HOLDOUT_DAYS = 7

_BOX_TERMS = ("1", "x", "y", "w", "h")
_HEIGHT_SCALE = 10  # Pixels above the height threshold per unit of log-odds.
_SATURDAY = 2  # Day offset from the Unix epoch, Thursday 1 January 1970.

# Speeding model effects as (grouping columns, record count at which the effect is shrunk by half).
_RISK_EFFECTS = (
    (["camera_id"], 3),
    (["hour"], 100),
    (["direction", "vehicle_type"], 100),
    (["camera_id", "direction"], 100),
    (["camera_id", "vehicle_type"], 100),
    (["camera_id", "hour"], 200),
)


def classify_vehicle_types(
    detections: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify the last week's detections of any class as trucks or cars from bounding box size and position.

    The baseline is the best threshold on box height. Boxes grow as they near the camera, which a linear
    discriminant corrects for using ``y``; it is used only if it outperforms the baseline on the training
    set. Both models weight the two classes equally.
    """
    is_truck = f"CASE class_id WHEN {settings.truck_class} THEN true WHEN {settings.car_class} THEN false END"
    segment_dates = segments.select("segment_id", "base_date")
    boxes = confident(
        detections, expr(f"{is_truck} AS is_truck"), *_BOX_TERMS[1:], settings=settings
    )
    # With a shuffle hash join, each task holds only its partition of the dates and the boxes need no sort.
    dated_boxes = boxes.join(segment_dates.hint("shuffle_hash"), "segment_id").drop(
        *DETECTION_KEY
    )
    dated_boxes, metrics = materialize_with_metrics(
        dated_boxes, latest=F.max("base_date").cast("string")
    )
    holdout_start = _holdout_start_date(
        metrics["latest"] and dt.date.fromisoformat(metrics["latest"])
    )
    log_odds = _fit_truck_log_odds_expr(
        dated_boxes.filter(
            f"base_date < DATE '{holdout_start}' AND is_truck IS NOT NULL"
        )
    )

    holdout = KeyScope(
        segment_dates.filter(f"base_date >= DATE '{holdout_start}'").select(
            "segment_id"
        )
    ).pick(detections)
    scored = confident(
        holdout, expr(f"1 / (1 + exp(-({log_odds}))) AS truck_score"), settings=settings
    )
    return scored.selectExpr(
        *DETECTION_KEY,
        "truck_score",
        "if(truck_score >= 0.5, 'truck', 'car') AS predicted_type",
    )


def _fit_truck_log_odds_expr(training: DataFrame) -> str:
    """Fit the height threshold and the linear discriminant, and return the better model's log-odds as SQL."""
    products_sql = ", ".join(
        f"sum(double({a}) * {b})"
        for a, b in combinations_with_replacement(_BOX_TERMS, 2)
    )
    class_sums = dict(
        training.groupBy("is_truck").agg(expr(f"array({products_sql})")).collect()
    )
    if len(class_sums) < 2:
        return "50D" if True in class_sums else "-50D"
    car_sums = np.array(class_sums[False])
    truck_sums = np.array(class_sums[True])
    discriminant = " + ".join(
        f"{weight!r}D * {term}"
        for weight, term in zip(_fit_discriminant(car_sums, truck_sums), _BOX_TERMS)
    )

    # Change in balanced accuracy from classifying a box as a truck, scaled to an integer.
    gain = f"CAST(if(is_truck, {car_sums[0]:.0f}, -{truck_sums[0]:.0f}) AS decimal(18))"
    gain_by_height = training.groupBy("h").agg(
        expr(f"sum({gain}) AS by_height"),
        expr(f"sum(if({discriminant} >= 0, {gain}, 0)) AS by_discriminant"),
    )
    best = (
        gain_by_height.withColumn(
            "from_here", F.sum("by_height").over(Window.orderBy(desc("h")))
        )
        .selectExpr(
            "min_by(h, struct(-from_here, h)) AS height",
            "sum(by_discriminant) > max(from_here) AS is_beaten",
        )
        .first()
    )
    if best.is_beaten:
        return discriminant
    # Break ties by taking the lowest threshold, just above the next smaller box height.
    prev_height = training.filter(col("h") < best.height).agg(F.max("h")).first()[0]
    return f"(h - {best.height - 0.5 if prev_height is None else prev_height + 0.5}D) / {_HEIGHT_SCALE}"


def _fit_discriminant(car_sums: np.ndarray, truck_sums: np.ndarray) -> list[float]:
    """Return the LDA weights of ``_BOX_TERMS`` for the truck log-odds, given each class's sums of products."""
    n_terms = len(_BOX_TERMS)

    def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        moments = np.zeros((n_terms, n_terms))
        rows, columns = np.triu_indices(n_terms)
        moments[rows, columns] = moments[columns, rows] = sums / sums[0]
        mean = moments[0, 1:]
        return mean, moments[1:, 1:] - np.outer(mean, mean)

    (car_mean, car_cov), (truck_mean, truck_cov) = map(
        mean_and_covariance, (car_sums, truck_sums)
    )
    # Add the quantization variance of integer pixels (1/12), which also keeps the matrix invertible.
    pooled_cov = (car_cov + truck_cov) / 2 + np.eye(n_terms - 1) / 12
    weights = np.linalg.solve(pooled_cov, truck_mean - car_mean)
    return [float(-weights @ (car_mean + truck_mean) / 2), *weights.tolist()]


def forecast_hourly_volume(records: DataFrame, prior_days: float = 30) -> DataFrame:
    """Forecast each camera's hourly volume for the last week and return it with the actual counts.

    The target is ln(1 + count). The prior is the camera's mean for the hour of day, scaled by a
    network-wide weekend or weekday factor for that hour. The camera's own mean for that day type
    is shrunk towards the prior, which is weighted as ``prior_days`` days of observations.
    """
    counts, hours = hourly_counts(records)
    end_day = (hours.stop - 1) // 24 + 1
    training_days = range(hours.start // 24, end_day - HOLDOUT_DAYS)
    holdout_hours = range(24 * training_days.stop, 24 * end_day)
    weekend_days = sum((day - _SATURDAY) % 7 < 2 for day in training_days)
    working_days = len(training_days) - weekend_days

    time_features = {
        "hour_of_day": expr("pmod(hour, 24)"),
        "weekend": expr(f"pmod(floor(hour / 24) - {_SATURDAY}, 7) < 2"),
    }
    training = counts.filter(col("hour") < holdout_hours.start)
    network_window = Window.partitionBy(*time_features)
    factor = (F.sum("seen").over(network_window) + prior_days) / (
        F.sum(expr("usual * days")).over(network_window) + prior_days
    )
    model = (
        training.withColumns({**time_features, "value": log1p("vehicle_count")})
        .groupBy("camera_id", "hour_of_day")
        .agg(
            expr("sum(if(weekend, value, 0)) AS resting"),
            expr("sum(if(weekend, 0, value)) AS working"),
        )
        .selectExpr(
            "camera_id",
            "hour_of_day",
            f"(resting + working) / {max(len(training_days), 1)} AS usual",
            f"stack(2, true, {weekend_days}, resting, false, {working_days}, working) AS (weekend, days, seen)",
        )
        .withColumn("factor", factor)
        .selectExpr(
            "camera_id",
            *time_features,
            f"(seen + {prior_days} * usual * factor) / (days + {prior_days}) AS level",
        )
    )
    return (
        fill_missing_hours(
            training.select("camera_id").distinct(), counts, holdout_hours
        )
        .withColumns(time_features)
        .join(model, ["camera_id", *time_features], "left")
        .selectExpr(
            "camera_id",
            "hour_start",
            "vehicle_count AS actual_count",
            "expm1(zeroifnull(level)) AS predicted_count",
        )
    )


def predict_speeding_risk(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the speeding probability of each car and truck in the last week and return it with the actual label.

    The model starts from the network-wide violation rate and adds effects sequentially. Each effect is
    the mean residual of its group, shrunk towards zero for groups with few records.
    It is fitted on at most 96 aggregated rows per camera.
    """
    feature_cols = ["camera_id", "direction", "vehicle_type", "hour"]
    latest_date = records.agg(F.max("timestamp").cast("date")).first()[0]
    is_training = expr(
        f"timestamp < TIMESTAMP_NTZ '{_holdout_start_date(latest_date)}'"
    )
    labelled = records.filter(
        f"speed IS NOT NULL AND vehicle_type IN ('car', 'truck') AND direction IN {DIRECTIONS}"
    ).withColumns({"hour": hour("timestamp"), "violated": is_violation(settings)})

    aggs = [
        count_if(is_training).alias("n"),
        count_if(is_training & col("violated")).alias("k"),
    ]
    group_counts = materialize(labelled.groupBy(feature_cols).agg(*aggs))
    base_rate = group_counts.selectExpr("try_divide(sum(k), sum(n))").first()[0]
    model = group_counts.withColumn("risk", lit(base_rate).cast("double")).filter(
        "risk IS NOT NULL"
    )
    for keys, prior_records in _RISK_EFFECTS:
        model = model.withColumn(
            "risk", col("risk") + _shrunk_residual(keys, prior_records)
        )
    risks = model.selectExpr(*feature_cols, "least(1D, greatest(0D, risk)) AS risk")
    return (
        labelled.filter(~is_training)
        .join(broadcast_if_small(risks), feature_cols)
        .selectExpr("id", "timestamp", "camera_id", "int(violated) AS violated", "risk")
    )


def _shrunk_residual(keys: list[str], prior_records: int) -> Column:
    window = Window.partitionBy(keys)
    return F.sum(expr("k - n * risk")).over(window) / (
        F.sum("n").over(window) + prior_records
    )


def _holdout_start_date(latest_date: dt.date | None) -> dt.date:
    return (latest_date or dt.date.max) - dt.timedelta(days=HOLDOUT_DAYS - 1)
