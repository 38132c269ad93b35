"""Speed studies and enforcement lists.

Speeds have one decimal place, so a group's histogram has at most a few thousand bins regardless of
its record count. Quantiles computed from these histograms are exact, and high-volume cameras cause
no data skew after the first aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, xxhash64

from roadtally.analytics.volumes import FLOW_KEY
from roadtally.cluster import broadcast_if_small
from roadtally.functions.clock import slot_label, slot_of_day
from roadtally.functions.speeds import is_violation, speed_limit, tenths
from roadtally.settings import DEFAULTS, Settings


def speed_quantiles(
    records: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``n_speeds`` per group and, for each percentile p, a column ``p{p}`` at rank ceil(p * n / 100)."""
    histogram = records.filter("speed IS NOT NULL").groupBy(*keys, "speed").count()
    return (
        _with_cumulative_counts(histogram, keys, "speed")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_speeds"),
            *(_quantile("speed", p).alias(f"p{p}") for p in percentiles),
        )
    )


def spot_speeds(records: DataFrame) -> DataFrame:
    """Compute the 15th, 50th and 85th percentile speeds per camera, direction and vehicle type."""
    return speed_quantiles(records, [*FLOW_KEY, "vehicle_type"], (15, 50, 85))


def speeds_by_time_of_day(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the median, 85th and 95th percentile speeds per direction and time-of-day slot."""
    records_with_slot = records.withColumn(
        "slot", slot_of_day(col("timestamp"), settings.slot_s)
    )
    return (
        speed_quantiles(records_with_slot, ["direction", "slot"], (50, 85, 95))
        .withColumn("slot", slot_label(col("slot"), settings.slot_s))
        .withColumnRenamed("slot", "time_label")
    )


def find_speed_outliers(
    records: DataFrame, max_deviations: int = 5, min_speeds: int = 20
) -> DataFrame:
    """Find records more than ``max_deviations`` median absolute deviations (MAD) from the median speed.

    The median and MAD are computed per camera and direction.
    """
    speeds = records.filter("speed IS NOT NULL").withColumn("tenths", tenths())
    deviations = (
        _with_cumulative_counts(
            speeds.groupBy(*FLOW_KEY, "tenths").count(), FLOW_KEY, "tenths"
        )
        .filter(col("total") >= min_speeds)
        .withColumn(
            "median", _quantile("tenths", 50).over(Window.partitionBy(FLOW_KEY))
        )
        .withColumn("deviation", expr("abs(tenths - median)"))
    )
    flow_stats = (
        _with_cumulative_counts(deviations, FLOW_KEY, "deviation")
        .groupBy(*FLOW_KEY, "median")
        .agg(_quantile("deviation", 50).alias("mad"))
        .filter("mad > 0")
        .toDF("site", "way", "median", "mad")
    )
    return (
        speeds.join(
            broadcast_if_small(flow_stats),
            expr("camera_id = site AND direction <=> way"),
        )
        .filter(f"abs(tenths - median) > {max_deviations} * mad")
        .selectExpr(
            "id",
            "timestamp",
            *FLOW_KEY,
            "speed",
            "median / 10 AS median_speed",
            "mad / 10 AS mad",
        )
    )


def top_speeders(
    records: DataFrame, settings: Settings = DEFAULTS, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` violations by excess speed per camera and day.

    Each task keeps only its local top N before the shuffle.
    """
    excess = (
        tenths() - 10 * speed_limit(settings.car_limit, settings.truck_limit)
    ) / 10
    rank_window = Window.partitionBy("camera_id", "record_date").orderBy(
        desc("excess"), "timestamp", "id"
    )
    return (
        records.filter(is_violation(settings))
        .withColumns({"record_date": col("timestamp").cast("date"), "excess": excess})
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "camera_id",
            "record_date",
            "place",
            "id",
            "timestamp",
            "vehicle_type",
            "speed",
            "excess",
        )
    )


def sample_violations(
    records: DataFrame, settings: Settings = DEFAULTS, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` violations per camera and vehicle type, with sampling weights.

    Rows with the smallest hashes of the record key are selected, so the sample is uniform and reproducible.
    """
    strata_cols = ["camera_id", "vehicle_type"]
    violations = records.filter(is_violation(settings))
    sample_window = Window.partitionBy(strata_cols).orderBy(
        xxhash64("id", "timestamp", lit(seed)), "id", "timestamp"
    )
    return (
        violations.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(
            violations.groupBy(strata_cols).agg(count("*").alias("n_violations")),
            strata_cols,
        )
        .select("id", "timestamp", *strata_cols, "speed", "n_violations")
        .withColumn("weight", expr(f"n_violations / least({size}, n_violations)"))
    )


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's ``total`` count and the inclusive cumulative count ``up_to``, ordered by ``value_col``."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "up_to": F.sum("count").over(running_window),
            "total": F.sum("count").over(full_window),
        }
    )


def _quantile(value_col: str, percentile: int) -> Column:
    return F.min(expr(f"if(100 * up_to >= {percentile} * total, {value_col}, NULL)"))
