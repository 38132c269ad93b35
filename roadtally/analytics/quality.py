"""Data quality checks on the fact table: duplicates, invalid values and camera outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from roadtally.cluster import broadcast_if_small
from roadtally.functions.boxes import VEHICLE_TYPES
from roadtally.functions.clock import SECONDS_PER_HOUR, period_index
from roadtally.functions.paths import DIRECTIONS


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records that differ only in ``id``, keeping the smallest ``id`` and adding ``n_copies``."""
    dedup_cols = ["vehicle_type", "direction", "speed", "timestamp", "camera_id"]
    deduplicated = records.groupBy(dedup_cols).agg(
        F.min("id").alias("id"), count("*").alias("n_copies")
    )
    return deduplicated.select("id", *dedup_cols, "n_copies")


def audit_record_quality(records: DataFrame, max_kmh: float = 250) -> DataFrame:
    """Count, per camera, the records that fail each quality check and those that pass all of them."""
    failure_conditions = {
        "bad_type": f"vehicle_type IS NULL OR vehicle_type NOT IN {VEHICLE_TYPES}",
        "bad_direction": f"direction IS NULL OR direction NOT IN {DIRECTIONS}",
        "no_speed": "speed IS NULL",
        "odd_speed": f"speed <= 0 OR speed > {max_kmh}",
        "reused_id": "uses IS NOT NULL",
    }
    duplicate_ids = (
        records.groupBy("id").agg(count("*").alias("uses")).filter("uses > 1")
    )
    return (
        records.join(broadcast_if_small(duplicate_ids), "id", "left")
        .groupBy("camera_id")
        .agg(
            count("*").alias("n_records"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in failure_conditions.items()
            ),
            expr(
                f"count_if(NOT ({' OR '.join(failure_conditions.values())})) AS n_clean"
            ),
        )
    )


def find_camera_outages(
    records: DataFrame, min_gap_s: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps of at least ``min_gap_s`` between a camera's consecutive records.

    Records are bucketed into periods of that length. No such gap fits inside one period, so only each
    period's first and last timestamps are needed.
    """
    return (
        records.groupBy(
            "camera_id", period_index(col("timestamp"), min_gap_s).alias("period")
        )
        .agg(F.min("timestamp").alias("next_seen"), F.max("timestamp").alias("latest"))
        .withColumn(
            "last_seen",
            lag("latest").over(Window.partitionBy("camera_id").orderBy("period")),
        )
        .selectExpr(
            "camera_id",
            "last_seen",
            "next_seen",
            "bigint(next_seen - last_seen) AS gap_s",
        )
        .filter(col("gap_s") >= min_gap_s)
    )
