"""Speed limit checks and mergeable speed aggregates.

Speeds have one decimal place. Summing them as whole tenths avoids floating-point error, so averages
do not depend on partitioning or batch boundaries, and stored totals can be merged by addition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from roadtally.settings import DEFAULTS, Settings

SPEED_TOTAL_COLUMNS = ("vehicle_count", "speed_count", "speed_tenths")
TRAFFIC_TOTAL_COLUMNS = (*SPEED_TOTAL_COLUMNS, "over_limit")


def speed_limit(car_limit: Column | int, truck_limit: Column | int) -> Column:
    """Return the speed limit for the row's ``vehicle_type``, or null for types other than car and truck."""
    vehicle_type = col("vehicle_type")
    return when(vehicle_type == "car", car_limit).when(
        vehicle_type == "truck", truck_limit
    )


def is_violation(settings: Settings = DEFAULTS) -> Column:
    """Return whether ``speed`` exceeds the limit, using plain comparisons for Parquet and JDBC predicate pushdown."""
    return expr(
        f"(vehicle_type = 'car' AND speed > {settings.car_limit})"
        f" OR (vehicle_type = 'truck' AND speed > {settings.truck_limit})"
    )


def is_alert(settings: Settings = DEFAULTS) -> Column:
    return col("speed") >= settings.alert_kmh


def tenths() -> Column:
    """Return the row's ``speed`` in whole tenths of a km/h."""
    return expr("rint(speed * 10)")


def speed_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``SPEED_TOTAL_COLUMNS``."""
    return [
        count("*").alias("vehicle_count"),
        count("speed").alias("speed_count"),
        F.sum(tenths()).alias("speed_tenths"),
    ]


def traffic_aggregates(settings: Settings = DEFAULTS) -> list[Column]:
    """Return the aggregate expressions for ``TRAFFIC_TOTAL_COLUMNS``."""
    return [*speed_aggregates(), count_if(is_violation(settings)).alias("over_limit")]


def sum_aggregates(columns: tuple[str, ...]) -> list[Column]:
    """Return sum expressions that merge partial aggregates from finer-grained groups or earlier batches."""
    return [F.sum(column).alias(column) for column in columns]


def average_speed() -> Column:
    """Compute the mean speed from aggregated totals, or null if there are no speed measurements."""
    return expr("try_divide(speed_tenths, 10 * speed_count) AS average_speed")
