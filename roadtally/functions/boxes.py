"""Column expressions for bounding box geometry and class labels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from roadtally.settings import DEFAULTS, Settings

VEHICLE_TYPES = ("car", "truck", "unknown")


def centre_columns() -> list[Column]:
    """Return the centre ``cx`` and ``cy`` of the bounding box ``x, y, w, h``, truncated toward zero."""
    return [expr("int(x + w / 2) AS cx"), expr("int(y + h / 2) AS cy")]


def vehicle_type(class_id: Column, settings: Settings = DEFAULTS) -> Column:
    return (
        when(class_id == settings.car_class, "car")
        .when(class_id == settings.truck_class, "truck")
        .otherwise("unknown")
    )
