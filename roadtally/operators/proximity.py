"""A grid-based spatial join for points in image coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def radius_join(
    queries: DataFrame, targets: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Join points that share ``keys`` and are strictly less than ``radius`` apart.

    ``queries`` has ``cx, cy`` and ``targets`` has ``to_cx, to_cy``; the result adds the squared distance
    ``d2``. Points are bucketed into grid cells, and each query point is matched only against the (at most four)
    cells within its radius, so this is an equi-join even for dense frames.
    """
    cell_size = 2 * radius
    for axis in ("cx", "cy"):
        cell_bounds = (
            f"floor((bigint({axis}) + {offset}) / {cell_size})"
            for offset in (-radius, radius)
        )
        queries = queries.withColumn(
            f"{axis}_cell", expr(f"explode(sequence({', '.join(cell_bounds)}))")
        )
        targets = targets.withColumn(
            f"{axis}_cell", expr(f"floor(to_{axis} / {cell_size})")
        )
    return (
        queries.join(targets, [*keys, "cx_cell", "cy_cell"])
        .withColumn(
            "d2", expr("pow(double(cx) - to_cx, 2) + pow(double(cy) - to_cy, 2)")
        )
        .filter(f"d2 < {radius * radius}")
        .drop("cx_cell", "cy_cell")
    )
