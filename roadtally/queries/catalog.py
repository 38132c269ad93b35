"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadtally.queries import (
    detections,
    models,
    records,
    reports,
    segments,
    streams,
    studies,
    tracking,
    tracks,
    uploads,
    video,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (
        uploads,
        video,
        segments,
        detections,
        tracking,
        tracks,
        records,
        reports,
        studies,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
