"""Helpers for building small test tables and comparing results."""

import contextlib
import datetime as dt
import io
import math
import os
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from roadtally.sources import tables
from roadtally.sources.schemas import SCHEMAS

BASE_TIME = dt.datetime(2024, 3, 4)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<struct<frame_no:int,cx:int,cy:int>>": pa.list_(
        pa.struct(dict.fromkeys(["frame_no", "cx", "cy"], pa.int32()))
    ),
}


def sample_dir(scale: str) -> str:
    """Return the directory of the sample data set at the given scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(seconds: float = 0, **kwargs: float) -> dt.datetime:
    """Return the timestamp at the given offset from ``BASE_TIME`` (Monday, 4 March 2024)."""
    return BASE_TIME + dt.timedelta(seconds=seconds, **kwargs)


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = (column.split(" ") for column in SCHEMAS[name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def write_table(path: str, name: str, rows: Iterable[tuple]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return list(result)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""

    def sort_key(row: tuple) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_match(left, right) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
            if both_doubles
            else left == right
        )

    actual, expected = (
        sorted(collect_rows(rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def encode_raw_video(frames: Iterable[np.ndarray]) -> bytes:
    return b"RAWV" + b"".join(
        struct.pack(">HH", *frame.shape[:2]) + frame.tobytes() for frame in frames
    )


def make_detection(
    segment_id: int,
    frame_no: int,
    det_idx: int,
    cx: int,
    cy: int,
    class_id: int = 2,
    score: float = 0.9,
):
    """Build a ``detections`` row with the given centre."""
    return (segment_id, frame_no, det_idx, class_id, score, cx - 20, cy - 15, 40, 30, 1)


def segment(
    segment_id: int,
    name: str = "cam-1-of-1-1-of-1.mp4",
    n_frames: int | None = 10,
    failed=None,
):
    """Build a ``segments`` row whose arrival time increases with ``segment_id``."""
    return (
        segment_id,
        name,
        BASE_TIME.date(),
        n_frames,
        failed,
        timestamp_at(segment_id),
        1,
    )


def make_path(
    *points: tuple[int, int], first_frame: int = 1
) -> list[tuple[int, int, int]]:
    return [(first_frame + i, cx, cy) for i, (cx, cy) in enumerate(points)]


def explain_plan(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


class SimulatedCrash(RuntimeError):
    """Raised to simulate an application crash between two writes."""


@contextlib.contextmanager
def crash_at(table_name: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a crash just before or after publishing to the given table, and assert that the block raises it."""
    original_publish = tables._BatchDirectory._publish

    def failing_publish(self, *args, **kwargs):
        if not self.path.endswith(f"/{table_name}"):
            return original_publish(self, *args, **kwargs)
        if after_writing:
            original_publish(self, *args, **kwargs)
        raise SimulatedCrash(f"crash at {table_name}")

    with mock.patch.object(
        tables._BatchDirectory, "_publish", failing_publish
    ), pytest.raises(Exception, match="crash at"):
        yield


def list_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


@contextlib.contextmanager
def checkpoints(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Yield a list that captures the DataFrames checkpointed within the block."""
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(rows: DataFrame) -> DataFrame:
        checkpointed_dfs.append(original_checkpoint(rows))
        return checkpointed_dfs[-1]

    with mock.patch.object(dataframe_cls, "checkpoint", checkpoint_spy):
        yield checkpointed_dfs


def estimate_bits(rows: DataFrame) -> int:
    """Return the bit length of the optimized plan's ``sizeInBytes`` estimate."""
    return int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ).bit_length()
