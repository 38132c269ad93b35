"""Read and write a directory of video files as a table with the ``media`` columns.

Tasks list the directory and open its files through PyArrow, so every file is included regardless of name
or size. When reading, no video data passes through Spark: ``content`` holds only the file's location. The
directory must be a URI or a path mounted on all executors.
"""

import mmap
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.cluster import materialize

_ENTRY_SCHEMA = "path string, is_folder boolean, modified_us bigint, size_bytes bigint, content string"


class MappedFile(mmap.mmap):
    """A memory-mapped file of any size, paged in on demand."""

    path: str


def read_folder(
    spark: SparkSession, directory: str, include_subdirs: bool = False
) -> DataFrame:
    """Return a snapshot of the directory's files. With ``include_subdirs``, subdirectories are listed in parallel."""
    directory = _to_absolute_path(directory)
    entries = materialize(
        _list_entries(spark.sql("SELECT '' AS path"), directory, recursive=False)
    )
    if include_subdirs:
        subdirs = (
            entries.where("is_folder")
            .select("path")
            .repartition(spark.sparkContext.defaultParallelism)
        )
        entries = entries.union(
            materialize(_list_entries(subdirs, directory, recursive=True))
        )
    modified_at = (
        timestamp_micros("modified_us").cast("timestamp_ntz").alias("modified_at")
    )
    return entries.where("NOT is_folder").select(
        "path", modified_at, "size_bytes", "content"
    )


def load_content(content: bytes | str) -> bytes | MappedFile:
    """Resolve a ``content`` value (inline bytes or a file location) to its bytes. Called from tasks.

    A file removed since the listing is read as empty. A missing parent directory raises ``FileNotFoundError``.
    """
    if not isinstance(content, str):
        return content
    filesystem, path = _resolve_filesystem(content)
    if not filesystem.get_file_info(path).size:
        if filesystem.get_file_info(os.path.dirname(path)).type == fs.FileType.NotFound:
            raise FileNotFoundError(f"this executor cannot reach {content}")
        return b""
    if not isinstance(filesystem, fs.LocalFileSystem):
        with filesystem.open_input_file(path) as file:
            return file.read()
    with open(path, "rb") as file:
        mapped_file = MappedFile(file.fileno(), 0, access=mmap.ACCESS_READ)
    mapped_file.path = path
    return mapped_file


def write_folder(files: DataFrame, directory: str) -> None:
    """Write each row's ``content`` to a file named ``path`` directly under ``directory``.

    Executors write each file to a staging subdirectory and then move it, so watchers never see partial files.
    """
    directory = _to_absolute_path(directory)

    def write_partition(rows: Iterable[Row]) -> None:
        filesystem, root = _resolve_filesystem(directory)
        staging_dir = f"{root}/unfinished-{uuid.uuid4().hex}"
        filesystem.create_dir(staging_dir)
        try:
            for name, content in rows:
                if "/" in name:
                    raise ValueError(f"{name!r} is not a plain file name")
                with filesystem.open_output_stream(
                    f"{staging_dir}/part", compression=None
                ) as file:
                    file.write(content)
                filesystem.move(f"{staging_dir}/part", f"{root}/{name}")
        finally:
            filesystem.delete_dir(staging_dir)

    files.select("path", "content").foreachPartition(write_partition)


def _is_uri(location: str) -> bool:
    return bool(re.match(r"[a-z][a-z0-9+.-]*:/", location))


def _to_absolute_path(directory: str) -> str:
    return directory.rstrip("/") if _is_uri(directory) else os.path.abspath(directory)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(location)
        if _is_uri(location)
        else (fs.LocalFileSystem(), location)
    )


def _list_entries(parents: DataFrame, directory: str, recursive: bool) -> DataFrame:
    """List the entries under each ``path`` in ``parents``. Paths are relative to ``directory``."""
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(directory)
        for batch in batches:
            for parent in batch["path"].to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{parent}", recursive=recursive)
                )
                paths = [entry.path.removeprefix(root).lstrip("/") for entry in entries]
                columns = [
                    paths,
                    [entry.type == fs.FileType.Directory for entry in entries],
                    [(entry.mtime_ns or 0) // 1000 for entry in entries],
                    [entry.size or 0 for entry in entries],
                    [
                        f"{directory}/{quote(path) if _is_uri(directory) else path}"
                        for path in paths
                    ],
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return parents.mapInArrow(list_partition, schema)
