"""Readers for the input tables and for the detector's class list."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    try_url_decode,
)
from pyspark.sql.types import StructType

from roadtally.sources.schemas import SCHEMAS
from roadtally.sources.tables import is_output_table, is_mutable_table, read_output


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_input_or_output(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Like ``read_input``, but ``path`` may also be another job's output table.

    For an output table, only the current rows are read, and missing schema columns are filled with nulls.
    """
    if not is_output_table(spark, path):
        return read_input(spark, name, path)
    df = read_output(spark, path)
    schema = StructType.fromDDL(SCHEMAS[name])
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    partition_columns = ["record_date"] if "record_date" in df.columns else []
    return df.withColumns(missing_columns).select(*schema.names, *partition_columns)


def stream_input(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its Parquet files, oldest first.

    Without ``files_per_batch``, each micro-batch processes all available files. The table may be partitioned
    by any of its columns, even if no partition directory exists when the stream starts.
    """
    if is_mutable_table(spark, path):
        raise ValueError(
            f"{path} revises its rows, so a stream of its files would count outdated ones"
        )
    # By default Spark skips files that are a week older than the newest.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(_to_glob_pattern(path))
    return df.select(
        [_coalesce_partition_value(column, dtype) for column, dtype in df.dtypes]
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` within a dataset directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a dataset directory."""
    return read_input(spark, name, table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a dataset directory as a stream."""
    return stream_input(spark, name, table_path(data_dir, name))


def read_class_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a detector's text file of class names, using the zero-based line number as the class id."""
    lines = split(regexp_replace("value", r"\n\z", ""), "\n")
    numbered_lines = spark.read.text(path, wholetext=True).select(posexplode(lines))
    return numbered_lines.selectExpr("bigint(pos) AS class_id", "col AS class_name")


def _coalesce_partition_value(column: str, dtype: str) -> Column:
    """Return the column's value from the file, falling back to its ``column=value`` partition directory."""
    if dtype == "binary" or "<" in dtype:
        return col(column)
    partition_pattern = rf"/{column}=([^/]+)(?:/[^/=]+=[^/]*)*/[^/]*\z"
    value = nullif(regexp_extract("_metadata.file_path", partition_pattern, 1), lit(""))
    for _ in ("as a URI", "as a folder name"):
        value = try_url_decode(replace(value, lit("+"), lit("%2B")))
    return coalesce(
        column, nullif(value, lit("__HIVE_DEFAULT_PARTITION__")).cast(dtype)
    ).alias(column)


def _to_glob_pattern(path: str) -> str:
    """Convert ``path`` to a glob so that a single file can be streamed; Spark requires a directory or a glob."""
    return re.sub(r"(^|/)([\w.=-]+)/*\Z", r"\1{\2}", path)
