"""Helpers that apply Python functions to text columns in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from roadtally.cluster import limit_batch_size

SLICE_BYTES = 1 << 19


def slice_batch(
    batch: pa.Array | pa.RecordBatch, row_sizes: pa.Array
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch into slices whose ``row_sizes`` sum to about ``SLICE_BYTES``. Rows are never split."""
    row_sizes = row_sizes.fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def map_values(
    column: Column | str,
    func_factory: Callable[[], Callable[[pa.Array], list]],
    result_type: str,
) -> Column:
    """Map a string or binary column with an Arrow UDF. Only this column is serialised to the Python worker.

    ``func_factory`` runs once per task and returns a function that maps a slice of values to one result each.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for values in slice_batch(batch, pc.binary_length(batch)):
                yield pa.array(func(values), arrow_type)

    limit_batch_size(SparkSession.active())
    # Mark as nondeterministic, or the optimiser re-evaluates the UDF in every filter and projection that uses it.
    return arrow_udf(map_batches, spark_type).asNondeterministic()(column)


def map_texts(
    text: Column | str, func: Callable[[list[str]], list], result_type: str
) -> Column:
    """Map a text column with ``func``, which takes a list of strings and returns one result per string."""
    return map_values(
        text, lambda: lambda values: func(decode_strings(values)), result_type
    )


def flat_map_texts(
    df: DataFrame, func: Callable[[list[str], pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each ``text`` to zero or more rows. ``func`` takes texts and their record batch and returns a dict of columns."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, pc.binary_length(batch["text"])):
                yield pa.RecordBatch.from_pydict(
                    func(decode_strings(batch_slice["text"]), batch_slice), arrow_schema
                )

    limit_batch_size(df.sparkSession)
    return df.mapInArrow(flat_map_batches, spark_schema)
