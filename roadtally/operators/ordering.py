"""Row numbering and running aggregates that stay parallel under heavy key skew."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    expr,
    lag,
    least,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from roadtally.cluster import materialize

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


class RunningAggregate(NamedTuple):
    """A value, its aggregate function, and a function that combines two partial aggregates (either may be null)."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Add ``aggregates`` over the preceding rows with the same ``keys``, or the following rows if ``backwards``.

    The current row is excluded. Rows are ordered by ``chunk_col``, then ``order_by``. One window runs within each
    chunk and another over the per-chunk aggregates, so no task processes a whole key. Keys must not be null.
    """
    sort_order = desc if backwards else asc

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(sort_order, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    across_chunks = preceding_window(keys, [chunk_col])
    within_chunk = preceding_window([*keys, chunk_col], order_by)
    per_chunk = df.groupBy(*keys, chunk_col).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prefix_aggs = struct(
        *(
            agg.aggregate(col(name)).over(across_chunks).alias(name)
            for name, agg in aggregates.items()
        )
    )
    local_aggs = struct(
        *(
            agg.aggregate(agg.value).over(within_chunk).alias(name)
            for name, agg in aggregates.items()
        )
    )
    return (
        df.join(
            per_chunk.select(*keys, chunk_col, prefix_aggs.alias("carried")),
            [*keys, chunk_col],
        )
        .withColumn("local", local_aggs)
        .withColumns(
            {
                name: agg.combine(col(f"carried.{name}"), col(f"local.{name}"))
                for name, agg in aggregates.items()
            }
        )
        .drop("carried", "local")
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties.

    The rows are range-partitioned, sorted and materialized, so losing an executor cannot change the numbering.
    Only one count per partition is collected. Sampling the range boundaries evaluates ``df`` a second time, so
    materialize it first if it is expensive to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({output_col}, {_ROW_OFFSET_BITS}))"
    partition_sizes = dict(partitioned.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return partitioned.withColumn(
        output_col, expr(f"{offset_sql} + {output_col} % {1 << _ROW_OFFSET_BITS}")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    chunk_rows: int = 4096,
) -> DataFrame:
    """Add the preceding row with the same ``keys`` as a struct, or null for a key's first row.

    The sorted rows are split into equal-sized chunks regardless of key. Each chunk also gets
    a copy of the previous chunk's last row.
    """
    chunk_ids = f"sequence(place div {chunk_rows}, (place + 1) div {chunk_rows})"
    previous_row = lag(struct(*df.columns)).over(
        Window.partitionBy("chunk").orderBy("place")
    )
    same_key = " AND ".join(f"{output_col}.{key} <=> {key}" for key in keys)
    return (
        with_row_numbers(df, [*keys, *order_by], "place")
        .withColumn("chunk", explode(expr(chunk_ids)))
        .withColumn(output_col, previous_row)
        .filter(f"chunk = place div {chunk_rows}")
        .select(*df.columns, when(expr(same_key), col(output_col)).alias(output_col))
    )
