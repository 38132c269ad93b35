"""Deduplication to the latest or earliest row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with any ``extra_aggs`` computed over all of the key's rows.

    Uses an aggregate instead of a window, so partial aggregation reduces hot keys before the shuffle.
    """
    return _select_row_per_key(df, keys, order_by, max_by, extra_aggs)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, min_by, ())


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_fn: Callable,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        select_fn(struct(*value_columns), struct(*order_by)).alias("chosen"),
        *extra_aggs
    )
    return aggregated.select(*keys, "chosen.*", *aggregated.columns[len(keys) + 1 :])
