"""Efficient lookup of one batch's keys in a table that holds the full history."""

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from roadtally.cluster import BROADCAST_BYTES, BROADCAST_ROWS, prepare_join_side

_MAX_RANGES = 32
_MAX_IN_LIST_SIZE = 1024
_MAX_BLOOM_WORDS = 1 << 19


class KeyScope:
    """The set of keys affected by one batch: the distinct rows of ``keys``, computed lazily.

    Each key column's values become a predicate pushed down to the table scan. Ids and timestamps follow
    arrival order, so Parquet statistics allow older files to be skipped. The remaining rows are semi-joined
    with the keys, without a shuffle as long as the keys are small enough to broadcast.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key on all key columns, using null-safe equality."""
        join_condition = " AND ".join(
            f"{name} <=> wanted_{name}" for name in self._keys.columns
        )
        return df.filter(self._scan_filter).join(
            self._measured[0], expr(join_condition), "left_semi"
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Like ``pick``, but never shuffles ``df``. Use it to pre-filter rows that are joined with the keys later.

        If the keys are too large to broadcast, only the scan filter is applied, so non-matching rows may remain.
        """
        _, stats = self._measured
        if stats["n_rows"] <= BROADCAST_ROWS and stats["n_bytes"] <= BROADCAST_BYTES:
            return self.pick(df)
        return df.filter(self._scan_filter)

    def ranges(self, name: str) -> list[tuple[int, int]]:
        """Return a few ranges covering an integer column's keys, so one late key does not force a full history scan."""
        keys_df, stats = self._measured
        if stats[name].lowest is None:
            return []
        min_value = int(stats[name].lowest)
        max_value = int(stats[name].highest)
        key_column = f"wanted_{name}"
        if max_value - min_value < 2 * stats[name].n_values:
            return [(min_value, max_value)]
        bucket = expr(
            f"{key_column} div {(max_value - min_value) // _MAX_IN_LIST_SIZE + 1}"
        )
        bounds_df = (
            keys_df.dropna(subset=key_column)
            .groupBy(bucket)
            .agg(F.min(key_column), F.max(key_column))
        )
        buckets = sorted(row[1:] for row in bounds_df.collect())
        widest_gaps = sorted(
            range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
        )
        starts = [0, *sorted(widest_gaps[: _MAX_RANGES - 1])]
        return [
            (buckets[start][0], buckets[end - 1][1])
            for start, end in zip(starts, [*starts[1:], len(buckets)])
        ]

    @cached_property
    def _measured(self) -> tuple[DataFrame, dict]:
        # Collect the bounds as strings to avoid time zone conversion.
        stats_sql = """struct(string(min({0})) AS lowest, string(max({0})) AS highest,
                           any({0} IS NULL) AS has_null, approx_count_distinct({0}, 0.1) AS n_values)"""
        return prepare_join_side(
            self._keys.distinct().toDF(
                *(f"wanted_{name}" for name in self._keys.columns)
            ),
            **{
                name: expr(stats_sql.format(f"wanted_{name}"))
                for name in self._keys.columns
            },
        )

    @cached_property
    def _scan_filter(self) -> Column:
        keys_df, stats = self._measured
        predicate = lit(True)
        for name, dtype in self._keys.dtypes:
            min_value, max_value, has_null, _ = stats[name]
            if dtype in ("int", "bigint"):
                conditions = [
                    expr(f"{name} >= {low} AND {name} <= {high}")
                    for low, high in self.ranges(name)
                ]
            elif (
                dtype == "string"
                and min_value != max_value
                and stats["n_rows"] <= _MAX_IN_LIST_SIZE
            ):
                conditions = [
                    col(name).isin(
                        {
                            row[0]
                            for row in keys_df.select(f"wanted_{name}")
                            .dropna()
                            .collect()
                        }
                    )
                ]
            else:
                conditions = [
                    col(name).between(
                        lit(min_value).cast(dtype), lit(max_value).cast(dtype)
                    )
                ]
            predicate &= reduce(
                or_, conditions, col(name).isNull() if has_null else lit(False)
            )
        return predicate


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus rare false positives, without shuffling ``df``.

    This is a blocked Bloom filter. It has at most ``_MAX_BLOOM_WORDS`` words regardless of the number
    of keys, so it can always be broadcast.
    """
    word_index = pmod(xxhash64(key), lit(_MAX_BLOOM_WORDS))
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, hash({i}, {key}) & 63)" for i in range(4))
    )
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bit_mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        bit_mask.bitwiseAND(col("filter_bits")) == bit_mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
