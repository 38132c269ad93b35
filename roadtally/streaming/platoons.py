"""Platoon detection: sessionize vehicles that pass a camera in close succession.

Spark's session windows either drop late records or re-emit every session with each batch. Instead, the
sessions (runs) within each clock hour are stored in a table, and a batch recomputes only the affected hours.
The few runs near an hour boundary are merged across hours into chains, each stored as a single row, so a
batch reads only the chains that overlap or adjoin its hours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, struct

from roadtally.analytics.volumes import FLOW_KEY
from roadtally.cluster import materialize
from roadtally.functions.clock import (
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
)
from roadtally.functions.speeds import (
    SPEED_TOTAL_COLUMNS,
    average_speed,
    speed_aggregates,
    sum_aggregates,
)
from roadtally.sources.scopes import KeyScope
from roadtally.sources.tables import KeyedTable
from roadtally.streaming.stream import Stream

_HOUR_KEY = ["hour", *FLOW_KEY]
_CHAIN_KEY_SCHEMA = "camera_id bigint, direction string, hour bigint, chain bigint"  # A chain's id is its start time in epoch seconds.
_RUN_SCHEMA = f"{_CHAIN_KEY_SCHEMA}, first_s bigint, last_s bigint, vehicle_count bigint, speed_count bigint, speed_tenths double"
_PLATOON_SCHEMA = f"{_CHAIN_KEY_SCHEMA}, first_seen timestamp_ntz, last_seen timestamp_ntz, vehicle_count bigint, average_speed double"


def platoons(
    records: DataFrame, output: str, max_gap_s: int = 3, min_vehicles: int = 3
) -> Stream:
    """Incrementally maintain ``output/platoons``. A late record may extend a platoon or merge two."""
    spark = records.sparkSession
    scope_keys = [*_HOUR_KEY, "chain"]
    runs_table = KeyedTable(
        spark, f"{output}/runs", _RUN_SCHEMA, [*scope_keys, "first_s", "last_s"]
    )
    platoons_table = KeyedTable(
        spark, f"{output}/platoons", _PLATOON_SCHEMA, [*scope_keys, "first_seen"]
    )
    near_boundary = expr(
        f"first_s - {max_gap_s} < hour * {SECONDS_PER_HOUR} OR last_s + {max_gap_s} >= (hour + 1) * {SECONDS_PER_HOUR}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals = _aggregate_per_second(batch_df).withColumn(
            "chain", expr("bigint(NULL)")
        )
        chains = runs_table.empty()
        if batch_id > 0:
            intervals = materialize(intervals)
            hour_scope = KeyScope(intervals.select(scope_keys))
            adjacent_chains = materialize(
                _find_adjacent_chains(
                    runs_table.read(before=batch_id),
                    intervals,
                    hour_scope.ranges("hour"),
                    max_gap_s,
                )
            )
            chains = adjacent_chains.select(runs_table.columns).distinct()
            intervals = intervals.unionByName(
                runs_table.read(hour_scope, before=batch_id)
            ).unionByName(_clip_chains_to_hours(adjacent_chains), True)
        hourly_runs = materialize(_merge_intervals(intervals, scope_keys, max_gap_s))

        merged_chains = _merge_intervals(
            hourly_runs.filter(near_boundary).unionByName(chains), FLOW_KEY, max_gap_s
        )
        merged_chains = merged_chains.selectExpr(
            "*", f"floor(first_s / {SECONDS_PER_HOUR}) AS hour", "first_s AS chain"
        )
        updated_runs = hourly_runs.filter(~near_boundary).unionByName(merged_chains)
        update_scope = KeyScope(
            hourly_runs.select(scope_keys).union(chains.select(scope_keys))
        )
        runs_table.replace(update_scope, updated_runs, batch_id)
        platoons_table.replace(
            update_scope,
            _with_platoon_stats(
                updated_runs.filter(col("vehicle_count") >= min_vehicles)
            ),
            batch_id,
        )

    return Stream(
        records.writeStream.foreachBatch(process_batch),
        output,
        lambda: platoons_table.read().drop("hour", "chain"),
    )


def _find_adjacent_chains(
    runs: DataFrame,
    intervals: DataFrame,
    hour_ranges: list[tuple[int, int]],
    max_gap_s: int,
) -> DataFrame:
    """Join each stored chain to every ``touched`` hour of ``intervals`` it could merge with. ``hour_ranges`` prunes the scan."""

    def overlap_condition(first_hour: int | str, last_hour: int | str) -> str:
        start = f"{first_hour} * {SECONDS_PER_HOUR}L"
        end = f"({last_hour} + 1) * {SECONDS_PER_HOUR}L"
        return f"last_s >= {start} - {max_gap_s} AND first_s < {end} + {max_gap_s}"

    candidates = runs.filter("chain IS NOT NULL").filter(
        " OR ".join(["false", *(overlap_condition(*bounds) for bounds in hour_ranges)])
    )
    affected_hours = intervals.select(
        struct(*FLOW_KEY).alias("flow"), col("hour").alias("touched")
    ).distinct()
    covered_hours_sql = f"sequence(floor((first_s - {max_gap_s}) / {SECONDS_PER_HOUR}), floor((last_s + {max_gap_s}) / {SECONDS_PER_HOUR}))"
    chain_hours = candidates.select(
        "*",
        struct(*FLOW_KEY).alias("flow"),
        explode(expr(covered_hours_sql)).alias("touched"),
    )
    return chain_hours.join(affected_hours, ["flow", "touched"])


def _clip_chains_to_hours(adjacent_chains: DataFrame) -> DataFrame:
    """Clip each chain to its ``touched`` hour and drop the totals. Runs that merge with the clipped part join the chain."""
    start = f"greatest(first_s, touched * {SECONDS_PER_HOUR})"
    end = f"least(last_s, (touched + 1) * {SECONDS_PER_HOUR} - 1)"
    clipped = adjacent_chains.selectExpr(
        *FLOW_KEY, "touched AS hour", f"{start} AS first_s", f"{end} AS last_s"
    )
    return clipped.filter("first_s <= last_s")


def _aggregate_per_second(records: DataFrame) -> DataFrame:
    """Pre-aggregate records into one-second intervals, so each flow has at most 3,600 rows per hour at any volume."""
    return (
        records.groupBy(*FLOW_KEY, to_epoch_seconds(col("timestamp")).alias("first_s"))
        .agg(*speed_aggregates())
        .selectExpr(
            "*", "first_s AS last_s", f"floor(first_s / {SECONDS_PER_HOUR}) AS hour"
        )
    )


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Merge intervals that overlap or are at most ``max_gap_s`` seconds apart, summing their totals."""
    window = Window.partitionBy(*keys).orderBy("first_s", "last_s")
    session_end = (
        F.max("last_s").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap_s
    )
    return (
        intervals.withColumn("after_gap", col("first_s") > session_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            *sum_aggregates(SPEED_TOTAL_COLUMNS),
        )
        .drop("run")
    )


def _with_platoon_stats(runs: DataFrame) -> DataFrame:
    timestamps = (
        from_epoch_seconds(col(f"{prefix}_s")).alias(f"{prefix}_seen")
        for prefix in ("first", "last")
    )
    return runs.select("*", *timestamps, average_speed())
