"""Incremental jobs that merge one batch of input at a time into their target tables.

Each job first appends the batch's new rows to an append-only ledger. It then recomputes the target rows
for the keys in ledger batches that have not been applied yet: batch N of the table covers the ledger
up to its batch N. As a result, the output does not depend on how the input is batched, merging a batch
is idempotent, and the next run completes the work of a failed one.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadtally.analytics.reports import slot_totals
from roadtally.cluster import materialize
from roadtally.functions.speeds import TRAFFIC_TOTAL_COLUMNS, sum_aggregates
from roadtally.operators.keyed import latest_per_key
from roadtally.operators.measuring import (
    MEASURES_SCHEMA,
    TRACK_KEY,
    measure_paths,
    with_timestamp,
)
from roadtally.operators.segments import (
    ARRIVAL_ORDER,
    build_catalog_entries,
    filter_timed_segments,
)
from roadtally.plans.records import validate_and_quarantine
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.scopes import KeyScope
from roadtally.sources.tables import AppendTable, SnapshotTable, KeyedTable

_DELIVERY_SCHEMA = "segment_name string, segment_id bigint, camera_id bigint, base_date date, n_frames int, arrived_at timestamp_ntz"
_MESSAGE_SCHEMA = f"segment_id bigint, track_id bigint, message_id bigint, camera_id bigint, {MEASURES_SCHEMA}"
_SLOT_TOTALS_SCHEMA = "direction string, slot bigint, vehicle_count bigint, speed_count bigint, speed_tenths double, over_limit bigint"


def merge_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Upsert the latest delivery per segment name into ``output/catalog`` and return the catalog."""
    schema = f"{_DELIVERY_SCHEMA}, first_arrived_at timestamp_ntz, n_deliveries bigint"
    catalog = KeyedTable(
        deliveries.sparkSession, f"{output}/catalog", schema, ["segment_name"]
    )
    ledger = _append_deliveries_to_ledger(deliveries, output)
    catalog.upsert(
        build_catalog_entries(
            _get_rows_for_stale_keys(catalog, ledger, ["segment_name"])
        ),
        ledger.newest(),
    )
    return catalog.read()


def apply_deliveries(
    deliveries: DataFrame, tracks: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update ``output/records`` to hold the records of the latest readable delivery per segment name."""
    schema = f"segment_name string, segment_id bigint, track_id bigint, camera_id bigint, {MEASURES_SCHEMA}"
    table = KeyedTable(deliveries.sparkSession, f"{output}/records", schema, TRACK_KEY)
    ledger = _append_deliveries_to_ledger(
        deliveries.filter("n_frames IS NOT NULL"), output
    )
    history = _get_rows_for_stale_keys(table, ledger, ["segment_name"])
    affected_scope = KeyScope(history.select("segment_id"))

    latest = materialize(
        filter_timed_segments(
            latest_per_key(history, ["segment_name"], ARRIVAL_ORDER), settings
        )
    )
    measured = measure_paths(affected_scope.pick(tracks), settings).distinct()
    records = with_timestamp(
        measured, latest.select("segment_id", "start_ts", "segment_name"), settings
    )
    table.replace(affected_scope, records, ledger.newest())
    return table.read()


def merge_corrections(queue: DataFrame, output: str) -> DataFrame:
    """Upsert the latest valid message per track into ``output/records`` and return the table."""
    table = KeyedTable(
        queue.sparkSession,
        f"{output}/records",
        f"{_MESSAGE_SCHEMA}, n_versions bigint",
        TRACK_KEY,
    )
    ledger = _append_messages_to_ledger(queue, output)
    versions = _get_rows_for_stale_keys(table, ledger, TRACK_KEY)
    table.upsert(
        latest_per_key(
            versions, TRACK_KEY, ["message_id"], count("*").alias("n_versions")
        ),
        ledger.newest(),
    )
    return table.read()


def build_slot_totals(
    history: DataFrame, output: str, settings: Settings = DEFAULTS
) -> None:
    """Write the initial snapshot of ``output/slot_totals`` from the fact table, unless it already exists."""
    _slot_totals_table(history.sparkSession, output).publish(
        slot_totals(history, settings), edition=0
    )


def refresh_slot_totals(
    queue: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add unprocessed messages to the stored totals and return the updated totals.

    Snapshot N of the totals covers the ledger batches before N, which keeps the two consistent.
    """
    ledger = _append_messages_to_ledger(queue, output)
    table = _slot_totals_table(queue.sparkSession, output)
    increments = slot_totals(ledger.read(since=table.newest()), settings)
    totals = (
        table.read()
        .unionByName(increments)
        .groupBy("direction", "slot")
        .agg(*sum_aggregates(TRAFFIC_TOTAL_COLUMNS))
    )
    table.publish(totals, edition=ledger.newest() + 1)
    return table.read()


def split_by_time(
    df: DataFrame, time_column: str, n_batches: int = 3
) -> list[DataFrame]:
    """Split a backlog into batches of equal duration."""
    min_ts, max_ts = df.agg(F.min(time_column), F.max(time_column)).first()
    if min_ts is None:
        return [df]
    cutoffs = [min_ts + (max_ts - min_ts) * i / n_batches for i in range(1, n_batches)]
    predicates = [
        "false",
        *(f"{time_column} < TIMESTAMP_NTZ '{cutoff}'" for cutoff in cutoffs),
        "true",
    ]
    return [
        df.filter(f"NOT ({before_start}) AND ({before_end})")
        for before_start, before_end in pairwise(predicates)
    ]


def _append_deliveries_to_ledger(deliveries: DataFrame, output: str) -> AppendTable:
    ledger = AppendTable(
        deliveries.sparkSession, f"{output}/deliveries", _DELIVERY_SCHEMA
    )
    ledger.append_unseen(deliveries, ["segment_id"])
    return ledger


def _append_messages_to_ledger(queue: DataFrame, output: str) -> AppendTable:
    ledger = AppendTable(queue.sparkSession, f"{output}/messages", _MESSAGE_SCHEMA)
    ledger.append_unseen(validate_and_quarantine(queue, output), ["message_id"])
    return ledger


def _get_rows_for_stale_keys(
    table: KeyedTable, ledger: AppendTable, keys: list[str]
) -> DataFrame:
    """Return the full ledger history of every key that appears in a batch not yet applied to the table."""
    if not table.batches():
        return ledger.read()
    return KeyScope(ledger.read(since=table.newest() + 1).select(keys)).pick(
        ledger.read()
    )


def _slot_totals_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/slot_totals", _SLOT_TOTALS_SCHEMA)
