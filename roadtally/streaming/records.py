"""Streaming jobs that ingest records and generate speed alerts."""

from pyspark.sql import DataFrame

from roadtally.operators.measuring import (
    RECORD_COLUMNS,
    TRACK_KEY,
    measure_paths,
    build_speed_alerts,
    with_timestamp,
)
from roadtally.operators.segments import filter_timed_segments
from roadtally.plans.records import fact_table, store_records
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.database import Database, append_records
from roadtally.streaming.stream import Stream


def stream_queue_to_records(
    queue: DataFrame, output: str, database: Database | None = None
) -> Stream:
    """Write valid, deduplicated queue messages to ``output/records`` and invalid ones to ``quarantine``.

    If ``database`` is given, each batch of records is then also appended to it with the same IDs.
    """
    records_table = fact_table(queue.sparkSession, output)

    def write_batch(messages: DataFrame, _batch_id: int) -> None:
        store_records(messages, output)
        if database:
            append_records(records_table.read(since=records_table.newest()), database)

    return Stream(
        queue.writeStream.foreachBatch(write_batch), output, records_table.read
    )


def stream_track_alerts(
    tracks: DataFrame, segments: DataFrame, output: str, settings: Settings = DEFAULTS
) -> Stream:
    """Append an alert to ``output/alerts`` as soon as a speeding track arrives.

    Deduplication runs after the speed filter, so the state store holds one key per alert, not per track.
    """
    start_times = filter_timed_segments(segments, settings).select(
        "segment_id", "start_ts"
    )
    records = with_timestamp(
        measure_paths(tracks, settings), start_times, settings
    ).select(RECORD_COLUMNS)
    alerts = build_speed_alerts(records, "track_id", settings).dropDuplicates(TRACK_KEY)
    alerts_path = f"{output}/alerts"
    writer = alerts.writeStream.format("parquet").option("path", alerts_path)
    return Stream(
        writer,
        output,
        lambda: tracks.sparkSession.read.schema(alerts.schema).parquet(alerts_path),
    )
