"""Streaming ingestion of segment deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadtally.cluster import materialize
from roadtally.operators.segments import (
    POSITION_KEY,
    with_out_of_order_flag,
    with_position,
    with_status,
)
from roadtally.settings import DEFAULTS, Settings
from roadtally.sources.schemas import SCHEMAS
from roadtally.sources.scopes import KeyScope
from roadtally.sources.tables import AppendTable
from roadtally.streaming.stream import Stream

_CLASSIFIED_DELIVERY_SCHEMA = f"{SCHEMAS['segments']}, recording string, outer_part int, inner_part int, start_ts timestamp_ntz, status string"


def ingest_segments(
    segments: DataFrame, output: str, settings: Settings = DEFAULTS
) -> Stream:
    """Append each delivery to ``output/accepted`` or, with its status, to ``output/rejects``.

    The accepted table also serves as deduplication state, so a redelivered segment is
    detected after any delay. The job's result is the union of both tables.
    """
    accepted_table = AppendTable(
        segments.sparkSession,
        f"{output}/accepted",
        f"{_CLASSIFIED_DELIVERY_SCHEMA}, out_of_order boolean",
        POSITION_KEY,
    )
    rejects_table = AppendTable(
        segments.sparkSession, f"{output}/rejects", _CLASSIFIED_DELIVERY_SCHEMA
    )

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        classified_df = classify_deliveries(
            deliveries, accepted_table, batch_id, settings
        )
        rejects_table.append(classified_df.filter("status != 'accepted'"), batch_id)
        accepted_df = classified_df.filter("status = 'accepted'")
        history_df = accepted_table.read(before=batch_id)
        if batch_id > 0:
            min_part_filter = (
                col("outer_part") >= accepted_df.agg(F.min("outer_part")).first()[0]
            )
            history_df = materialize(
                KeyScope(accepted_df.select("recording")).pick(
                    history_df.filter(min_part_filter)
                )
            )
        accepted_table.append(with_out_of_order_flag(accepted_df, history_df), batch_id)

    def read_result() -> DataFrame:
        return accepted_table.read().unionByName(
            rejects_table.read().withColumn("out_of_order", lit(False))
        )

    return Stream(segments.writeStream.foreachBatch(process_batch), output, read_result)


def classify_deliveries(
    deliveries: DataFrame,
    accepted_table: AppendTable,
    batch_id: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add position columns and ``status`` to a micro-batch, looking up only matching positions in earlier batches."""
    positioned_df = with_position(deliveries, settings)
    history_df = accepted_table.read(before=batch_id)
    if batch_id > 0:
        history_df = KeyScope(positioned_df.select(POSITION_KEY).dropna()).pick(
            history_df
        )
    return materialize(with_status(positioned_df, history_df))
