"""Validation of queued records against the fact table's constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadtally.functions.clock import parse_timestamp

MAX_TEXT_LENGTH = 50


def validate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add the parsed ``timestamp`` and a ``reject_reason`` (null for valid messages)."""
    reject_reason = expr(
        f"""CASE WHEN time_text IS NULL THEN 'no_time'
                 WHEN timestamp IS NULL THEN 'bad_time'
                 WHEN length(vehicle_type) > {MAX_TEXT_LENGTH} THEN 'type_too_long'
                 WHEN length(direction) > {MAX_TEXT_LENGTH} THEN 'direction_too_long' END"""
    )
    parsed = messages.distinct().withColumn(
        "timestamp", parse_timestamp(col("time_text"))
    )
    return parsed.withColumn("reject_reason", reject_reason)
