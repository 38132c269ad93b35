"""Load completed records from the message queue into the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadtally.cluster import materialize
from roadtally.operators.messages import validate_messages
from roadtally.operators.ordering import with_row_numbers
from roadtally.sources.schemas import SCHEMAS
from roadtally.sources.tables import AppendTable


def fact_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the date-partitioned table of vehicle records, each with its source message id, if any."""
    schema = f"{SCHEMAS['tracking_data']}, message_id bigint, record_date date"
    return AppendTable(spark, f"{output}/records", schema, partition_by=["record_date"])


def store_records(
    queue: DataFrame, output: str, history: DataFrame | None = None
) -> DataFrame:
    """Append new valid messages to the fact table with sequential ids and return the table.

    If the table does not exist yet, it is initialized from ``history``. Messages are deduplicated against
    the table itself, so neither a rerun nor a late redelivery can create a duplicate record.
    """
    facts = fact_table(queue.sparkSession, output)
    date_col = col("timestamp").cast("date")
    if history is not None and not facts.batches():
        facts.append(
            history.withColumns(
                {"message_id": expr("bigint(NULL)"), "record_date": date_col}
            )
        )
    messages = (
        validate_and_quarantine(queue, output)
        .withColumn("record_date", date_col)
        .select(facts.columns[1:])
    )
    append_with_sequential_ids(
        facts, facts.unseen(messages, ["message_id"]), ["message_id"]
    )
    return facts.read()


def validate_and_quarantine(queue: DataFrame, output: str) -> DataFrame:
    """Return the distinct valid messages and append invalid ones to ``output/quarantine`` with a reject reason."""
    validated = materialize(validate_messages(queue))
    quarantine = AppendTable(
        queue.sparkSession,
        f"{output}/quarantine",
        f"{SCHEMAS['record_queue']}, reject_reason string",
    )
    quarantine.append_unseen(
        validated.filter("reject_reason IS NOT NULL"), ["message_id"]
    )
    return validated.filter("reject_reason IS NULL")


def append_with_sequential_ids(
    table: AppendTable, df: DataFrame, order_by: Sequence[str]
) -> None:
    """Append ``df`` as one batch, assigning ids in ``order_by`` order that continue from the table's maximum id.

    Ids increase across batches, so only the latest batch is read to find the maximum.
    """
    max_id = (
        table.read(since=table.newest()).agg(F.max("id")).first()[0]
        if table.batches()
        else None
    )
    table.append(with_row_numbers(df, order_by, "id", after=max_id or 0))
