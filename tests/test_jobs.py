"""Test batch jobs for crash recovery, idempotency and out-of-order input."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from roadtally import Settings
from roadtally.analytics.reports import label_slots
from roadtally.analytics.volumes import daily_summary
from roadtally.plans import ingest, merging, processing, publishing, records
from roadtally.queries.catalog import QUERIES
from roadtally.sources.inputs import load, read_input_or_output
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    crash_at,
    list_files,
    collect_rows,
    run_sql,
    table,
)


@pytest.fixture
def given(spark, data_dirs):
    return lambda name: load(spark, data_dirs["awkward"], name)


@pytest.fixture
def assert_result_of(data_dirs):
    def assert_matches_sql(query: str, result) -> None:
        expected = run_sql(QUERIES[query].sql, data_dirs["awkward"])
        assert_same_rows(result.select(expected.schema.names), expected)

    return assert_matches_sql


def split_into_overlapping_batches(df, key: str):
    """Split by key hash, regardless of time order, into two batches that share about a third of the rows."""
    bucket = pmod(F.hash(key), lit(3))
    return df.filter(bucket != 0), df.filter(bucket != 1)


@pytest.mark.parametrize(
    ("query", "nested"), [("ingest_uploads", False), ("ingest_long_recordings", True)]
)
def test_ingest_keeps_latest_upload_per_name_regardless_of_batch_order(
    spark, given, assert_result_of, output, query, nested
):
    for uploads in split_into_overlapping_batches(given("videos"), "video_id"):
        segments = ingest.ingest_uploads(uploads, output, nested=nested)
    assert_result_of(query, segments)

    files_before = list_files(output)
    ingest.ingest_uploads(given("videos"), output, nested=nested)
    assert list_files(output) == files_before
    reject_counts = (
        spark.read.parquet(f"{output}/rejects").groupBy("reject_reason").count()
    )
    assert_same_rows(
        reject_counts, [("no_file", 28), ("not_mp4", 42), ("unreadable", 10)]
    )


def test_records_and_alerts_are_written_exactly_once_after_crash(
    spark, given, data_dirs, output
):
    settings = Settings(alert_kmh=60)
    first_batch, _ = split_into_overlapping_batches(given("segments"), "segment_id")
    with crash_at("alerts"):
        processing.detections_to_records(
            given("detections"), first_batch, output, settings
        )
    stored = processing.detections_to_records(
        given("detections"), given("segments"), output, settings
    )

    expected = run_sql(QUERIES["detections_to_records"].sql, data_dirs["awkward"])
    assert_same_rows(stored.drop("id", "alert"), expected.drop_columns(["id", "alert"]))
    assert_same_rows(stored.select("id"), expected.select(["id"]))
    expected_alert_ids = collect_rows(stored.filter("speed >= 60").select("id"))
    assert expected_alert_ids
    assert_same_rows(
        spark.read.parquet(f"{output}/alerts").select("id"), expected_alert_ids
    )
    rejects = collect_rows(
        spark.read.parquet(f"{output}/rejects").select("segment_id", "reject_reason")
    )
    assert len(rejects) == len(dict(rejects)) and set(dict(rejects).values()) == {
        "untimed_name",
        "unread",
    }


def merge_with_crash_and_replay(merge, batches, published_table: str, output: str):
    first_batch, second_batch = batches
    merge(first_batch)
    with crash_at(published_table):
        merge(second_batch)
    merge(second_batch)
    files_before = list_files(output)
    result = merge(first_batch)
    assert list_files(output) == files_before
    return result


def test_segment_catalog_upsert_handles_crash_and_replay(
    given, assert_result_of, output
):
    def merge(deliveries):
        return merging.merge_deliveries(deliveries, output)

    batches = split_into_overlapping_batches(given("segments"), "segment_id")
    assert_result_of(
        "segment_catalog_upsert",
        merge_with_crash_and_replay(merge, batches, "catalog", output),
    )


def test_next_batch_completes_failed_merge(given, assert_result_of, output):
    first_batch, second_batch = split_into_overlapping_batches(
        given("segments"), "segment_id"
    )
    merging.merge_deliveries(first_batch, output)
    with crash_at("catalog"):
        merging.merge_deliveries(second_batch, output)
    assert_result_of(
        "segment_catalog_upsert", merging.merge_deliveries(first_batch.limit(0), output)
    )


def test_slot_totals_refresh_handles_crash_and_replay(given, assert_result_of, output):
    def merge(messages):
        merging.build_slot_totals(given("tracking_data"), output)
        return label_slots(merging.refresh_slot_totals(messages, output))

    batches = split_into_overlapping_batches(given("record_queue"), "message_id")
    assert_result_of(
        "refresh_slot_totals",
        merge_with_crash_and_replay(merge, batches, "slot_totals", output),
    )


def test_only_readable_deliveries_replace_records_even_when_empty(spark, output):
    path = [(frame_no, 0, 500 + frame_no) for frame_no in range(1, 6)]
    tracks = table(
        spark, "tracks", [(1, 0, "car", 6, path, 1), (2, 0, "truck", 6, path, 1)]
    )
    for segment_id, n_frames, expected in [
        (1, 10, [(1,)]),
        (2, None, [(1,)]),
        (3, 10, []),
    ]:
        delivery = table(
            spark,
            "segments",
            [
                (
                    segment_id,
                    "c-1-of-1-1-of-1",
                    timestamp_at().date(),
                    n_frames,
                    None,
                    timestamp_at(),
                    1,
                )
            ],
        )
        assert (
            collect_rows(
                merging.apply_deliveries(delivery, tracks, output).select("segment_id")
            )
            == expected
        )


def test_daily_summary_backfill_preserves_other_dates(spark, output):
    def make_facts(*days_and_cameras):
        rows = [
            (i, "car", None, 50.0, timestamp_at(days=day), camera)
            for i, (day, camera) in enumerate(days_and_cameras)
        ]
        return table(spark, "tracking_data", rows)

    def select_counts(summary):
        return summary.selectExpr(
            "dayofmonth(record_date) - 4", "camera_id", "vehicle_count"
        )

    publishing.publish_daily_summary(make_facts((0, 1), (1, 1), (1, 2), (2, 1)), output)
    backfill_dates = [timestamp_at(days=1).date(), timestamp_at(days=2).date()]
    summary = publishing.publish_daily_summary(
        make_facts((0, 9), (1, 1), (1, 1)), output, backfill_dates
    )
    assert_same_rows(select_counts(summary), [(0, 1, 1), (1, 1, 2)])
    assert_same_rows(
        select_counts(publishing.publish_daily_summary(make_facts((0, 9)), output)),
        [(0, 9, 1), (1, 1, 2)],
    )


def test_daily_summary_prunes_fact_table_partitions(spark, given, output):
    stored = records.store_records(
        given("record_queue"), output, given("tracking_data")
    )
    expected = collect_rows(
        daily_summary(stored).filter("record_date = DATE '2024-03-05'")
    )
    for part_file in Path(output).glob("records/*/record_date=2024-03-10/part-*"):
        part_file.write_text("made unreadable for the test")
    facts = read_input_or_output(spark, "tracking_data", f"{output}/records")
    assert_same_rows(
        publishing.publish_daily_summary(facts, output, [timestamp_at(days=1).date()]),
        expected,
    )


def test_cleaning_already_clean_records_removes_no_rows(given, output):
    cleaned = publishing.publish_clean_records(given("tracking_data"), output)
    assert (
        cleaned.agg(F.sum("n_copies")).first()[0]
        == given("tracking_data").count()
        > cleaned.count()
    )
    cleaned_twice = publishing.publish_clean_records(cleaned.drop("n_copies"), output)
    assert_same_rows(cleaned_twice, cleaned.withColumn("n_copies", lit(1)))
