"""Example-based tests for reports, segment name parsing and upload segmentation."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from roadtally import Settings
from roadtally.analytics import reports
from roadtally.functions.text import format_ordinal, format_two_decimals
from roadtally.operators.measuring import build_speed_alerts
from roadtally.operators.segments import with_position
from roadtally.operators.uploads import plan_nested_segments, plan_segments
from roadtally.plans.publishing import publish_speed_log
from roadtally.sources.tables import read_output
from tests.helpers import assert_same_rows, timestamp_at, collect_rows, segment, table

RECORDS = [
    (1, "car", "inbound", 90.0, timestamp_at(0), 1),
    (2, "car", "inbound", 90.1, timestamp_at(299), 1),
    (3, "truck", "inbound", 80.0, timestamp_at(120, days=1), 1),
    (4, "truck", "outbound", 80.1, timestamp_at(300), 1),
    (5, "unknown", "outbound", 130.0, timestamp_at(599), 1),
    (6, "car", "inbound", 129.9, timestamp_at(900), 1),
]


@pytest.fixture
def records(spark):
    return table(spark, "tracking_data", RECORDS)


def test_count_over_limit_excludes_speeds_at_limit_and_unknown_types(records):
    assert collect_rows(reports.count_over_limit(records)) == [(3,)]
    assert collect_rows(
        reports.count_over_limit(records, Settings(car_limit=100, truck_limit=60))
    ) == [(3,)]


def test_alert_threshold_is_inclusive_and_applies_to_all_vehicle_types(records):
    assert collect_rows(build_speed_alerts(records, "id").select("message")) == [
        ("Speed Alert: Vehicle 5 (unknown) detected with speed 130.00 km/h.",)
    ]


def test_count_by_time_of_day_aggregates_across_dates_and_is_sorted(records):
    assert collect_rows(reports.count_by_time_of_day(records)) == [
        ("00:00:00", "inbound", 3),
        ("00:05:00", "outbound", 2),
        ("00:15:00", "inbound", 1),
    ]


def test_speed_log_is_written_in_order_and_replaced_on_rerun(spark, records, output):
    def publish_and_read(df, settings=Settings()) -> list[str]:
        publish_speed_log(
            reports.speed_report(reports.slot_totals(df, settings), settings), output
        )
        lines = "".join(
            part.read_text()
            for part in sorted(Path(output).glob("speed_log/**/part-*"))
        ).splitlines()
        assert [
            row.line for row in read_output(spark, f"{output}/speed_log").collect()
        ] == lines
        assert spark.read.text(f"{output}/speed_log").count() == len(lines)
        return lines

    assert publish_and_read(records) == [
        "(inbound, 1st 5min, 00:00:00, 86.70 km/h)",
        "(inbound, 2nd 5min, 00:15:00, 129.90 km/h)",
        "(outbound, 1st 5min, 00:05:00, 105.05 km/h)",
    ]
    longer_slots = Settings(slot_minutes=10)
    assert publish_and_read(records.filter("id = 6"), longer_slots) == [
        "(inbound, 1st 10min, 00:10:00, 129.90 km/h)"
    ]
    assert publish_and_read(records.filter("false")) == []
    assert spark.read.text(f"{output}/speed_log_history").count() == 4


def test_format_ordinal(spark):
    expected = (
        "1st 2nd 3rd 4th 10th 11th 12th 13th 21st 101st 111th 122nd 213th".split()
    )
    numbers = spark.createDataFrame([(int(text[:-2]),) for text in expected], "n int")
    assert [
        text for (text,) in collect_rows(numbers.select(format_ordinal(col("n"))))
    ] == expected


def test_format_two_decimals_matches_python_rounding_on_ties(spark):
    values = spark.range(-2000, 2_000_000, 35).select((col("id") / 1000).alias("value"))
    assert all(
        text == f"{value:.2f}"
        for value, text in collect_rows(
            values.select("value", format_two_decimals(col("value")))
        )
    )


def test_start_times_are_parsed_from_segment_names(spark):
    cases = {
        "cam-2-of-5-2-of-5.mp4": ("cam-", timestamp_at(minutes=10, seconds=20)),
        "cam-7-of-8-1-of-5.mp4": ("cam-", timestamp_at(minutes=50)),
        "cam200-of-1-1-of-1": ("cam", timestamp_at(199 * 500)),
        "cam-1-of-5.mp4": (None, None),
        "cam-0-of-5-1-of-5-1-of-1-1-of-1.mp4": (None, None),
    }
    parsed = with_position(
        table(spark, "segments", [segment(1, name) for name in cases])
    )
    assert_same_rows(
        parsed.select("segment_name", "recording", "start_ts"),
        [(k, *v) for k, v in cases.items()],
    )


def test_plan_segments_ignores_fractional_seconds(spark):
    uploads = [
        (1, "a.mp4", 0.9, timestamp_at(), 1),
        (2, "b.mp4", 59.9, timestamp_at(), 1),
        (3, "x/c.v2.mp4", 240.9, timestamp_at(), 1),
    ]
    assert_same_rows(
        plan_segments(table(spark, "videos", uploads)).select(
            "segment_name", "start_s", "asked_s"
        ),
        [
            ("b-1-of-1.mp4", 0, 59),
            ("c.v2-1-of-2.mp4", 0, 120),
            ("c.v2-2-of-2.mp4", 120, 120),
        ],
    )


@pytest.mark.parametrize("settings", [Settings(), Settings(stretch_s=70, segment_s=30)])
def test_nested_segments_cover_recording_and_names_encode_start_times(spark, settings):
    plan = plan_nested_segments(
        table(spark, "videos", [(1, "a.mp4", 4321.5, timestamp_at(), 1)]), settings
    )
    parsed = with_position(
        plan.withColumn("base_date", lit(dt.date(2024, 3, 4))), settings
    )
    covered_s = 0
    for start_s, length_s, start_ts in sorted(
        collect_rows(parsed.select("start_s", "length_s", "start_ts"))
    ):
        assert (start_s, start_ts) == (covered_s, timestamp_at(covered_s))
        covered_s += length_s
    assert covered_s == 4321


@pytest.mark.parametrize("wrong", [{"slot_minutes": 7}, {"blur_size": 4}, {"fps": 0}])
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
