"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from roadtally.operators.frames import preprocess_frames
from roadtally.queries.catalog import QUERIES
from tests.helpers import explain_plan, table


@pytest.fixture
def plan(spark, data_dirs):
    """Return a function that explains a query with auto-broadcast disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: explain_plan(QUERIES[name].run(session, data_dirs["sample"]))


def get_shuffle_inputs(plan_text: str) -> list[str]:
    """Return the input column list of each shuffle (Exchange node) in the plan."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "count_by_direction",
        "count_over_limit",
        "count_by_time_of_day",
        "vehicle_records",
    ],
)
def test_reports_and_measurements_avoid_python_udfs_and_non_equi_joins(plan, name):
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(speed,90.0\)", plan("count_over_limit")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(score,0.5\)", plan("track_objects")
    )
    assert "ReadSchema: struct<direction:string,timestamp:timestamp_ntz>" in plan(
        "count_by_time_of_day"
    )
    assert "content" not in plan("media_scan")


def test_nms_shuffles_once_and_uses_vectorized_udf(plan):
    assert len(get_shuffle_inputs(plan("box_nms"))) == 1
    assert not re.search("BatchEvalPython|Join", plan("box_nms"))


def test_pixels_are_shuffled_only_for_duplicate_frames(spark):
    frames = [(1, i, 1, 1, 3, b"abc") for i in range(5)]
    assert not get_shuffle_inputs(
        explain_plan(preprocess_frames(table(spark, "frames", frames)))
    )
    plan_with_duplicate = explain_plan(
        preprocess_frames(table(spark, "frames", [*frames, frames[2]]))
    )
    assert (
        len(get_shuffle_inputs(plan_with_duplicate)) == 1
        and "NOT array_contains(repeated" in plan_with_duplicate
    )


def test_tracker_shuffles_detections_and_segments_once_each(plan):
    assert len(get_shuffle_inputs(plan("track_objects"))) == 2


def test_tracker_avoids_map_side_aggregation_of_detections(plan):
    plan_text = plan("track_objects")
    assert plan_text.index(") Exchange\n") < plan_text.index("collect_set")


@pytest.mark.parametrize(
    "name",
    [
        "vehicle_records",
        "calibrated_speeds",
        "tracking_funnel",
        "lane_centres",
        "stopped_vehicles",
        "fit_pixel_scale",
    ],
)
def test_track_paths_are_never_shuffled(plan, name):
    shuffle_inputs = get_shuffle_inputs(plan(name))
    assert shuffle_inputs and not any("path" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("name", ["top_speeders", "violation_review_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan(name))
