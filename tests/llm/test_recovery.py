"""Losing an executor loses its shuffle output. Query results must not change when that output is recomputed."""

import contextlib
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roadtally.llm import queries
from tests.helpers import sample_dir

# Spark aborts a stage after four failed attempts, so injected failures are spaced this many stages apart.
STAGES_BETWEEN_FAILURES = 7


@contextlib.contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Repeatedly unregister all shuffle output. Yields the IDs of the stages running at each injected failure."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = (
        getattr(spark._jvm, "org.apache.spark.SparkEnv").get().mapOutputTracker()
    )
    stop_event = threading.Event()
    affected_stage_ids = []

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            stage_id = max(status_tracker.getActiveStageIds(), default=None)
            if stage_id is not None and (
                not affected_stage_ids
                or stage_id >= affected_stage_ids[-1] + STAGES_BETWEEN_FAILURES
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_stage_ids.append(stage_id)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield affected_stage_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.shuffled_shards,
        queries.benchmark_contamination,
        queries.nearest_vectors,
        queries.near_duplicate_groups,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    def run_query() -> list[str]:
        return sorted(map(repr, query(spark, sample_dir("sf0.001")).collect()))

    baseline = run_query()
    with losing_shuffle_output(spark) as affected_stage_ids:
        assert run_query() == baseline
    assert affected_stage_ids
