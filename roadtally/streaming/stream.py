"""Wrapper for configuring and running a Structured Streaming query."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class Stream:
    """A streaming job that checkpoints to ``output/checkpoint`` and resumes when restarted with the same ``output``."""

    writer: DataStreamWriter
    output: str
    result: Callable[[], DataFrame]
    """Reads the current contents of the job's main output table."""
    defaults: Mapping[str, str] = field(default_factory=dict)
    """Spark config defaults for this job only. Values already set on the session take precedence."""

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query in the background, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        conf = SparkSession.active().conf
        missing_keys = [key for key in self.defaults if conf.get(key, None) is None]
        try:
            for key in missing_keys:
                conf.set(key, self.defaults[key])
            return self.writer.trigger(**trigger_options).start(
                checkpointLocation=f"{self.output}/checkpoint"
            )
        finally:
            for key in missing_keys:
                conf.unset(key)

    def drain(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
