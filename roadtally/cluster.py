"""Spark session setup, checkpointing to shared storage, and size-aware join hints."""

import math
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import NumericType

BATCH_BYTES = 2 << 20
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20
TASK_ROWS = 500_000

# Optional performance settings. None of them affects results.
TUNING = {
    # Each micro-batch uses several hundred generated classes; keep them cached for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str) -> SparkSession:
    """Build a SparkSession for the CLI. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=TUNING)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    The default of 10,000 rows is tens of megabytes of text or image data, buffered by the JVM and by every worker.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="roadtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output location."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. Works with any storage that Spark can read."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return df, observation.get


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or only those matching ``condition`` if it is given."""
    df, metrics = materialize_with_metrics(
        rows, n_rows=count("*") if condition is None else count_if(condition)
    )
    return df, metrics["n_rows"]


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Drop Spark's size estimate from a materialized DataFrame, for use in iterative self-joins.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of both sides. The number of
    digits in the estimate would double on every iteration, until computing it exhausts driver memory.
    """
    spark = df.sparkSession
    # Equivalent to ``createDataFrame(df.rdd, df.schema)``, but called in the JVM to avoid serializing rows to Python.
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def prepare_join_side(
    rows: DataFrame, max_rows: int = BROADCAST_ROWS, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize one side of a join, adding a broadcast hint only if it is within the row and byte limits.

    Above either limit it is hinted for a sort-merge join, where adaptive query execution splits skewed
    partitions. Also returns metrics, including ``n_rows`` and any additional ``aggregates``.
    """
    size_exprs = (
        (
            "8"
            if isinstance(field.dataType, NumericType)
            else f"8 + zeroifnull(octet_length(string({field.name})))"
        )
        for field in rows.schema
    )
    n_bytes = F.expr(f"zeroifnull(sum(0L + {' + '.join(size_exprs)}))")
    df, metrics = materialize_with_metrics(
        rows, n_rows=count("*"), n_bytes=n_bytes, **aggregates
    )
    can_broadcast = (
        metrics["n_rows"] <= max_rows and metrics["n_bytes"] <= BROADCAST_BYTES
    )
    return df.hint("broadcast" if can_broadcast else "merge"), metrics


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if they are small enough; see ``prepare_join_side``."""
    return prepare_join_side(rows, max_rows)[0]


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows``: at least one task per core, and at most about ``TASK_ROWS`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for expensive per-row work. Large inputs are not shuffled."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= n_cores else rows.repartition(n_cores)
