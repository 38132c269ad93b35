"""Output tables: Parquet directories updated in atomic batches.

A batch is written to a hidden staging directory and then renamed to ``batch=N``. Readers never see a
partial batch, and rewriting a batch number is a no-op, which is the idempotence ``foreachBatch`` needs for
exactly-once output. Like Spark's own streaming checkpoints, this relies on an atomic rename and on
a single writer per table. Published batches are never modified or deleted.
"""

import logging
import math
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id
from pyspark.sql.types import BinaryType, StructType

from roadtally.cluster import broadcast_if_small, resolve_hadoop_path
from roadtally.sources.scopes import KeyScope

log = logging.getLogger(__name__)

# By default Parquet buffers 100 rows before its first size check, which is too many when rows hold videos.
_LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}


class _BatchDirectory:
    """A directory of numbered batches, each partitioned by the ``partition_by`` columns."""

    file_format = "parquet"
    numbered_as = "batch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        fields = StructType.fromDDL(schema)
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = fields.names
        self.partition_by = list(partition_by)
        self._has_large_rows = any(field.dataType == BinaryType() for field in fields)

    def batches(self) -> list[int]:
        """Return the published batch numbers in ascending order."""
        return _list_partition_numbers(self.spark, self.path, self.numbered_as)

    def newest(self) -> int:
        """Return the latest batch number, or -1 if the table does not exist yet."""
        return max(self.batches(), default=-1)

    def location(self, batch: int) -> str:
        return f"{self.path}/{self.numbered_as}={batch}"

    def empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{self.schema}>>)) LIMIT 0"
        )

    def _scan(self, batches: Sequence[int], extra_columns: str = "") -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}{extra_columns}, {self.numbered_as} bigint"
        )
        return reader.load(
            [self.location(batch) for batch in batches],
            self.file_format,
            basePath=self.path,
        )

    def _rows_of(self, batches: Sequence[int]) -> DataFrame:
        return (
            self._scan(batches).selectExpr(*self.columns) if batches else self.empty()
        )

    def _publish(
        self, rows: DataFrame, batch: int | None, keep_empty: bool = False
    ) -> int:
        """Publish ``rows`` as one batch (the next by default) and return the number of rows written."""
        existing_batches = self.batches()
        if batch in existing_batches:
            return 0
        staging_name = f"_staging-{uuid.uuid4().hex}"
        fs, staging_path = resolve_hadoop_path(
            self.spark, f"{self.path}/{staging_name}"
        )
        try:
            row_count = self._write(rows, f"{self.path}/{staging_name}")
            # Publish the first batch even if it is empty, because it creates the table.
            if row_count or keep_empty or not existing_batches:
                target = self._make_room(
                    max(existing_batches, default=-1) + 1 if batch is None else batch
                )
                _, target_path = resolve_hadoop_path(self.spark, target)
                # If the target directory already exists, rename moves the source inside it instead of failing.
                if not fs.rename(staging_path, target_path) or fs.exists(
                    target_path.suffix(f"/{staging_name}")
                ):
                    raise OSError(
                        f"could not publish {target}; is another writer active?"
                    )
                log.info("published %d rows as %s", row_count, target)
            return row_count
        finally:
            fs.delete(staging_path, True)

    def _make_room(self, batch: int) -> str:
        """Return the unoccupied target path to which a staged batch is published."""
        return self.location(batch)

    def _write(self, rows: DataFrame, path: str) -> int:
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.partitionBy(
            self.partition_by
        )
        writer.save(
            path,
            self.file_format,
            **(_LARGE_ROW_OPTIONS if self._has_large_rows else {}),
        )
        return observation.get["rows"]


class SnapshotTable(_BatchDirectory):
    """A table replaced in full on each write. The ``edition=N`` directory with the highest N is the current snapshot."""

    numbered_as = "edition"

    def read(self) -> DataFrame:
        return self._rows_of(self.batches()[-1:])

    def publish(self, rows: DataFrame, edition: int | None = None) -> int:
        return self._publish(rows.selectExpr(*self.columns), edition, keep_empty=True)

    def superseded(self) -> list[str]:
        """Return the old snapshot directories that new readers no longer need, for the operator's retention policy."""
        return [self.location(batch) for batch in self.batches()[:-1]]


class ReportTable(SnapshotTable):
    """A small result stored directly in ``path``, so any reader can load it. Sort order follows file name order.

    Publishing a new snapshot archives the previous one under ``<path>_history``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        super().__init__(spark, f"{path}_history", schema)
        self.current = path
        self.file_format = file_format

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).load(self.current, self.file_format)

    def _make_room(self, batch: int) -> str:
        fs, current_path = resolve_hadoop_path(self.spark, self.current)
        if fs.exists(current_path):
            fs.rename(
                current_path, resolve_hadoop_path(self.spark, self.location(batch))[1]
            )
        return self.current


class _CompactedDirectory(_BatchDirectory):
    """A table compacted into a snapshot sorted by ``keys`` every ``compact_after`` batches. Reads start from it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_after: int = 64,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self.compact_after = compact_after
        self._compacted = SnapshotTable(
            spark, f"{self.path}/_compacted", schema, partition_by
        )

    def _compact(self, read_current: Callable[[], DataFrame]) -> None:
        if (
            self.keys
            and not self._has_large_rows
            and len(deltas := self._needed()[1]) >= self.compact_after
        ):
            self._compacted.publish(read_current().orderBy(self.keys), deltas[-1])

    def _needed(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        """Return the latest compacted snapshot, if any, and the batches published after it."""
        base = [edition for edition in self._compacted.batches() if edition < before][
            -1:
        ]
        return base, [
            batch for batch in self.batches() if max(base, default=-1) < batch < before
        ]


class AppendTable(_CompactedDirectory):
    """An append-only table that any Parquet reader can load. Set ``keys`` if jobs look up rows by key."""

    def read(self, since: int = 0, before: float = math.inf) -> DataFrame:
        """Read the batches from ``since`` (inclusive) to ``before`` (exclusive)."""
        base, deltas = self._needed(before)
        if base and not since:
            return self._compacted._rows_of(base).union(self._rows_of(deltas))
        return self._rows_of(
            [batch for batch in self.batches() if since <= batch < before]
        )

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        row_count = self._publish(rows.selectExpr(*self.columns), batch)
        self._compact(self.read)
        return row_count

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose (non-null) ``keys`` are not in the table yet. Evaluates ``rows`` twice."""
        if not self.batches():
            return rows
        return rows.join(
            KeyScope(rows.select(*keys)).pick(self.read()), list(keys), "left_anti"
        )

    def append_unseen(self, rows: DataFrame, keys: Sequence[str]) -> int:
        return self.append(self.unseen(rows, keys))


class KeyedTable(_CompactedDirectory):
    """A merge-on-read table with one current row per key. Null is a valid key value.

    A batch holds only the changed rows, with ``deleted`` set on tombstones, so write cost scales with
    the size of the change rather than the table. Reads return the latest version of each key.
    Binary columns are assumed to hold whole files, so their rows are neither shuffled nor compacted.
    """

    @property
    def _key(self) -> str:
        return f"struct({', '.join(self.keys)}) AS key"

    def read(
        self, scope: KeyScope | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current rows, optionally restricted to a ``scope`` over a subset of the key columns."""
        base, deltas = self._needed(before)
        dfs = [self._scan(deltas, ", deleted boolean")] if deltas else []
        if base:
            dfs.append(
                self._compacted._scan(base).selectExpr(
                    *self.columns, "false AS deleted", "edition AS batch"
                )
            )
        if not dfs:
            return self.empty()
        rows = reduce(DataFrame.unionByName, dfs)
        if scope is not None:
            rows = scope.pick(rows)
        if len(base + deltas) > 1:
            rows = self._newest_versions(rows)
        return rows.filter("NOT deleted").selectExpr(*self.columns)

    def changes(self, batch: int) -> DataFrame:
        """Return the upserts and tombstones (``deleted`` set) of a published batch."""
        return self._scan([batch], ", deleted boolean").selectExpr(
            *self.columns, "deleted"
        )

    def upsert(self, rows: DataFrame, batch: int | None = None) -> int:
        """Insert or overwrite ``rows``, which must have distinct keys."""
        return self._apply(rows.selectExpr(*self.columns, "false AS deleted"), batch)

    def replace(
        self, scope: KeyScope, rows: DataFrame, batch: int | None = None
    ) -> int:
        """Atomically replace the rows in ``scope`` with ``rows``. Only differences are written."""
        if not self.batches():
            return self.upsert(rows, batch)
        row_struct = f"struct({', '.join(self.columns)})"
        changes = (
            self.read(scope)
            .selectExpr(self._key, f"{row_struct} AS old")
            .join(rows.selectExpr(self._key, f"{row_struct} AS new"), "key", "full")
            .filter("NOT old <=> new")
            .selectExpr("coalesce(new, old) AS change", "new IS NULL AS deleted")
        )
        return self._apply(changes.select("change.*", "deleted"), batch)

    def _newest_versions(self, rows: DataFrame) -> DataFrame:
        if not self._has_large_rows:
            return rows.withColumn(
                "newest", F.max("batch").over(Window.partitionBy(self.keys))
            ).filter("batch = newest")
        # Shuffle only the keys to find the few that have multiple versions.
        keyed_df = rows.selectExpr("*", self._key)
        updated_keys = (
            keyed_df.groupBy("key")
            .agg(F.max("batch").alias("newest"), count("*").alias("n"))
            .filter("n > 1")
        )
        return keyed_df.join(broadcast_if_small(updated_keys), "key", "left").filter(
            "batch = coalesce(newest, batch)"
        )

    def _apply(self, changes: DataFrame, batch: int | None) -> int:
        # Store the schema and keys in column metadata so that ``read_output`` needs only the path.
        row_count = self._publish(
            changes.withMetadata("deleted", {"schema": self.schema, "keys": self.keys}),
            batch,
        )
        self._compact(self.read)
        return row_count


def is_output_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a table written by this module."""
    return any(
        _list_partition_numbers(spark, path, column) for column in ("batch", "edition")
    )


def is_mutable_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a table in which newer files can update or delete rows from older ones."""
    return (
        bool(_list_partition_numbers(spark, path, "edition"))
        or _open_keyed_table(spark, path) is not None
    )


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of any output table or report, even while its job is running."""
    fs, text_glob = resolve_hadoop_path(spark, f"{path}/part-*.txt")
    if fs.globStatus(text_glob):
        return (
            spark.read.text(path)
            .orderBy("_metadata.file_name", monotonically_increasing_id())
            .toDF("line")
        )
    if editions := _list_partition_numbers(spark, path, "edition"):
        return spark.read.parquet(f"{path}/edition={editions[-1]}")
    keyed_table = _open_keyed_table(spark, path)
    return keyed_table.read() if keyed_table else spark.read.parquet(path).drop("batch")


def _open_keyed_table(spark: SparkSession, path: str) -> KeyedTable | None:
    for batch in _list_partition_numbers(spark, path, "batch")[-1:]:
        fs, batch_dir = resolve_hadoop_path(spark, f"{path}/batch={batch}")
        # An empty first batch of a partitioned table has no file to read the schema from.
        if fs.getContentSummary(batch_dir).getLength():
            fields = spark.read.parquet(f"{path}/batch={batch}").schema
            if "deleted" in fields.names:
                return KeyedTable(spark, path, **fields["deleted"].metadata)
    return None


def _list_partition_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the values N of the ``column=N`` partition directories in ascending order."""
    fs, table_dir = resolve_hadoop_path(spark, path)
    if not fs.isDirectory(table_dir):
        return []
    # Fetch the listing from the JVM as one string, {path,path,...}, since a table may have thousands of batches.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(table_dir)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(map(int, re.findall(rf"/{column}=([0-9]+)[,}}]", listing)))
