"""Seeded, uniform shuffle of a larger-than-memory table into shards of equal row counts.

The first pass partitions the records into buckets by a seeded hash. The second applies a Fisher-Yates
shuffle to each bucket. Concatenated in order, the buckets form a uniform permutation of the table,
which is split into shards. Records cross the network once, and only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from roadtally.cluster import broadcast_if_small, materialize_with_metrics

BUCKET_BYTES = 32 << 20
_MAX_COPIES_PER_ROW = 4096
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Shard row counts differ by at most one, so some shards are empty if there are fewer rows than shards. The
    result depends only on the arguments, not on partitioning or retries. Any table is supported: nulls are
    treated as ordinary values, and duplicate rows are shuffled independently. ``bucket_bytes`` is the mean
    size of a bucket, and therefore of a task; raise it to match the executor memory available per core.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    df = df.drop("shard", "slot")
    fields = [f"field_{i}" for i in range(len(df.columns))]
    records = _measured(df.toDF(*fields))
    record_counts, metrics = materialize_with_metrics(
        records.groupBy("identity").agg(
            count("*").alias("copies"), F.sum("n_bytes").alias("n_bytes")
        ),
        n_rows=zeroifnull(F.sum("copies")),
        n_bytes=zeroifnull(F.sum("n_bytes")),
        n_repeated=count_if(col("copies") > 1),
    )
    n_buckets = max(n_shards, math.ceil(metrics["n_bytes"] / bucket_bytes))
    bucket = (
        pmod(xxhash64(lit(seed), "identity", "copy"), lit(n_buckets))
        .cast("int")
        .alias("bucket")
    )

    bucket_plans = _plan_buckets(
        _explode_copies(record_counts).groupBy(bucket).agg(count("*").alias("n")),
        n_buckets,
        seed,
    )
    numbered = _number_duplicates(
        records,
        fields,
        record_counts.filter("copies > 1") if metrics["n_repeated"] else None,
    )
    bucket_window = Window.partitionBy("bucket").orderBy("identity", "copy")
    shuffled = (
        numbered.withColumn("bucket", bucket)
        .repartitionById(n_buckets, "bucket")
        .withColumn("card", row_number().over(bucket_window) - 1)
        .join(bucket_plans.hint("shuffle_hash"), "bucket")
        .selectExpr(*fields, "first_position + places[card] AS position")
        .sortWithinPartitions("position")
    )
    n_rows = max(metrics["n_rows"], 1)
    shard = f"int(position * {n_shards} div {n_rows})"
    slot = f"position - ({shard} * {n_rows}L + {n_shards - 1}) div {n_shards}"
    return shuffled.selectExpr(*fields, shard, slot).toDF(*df.columns, "shard", "slot")


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to the new directory ``path`` and return the written data.

    Each shard is a partition directory ``shard=N``. Reading its files in name order yields its rows in slot order.
    """
    shards = shuffle_into_shards(df, n_shards, seed, bucket_bytes)
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(shards.schema).parquet(path)


def with_fisher_yates_permutation(df: DataFrame) -> DataFrame:
    """Add ``places``: each element's final index if step ``i`` swaps the elements at ``i`` and ``draws[i] <= i``.

    Spark arrays are immutable, so swapping would copy the array at every step. Tracing each element instead
    gives the same permutation in O(n log n). Step i puts element i at index ``draws[i]``. It stays there until
    a later step t draws that index and moves it to t, where it stays until a still later step draws t, and so on.
    """
    # An event is encoded as place * n + step. Each index has one for its own step and one per step that draws it.
    events = """sort_array(array_union(
        transform(draws, (place, step) -> bigint(place) * n + step),
        transform(draws, (_, place) -> bigint(place) * n + place)))"""
    transitions = """transform(events, (event, i) -> named_struct(
        'step', int(event % n), 'place', int(event div n),
        'moves_to', if(get(events, i + 1) div n = event div n, int(events[i + 1] % n), NULL)))"""
    next_indices = "transform(filter(stays, stay -> stay.step = stay.place), stay -> coalesce(stay.moves_to, stay.place))"
    final_indices = f"aggregate(sequence(0, int(log2(n))), {next_indices}, (hops, _) -> transform(hops, hop -> hops[hop]))"
    initial_placements = (
        "sort_array(filter(stays, stay -> draws[stay.step] = stay.place))"
    )
    return (
        df.withColumn("n", size("draws"))
        .withColumn("events", expr(events))
        .withColumn("stays", expr(transitions))
        .withColumn("last_stops", explode(array(expr(final_indices))))
        .withColumn(
            "places",
            expr(
                f"transform({initial_placements}, stay -> coalesce(last_stops[stay.moves_to], stay.place))"
            ),
        )
        .drop("events", "stays", "last_stops")
    )


def _plan_buckets(bucket_counts: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Compute each bucket's offset (``first_position``) and permutation (``places``), co-partitioned with its records."""
    draws = f"transform(sequence(0, int(n) - 1), i -> int(pmod(xxhash64({seed}L, bucket, i), i + 1)))"
    bucket_draws = (
        bucket_counts.withColumn(
            "first_position", F.sum("n").over(Window.orderBy("bucket")) - col("n")
        )
        .repartitionById(n_buckets, "bucket")
        .withColumn("draws", expr(draws))
    )
    return with_fisher_yates_permutation(bucket_draws).select(
        "bucket", "first_position", "places"
    )


def _measured(records: DataFrame) -> DataFrame:
    """Add each record's estimated in-memory size as ``n_bytes`` and a 128-bit hash of its values as ``identity``."""

    def serialize_column(name: str, dtype: str) -> Column:
        if dtype in ("string", "binary"):
            return col(name)
        if "<" in dtype:
            return to_json(
                name, {"ignoreNullFields": "false", **_LOSSLESS_TIMESTAMP_OPTIONS}
            )
        return (unix_micros(name) if dtype == "timestamp" else col(name)).cast("string")

    values = [serialize_column(name, dtype) for name, dtype in records.dtypes]
    hash_inputs = [*values, *(value.isNull() for value in values)]
    row_hash = struct(
        xxhash64(lit(1), *hash_inputs).alias("high"),
        xxhash64(lit(2), *hash_inputs).alias("low"),
    )
    n_bytes = sum(
        (zeroifnull(octet_length(value)) + 16 for value in values),
        lit(128).cast("bigint"),
    )
    return records.withColumns({"identity": row_hash, "n_bytes": n_bytes})


def _number_duplicates(
    records: DataFrame, fields: list[str], duplicate_counts: DataFrame | None
) -> DataFrame:
    """Give identical records a zero-based ``copy`` index by deduplicating them and regenerating the copies."""
    first_copy = lit(0).cast("bigint").alias("copy")
    if duplicate_counts is None:
        return records.select("identity", *fields, first_copy)
    with_counts = records.join(
        broadcast_if_small(duplicate_counts.select("identity", "copies")),
        "identity",
        "left",
    )
    deduplicated = with_counts.filter("copies > 1").dropDuplicates(["identity"])
    unique_records = with_counts.filter("copies IS NULL").select(
        "identity", *fields, first_copy
    )
    return unique_records.unionByName(
        _explode_copies(deduplicated).select(unique_records.columns)
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Return one row per ``copy``. Large counts are first split into chunks and repartitioned to avoid skew."""

    def explode_range(start: Column, end: Column, step: int) -> Column:
        return explode(sequence(start, end - 1, lit(step)))

    chunks = df.withColumn(
        "run", explode_range(lit(0), col("copies"), _MAX_COPIES_PER_ROW)
    ).repartition("identity", "run")
    return chunks.withColumn(
        "copy",
        explode_range(col("run"), least(col("run") + _MAX_COPIES_PER_ROW, "copies"), 1),
    )
