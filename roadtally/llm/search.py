"""Exact top-k inner product search, using a ball tree per shard and sharing the k-th best score across shards.

Shards are searched in waves of increasing size. Each wave uses a query's current k-th best score as a lower
bound, which prunes branches and lets most shards return no rows. A task holds one shard and one block of
queries, so its memory use is independent of the size of either table.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from roadtally.cluster import materialize, materialize_with_count
from roadtally.llm.ball_tree import SENTINEL_ID, SENTINEL_SCORE, TopKResults, search

_WAVE_GROWTH_FACTOR = 8

# With squared norms below this, every inner product fits in a 64-bit integer.
_MAX_SQUARED_NORM = 9e18


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each component of ``embedding``.

    Drops rows with a null id, vectors that are null or contain a null or non-finite component, and
    vectors whose norm is large enough that their scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_embeddings.select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("vector")
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 2_048,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs are in the format returned by ``quantize``. Ties go to the smaller ``vec_id``. Rows with the
    query's own id are excluded; if fewer than ``k`` candidates remain, all are returned. Duplicate candidates
    are kept, duplicate queries are deduplicated, and different vectors with the same query id are ranked
    separately. Shorter vectors are zero-padded. If either input is empty, the result is empty.
    """
    vectors, n_vectors = materialize_with_count(vectors.select("vec_id", "vector"))
    queries, n_queries = materialize_with_count(
        queries.selectExpr(
            "vec_id AS query_id", "xxhash64(vector) AS variant", "vector AS query"
        ).distinct()
    )
    n_shards = max(1, math.ceil(n_vectors / shard_rows))
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    # Materialised rows keep their order, so row ids are stable across waves and retries. Hashing them also
    # spreads duplicates across shards.
    shard_id = pmod(xxhash64(monotonically_increasing_id()), lit(n_shards))
    vectors = vectors.withColumn("shard", shard_id)
    queries = queries.withColumn(
        "block", pmod(xxhash64("query_id", "variant"), lit(n_blocks))
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )

    top_results = None
    for wave in _iter_shard_waves(n_shards):
        wave_results = _search_shards(
            vectors,
            _with_kth_best(queries, top_results, k),
            wave,
            range(n_blocks),
            k,
            leaf_rows,
        )
        candidates = (
            wave_results
            if top_results is None
            else wave_results.unionByName(top_results.drop("rank"))
        )
        top_results = candidates.withColumn(
            "rank", row_number().over(rank_window)
        ).filter(col("rank") <= k)
        if wave.stop < n_shards:
            top_results = materialize(top_results)
    return top_results.select("query_id", "rank", "vec_id", "score")


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    start = 0
    while start < n_shards:
        yield (wave := range(start, min(n_shards, max(1, start * _WAVE_GROWTH_FACTOR))))
        start = wave.stop


def _with_kth_best(
    queries: DataFrame, top_results: DataFrame | None, k: int
) -> DataFrame:
    """Add the score and id of each query's current k-th best result, or sentinels if there is none."""
    defaults = {"floor_score": SENTINEL_SCORE, "floor_id": SENTINEL_ID}
    if top_results is None:
        return queries.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
    kth_best = top_results.filter(col("rank") == k).withColumnsRenamed(
        {"score": "floor_score", "vec_id": "floor_id"}
    )
    joined = queries.join(kth_best.drop("rank"), ["query_id", "variant"], "left")
    return joined.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    shards: range,
    blocks: range,
    k: int,
    leaf_rows: int,
) -> DataFrame:
    """Search each of ``shards`` for each block of queries."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]).cast("bigint"), lit(values[-1])))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = TopKResults(
            k, block["floor_score"].to_numpy(), block["floor_id"].to_numpy()
        )
        if len(shard) and len(block):
            shard_matrix, query_matrix = _to_padded_matrices(
                shard["vector"], block["query"]
            )
            search(
                shard["vec_id"].to_numpy(),
                shard_matrix,
                block["query_id"].to_numpy(),
                query_matrix,
                results,
                leaf_rows,
            )
        query_indices, vec_ids, scores = results.found()
        query_keys = block.select(["query_id", "variant"]).take(query_indices)
        return query_keys.append_column("vec_id", pa.array(vec_ids)).append_column(
            "score", pa.array(scores)
        )

    replicated_vectors = vectors.filter(
        col("shard").between(shards[0], shards[-1])
    ).withColumn("block", explode_range(blocks))
    replicated_queries = queries.withColumn("shard", explode_range(shards))
    partition_id = ((col("shard") - shards[0]) * len(blocks) + col("block")).cast("int")
    left, right = (
        df.withColumn("cell", partition_id)
        .repartitionById(len(shards) * len(blocks), "cell")
        .groupBy("cell")
        for df in (replicated_vectors, replicated_queries)
    )
    schema = "query_id bigint, variant bigint, vec_id bigint, score bigint"
    return left.cogroup(right).applyInArrow(search_shard, schema)


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max() for row_lengths in lengths)
    matrices = [
        np.zeros((len(row_lengths), width), np.int64) for row_lengths in lengths
    ]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices
