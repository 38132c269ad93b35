import itertools
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from roadtally.llm import queries
from roadtally.llm.sharding import (
    with_fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)
from roadtally.llm.tables import load
from tests.helpers import assert_same_rows, explain_plan
from tests.llm.corpus import (
    assert_no_python_udf_or_cross_join,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def assert_balanced_shards(rows, n_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(n_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(n_shards)) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, i) for shard in counts for i in range(counts[shard])
    }


def test_permutation_matches_in_place_fisher_yates(spark):
    rng = random.Random(1)
    swap_sequences = [
        list(swaps)
        for n in range(1, 6)
        for swaps in itertools.product(*(range(i + 1) for i in range(n)))
    ]
    swap_sequences += [
        [rng.randint(0, i) for i in range(5000)],
        [max(i - 1, 0) for i in range(300)],
        [0] * 300,
    ]
    for row in with_fisher_yates_permutation(
        spark.createDataFrame(
            [(swaps,) for swaps in swap_sequences], "draws array<int>"
        )
    ).collect():
        items = list(range(len(row.draws)))
        for i, j in enumerate(row.draws):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in row.places] == list(range(len(items)))


def test_query_assigns_every_document_exactly_once(spark, corpus_dir):
    rows = queries.shuffled_shards(spark, corpus_dir).collect()
    texts = load(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for i, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_balanced_shards(rows, 24)


def test_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(df, seed):
        shuffled = shuffle_into_shards(df, 3, seed, bucket_bytes=50_000).collect()
        return [
            row.id for row in sorted(shuffled, key=lambda row: (row.shard, row.slot))
        ]

    baseline_order = get_shuffled_ids(spark.range(5000), 1)
    assert baseline_order == get_shuffled_ids(spark.range(5000).repartition(5), 1)
    for other_order in (
        range(5000),
        get_shuffled_ids(spark.range(5000), 2),
        np.roll(baseline_order, 1),
    ):
        assert abs(np.corrcoef(baseline_order, other_order)[0, 1]) < 0.05


def test_distributes_duplicate_rows_without_skew(spark):
    df = spark.range(30_000).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    shuffled = (
        shuffle_into_shards(df, 10).withColumn("task", spark_partition_id()).collect()
    )
    assert_balanced_shards(shuffled, 10)
    assert all(
        850 < n < 1150
        for n in Counter(row.shard for row in shuffled if row.id is None).values()
    )
    assert max(Counter(row.task for row in shuffled).values()) < 3300


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    edge_cases = [
        (1, None),
        (1, ""),
        (None, "x"),
        (None, None),
        (2, "twice"),
        (2, "twice"),
        (3, "long " * 200_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_cases), "shard", "bucket", "field_0", "position"
    )
    result = shuffle_into_shards(
        docs.withColumn("tags", create_map(lit("a"), "doc_id")), 24
    )
    assert_same_rows(result.select("doc_id", "text"), edge_cases)
    assert_balanced_shards(result.collect(), 24)
    assert_columns_preserved(result, "bucket", "field_0", "position")


def test_empty_input_produces_no_shards(spark, output):
    assert write_shards(documents(spark, []), output, 4).collect() == []


def test_part_files_sorted_by_name_preserve_slot_order(spark, output):
    write_shards(spark.range(3000), output, 3, bucket_bytes=40_000)
    for shard in range(3):
        files = sorted(Path(output, f"shard={shard}").glob("part-*"))
        assert len(files) > 1
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(1000))


def test_plan_shuffles_text_once_without_python_udfs(spark, corpus_dir):
    shuffled = shuffle_into_shards(load(spark, corpus_dir, "documents"), 24)
    exchanges = [
        node for node in explain_plan(shuffled).split("\n\n") if ") Exchange" in node
    ]
    assert sum("field_1#" in node or "text#" in node for node in exchanges) == 1
    assert_no_python_udf_or_cross_join(shuffled)
