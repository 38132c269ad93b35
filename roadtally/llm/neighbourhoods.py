"""Lossless blocking for the Jaccard join: split a corpus into neighbourhoods so that no similar pair spans two.

Pivot-based partitioning does not work here, because unrelated texts are all at distance 1 from each other and
from every pivot. Shingle counts are used instead: two sets with similarity t share at least a fraction t of
each set's shingles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    explode,
    size,
    when,
)

from roadtally.cluster import broadcast_if_small
from roadtally.llm.batches import flat_map_texts
from roadtally.llm.words import Words
from roadtally.operators.graphs import find_connected_components

# Oversampling factor, relative to the hash range needed to rule out a text with no shared shingles.
_HEADROOM = 1.35
_PARTITIONS_PER_TASK = 8


def _normalize_ascii(char: str) -> str:
    """Treat ASCII whitespace as a word separator and lowercase only A to Z."""
    return "" if char in " \t\n\v\f\r" else char.lower() if "A" <= char <= "Z" else char


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    return Words.of(texts, _normalize_ascii).shingle_sets(width)


def find_isolated_docs(docs: DataFrame, threshold_pct: int, width: int) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` of documents with too many unique shingles to match any other.

    Only shingles in one hash range are counted across the corpus. That is enough to identify most isolated
    documents; the rest are omitted. The result is valid only for ids that identify a single row.
    """
    sample_fraction = min(1.0, _HEADROOM * (1 - threshold_pct / 100))
    max_hash = round(sample_fraction * 2**64) - 2**63 - 1

    def sample_shingles(texts: list[str], batch: pa.RecordBatch) -> dict:
        doc_shingles = shingle_sets(texts, width)
        sampled = [hashes[hashes <= max_hash] for hashes in doc_shingles]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": list(map(len, doc_shingles)),
            "counted": sampled,
        }

    return (
        flat_map_texts(
            docs,
            sample_shingles,
            "doc_id bigint, n_shingles int, counted array<bigint>",
        )
        .select("doc_id", "n_shingles", explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("n_docs"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
        )
        .filter("n_docs = 1")
        .transform(_coalesce_partitions)
        .groupBy("doc_id", "n_shingles")
        .agg(count("*").alias("n_own"))
        .filter(f"100 * n_own > {100 - threshold_pct}L * n_shingles")
        .drop("n_own")
    )


def with_neighbourhoods(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Add a ``neighbourhood`` to rows of ``node`` and ``shingles``, dropping single-row neighbourhoods.

    Uses prefix filtering: with shingles ordered rarest first, two similar sets share a shingle within the first
    1 - t of each. Each set gets an edge to the smallest node containing each of its prefix shingles, so a
    frequent shingle produces a star graph instead of all pairs.
    """
    postings = sets.select(
        "node",
        # A node has multiple sets only when an id maps to multiple texts; otherwise omit the key to save space.
        when(col("shares_node"), col("text_key")).alias("text_key"),
        size("shingles").alias("size"),
        "shingles",
    ).withColumn("shingle", explode("shingles"))
    counts = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("first_holder")
    )
    # AQE cannot split a skewed join that shares its shuffle with an aggregation, so all rows for a frequent
    # shingle would land in one task. Joining on a different key gives the join its own shuffle.
    join_key = bitwise_not("shingle")
    shared_shingles = counts.filter("holders > 1").select(
        join_key.alias("complement"), "holders", "first_holder"
    )
    frequency_window = Window.partitionBy("node", "text_key").orderBy(
        desc("holders"), desc("first_holder")
    )
    edges = (
        postings.join(shared_shingles, join_key == col("complement"))
        .groupBy("node", "text_key", "size", "holders", "first_holder")
        .agg(count("*").alias("n"))
        .withColumn("this_common", F.sum("n").over(frequency_window))
        .filter(
            f"100 * this_common >= {threshold_pct}L * size AND first_holder != node"
        )
        .selectExpr("node AS high", "first_holder AS low")
        .distinct()
    )
    components = find_connected_components(edges, []).selectExpr(
        "node", "root AS neighbourhood"
    )
    members = broadcast_if_small(
        components.union(components.select("neighbourhood", "neighbourhood").distinct())
    )
    assigned = sets.join(members, "node", "left").filter(
        "neighbourhood IS NOT NULL OR shares_node"
    )
    return assigned.withColumn("neighbourhood", coalesce("neighbourhood", "node"))


def _coalesce_partitions(by_shingle: DataFrame) -> DataFrame:
    """Coalesce to improve map-side aggregation, since a document's shingles are spread across all partitions."""
    spark = by_shingle.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return by_shingle.coalesce(
        max(spark.sparkContext.defaultParallelism, n_partitions // _PARTITIONS_PER_TASK)
    )
