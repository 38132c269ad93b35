"""Corpus table schemas, and helpers for joining findings back to their source documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from roadtally.cluster import broadcast_if_small
from roadtally.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

DOC_KEY_TYPE = "struct<id: bigint, text: bigint>"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def doc_key() -> Column:
    """Return a join key that distinguishes documents even with null or reused ids. Duplicate rows share a key."""
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_key`` and ``text``, so intermediate columns cannot collide with the caller's."""
    return docs.select(doc_key().alias("doc_key"), "text")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``doc_key``, onto the documents.

    The documents are shuffled only if the findings are too large to broadcast.
    """
    findings = broadcast_if_small(findings)
    finding_columns = [name for name in findings.columns if name != "doc_key"]
    return (
        docs.drop(*finding_columns)
        .join(findings, doc_key() == findings.doc_key, "left")
        .drop(findings.doc_key)
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation that filters or rewrites documents, and return exactly the input columns.

    Columns other than ``doc_id`` and ``text`` are temporarily aliased so the transformation cannot overwrite them.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)
