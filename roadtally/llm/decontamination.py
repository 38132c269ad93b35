"""Detect benchmark items in documents with size-partitioned MinHash containment search and exact verification.

An item's containment in a document is the fraction of its word shingles that also occur in the document.

Fixed-length signatures would estimate Jaccard similarity, which is close to zero between a short item
and a long document. Items are therefore partitioned by size, and each partition has its own signature length k:
an item's signature is its k smallest shingle hashes. A document's signature is all of its hashes up to the
largest hash in any item signature, so it grows with the document. If k exceeds the number of shingles allowed
to be missing from the partition's largest item, a contained item always matches, so there are no false negatives.

Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    floor,
    get,
    least,
    lit,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from roadtally.cluster import broadcast_if_small, materialize, materialize_with_metrics
from roadtally.llm.ngrams import plain_words, word_ngrams
from roadtally.llm.tables import join_findings, select_keyed_texts
from roadtally.sources.scopes import apply_bloom_filter

# Item sizes within a size partition differ by less than 25%.
_SIZE_BITS = 2


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, threshold_pct: int = 80, width: int = 5
) -> DataFrame:
    """Flag documents that contain at least ``threshold_pct`` percent of any item's ``width``-word shingles.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Adds ``contaminated``, the distinct matching ``item_ids``
    in ascending order, and their maximum ``containment`` (0 if there is no match).

    Words are case-insensitive runs of letters and digits. An item with fewer than ``width`` words is a single
    shingle, and matches any document that contains those words consecutively. Texts without words never
    match. An item with a null id still flags the document, but is omitted from ``item_ids``.
    """
    items_df, metrics = materialize_with_metrics(
        _deduplicate_items(benchmark_df, threshold_pct, width),
        widths=collect_set("width"),
    )
    texts_df = select_keyed_texts(docs_df)
    widths = sorted(metrics["widths"] or [width])
    matches_df = _verify_candidates(
        _candidates(texts_df, items_df, threshold_pct, widths),
        texts_df,
        items_df,
        widths,
    )
    findings_df = matches_df.groupBy("doc_key").agg(
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_findings(docs_df, findings_df).withColumns(
        {
            "contaminated": col("containment").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "containment": zeroifnull("containment"),
        }
    )


def _needed(size: Column, threshold_pct: int) -> Column:
    """Return the minimum number of shingles, out of ``size``, required to reach ``threshold_pct`` percent."""
    return floor((size.cast("bigint") * threshold_pct + 99) / 100)


def _deduplicate_items(
    benchmark_df: DataFrame, threshold_pct: int, width: int
) -> DataFrame:
    """Return one ``item`` per distinct set of ``shingles``, with its shingle ``width``, ``size`` and ``item_ids``."""
    return (
        benchmark_df.select("item_id", plain_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .groupBy(sort_array(word_ngrams(col("words"), width)).alias("shingles"))
        .agg(
            collect_set("item_id").alias("item_ids"),
            least(F.min(F.size("words")), lit(width)).alias("width"),
        )
        .withColumns({"item": xxhash64("shingles"), "size": F.size("shingles")})
        .withColumn("needed", _needed(col("size"), threshold_pct))
    )


def _minhash_signatures(items_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return one row per item and ``minhash``, with the item's ``hits_needed`` and its size partition's ``least_size``."""
    size_range = expr(f"shiftleft(1, greatest(int(log2(size)) - {_SIZE_BITS}, 0))")
    min_size = col("size") - col("size") % size_range
    max_size = min_size + size_range - 1
    # Use one more hash than full recall requires, so that a single shared phrase does not produce a candidate.
    signature_length = least(
        max_size - _needed(max_size, threshold_pct) + 2, col("size")
    ).cast("int")
    hashes = sort_array(transform("shingles", lambda shingle: xxhash64(shingle)))
    return items_df.select(
        "item",
        _needed(min_size, threshold_pct).alias("least_size"),
        (signature_length - (col("size") - col("needed"))).alias("hits_needed"),
        explode(F.slice(hashes, 1, signature_length)).alias("minhash"),
    )


def _explode_shingles(texts_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per document, width and ``shingle``, with the shingle count as ``doc_size``. Builds no shingle array."""
    starts_df = (
        texts_df.select("doc_key", explode(array(plain_words("text"))).alias("words"))
        .withColumn("width", explode(lit(widths)))
        .withColumn("doc_size", F.size("words") - col("width") + 1)
        .filter("doc_size > 0")
        .withColumn("start", explode(sequence(lit(0), col("doc_size") - 1)))
    )
    words = (
        when(col("width") > offset, get("words", col("start") + offset))
        for offset in range(max(widths))
    )
    return starts_df.select(
        "doc_key", "doc_size", concat_ws(" ", *words).alias("shingle")
    )


def _bloom_filtered_join(
    docs_df: DataFrame, items_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join after a Bloom pre-filter, so only likely matches are shuffled when the benchmark is too large to broadcast."""
    return apply_bloom_filter(docs_df, items_df, join_key).join(
        broadcast_if_small(items_df), join_key, how
    )


def _candidates(
    texts_df: DataFrame, items_df: DataFrame, threshold_pct: int, widths: list[int]
) -> DataFrame:
    """Return the candidate (``doc_key``, ``item``) pairs whose signatures share at least ``hits_needed`` hashes."""
    item_signatures_df, metrics = materialize_with_metrics(
        _minhash_signatures(items_df, threshold_pct), cutoff=F.max("minhash")
    )
    doc_signatures_df = (
        _explode_shingles(texts_df, widths)
        .select("doc_key", "doc_size", xxhash64("shingle").alias("minhash"))
        .filter(col("minhash") <= (metrics["cutoff"] or 0))
    )
    return (
        _bloom_filtered_join(doc_signatures_df, item_signatures_df, "minhash", "inner")
        .filter("doc_size >= least_size")
        .groupBy("doc_key", "item", "hits_needed")
        .agg(count_distinct("minhash").alias("hits"))
        .filter("hits >= hits_needed")
        .select("doc_key", "item")
    )


def _verify_candidates(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    items_df: DataFrame,
    widths: list[int],
) -> DataFrame:
    """Return the candidates whose exact shingle overlap meets the threshold, with their ``containment``."""
    candidates_df = materialize(candidates_df)
    item_shingles_df = items_df.select("item", explode("shingles").alias("shingle"))
    candidate_texts_df = texts_df.join(
        broadcast_if_small(candidates_df.select("doc_key").distinct()),
        "doc_key",
        "left_semi",
    )
    distinct_shingles_df = item_shingles_df.select("shingle").distinct()
    matched_shingles_df = (
        _bloom_filtered_join(
            _explode_shingles(candidate_texts_df, widths),
            distinct_shingles_df,
            "shingle",
            "left_semi",
        )
        .drop("doc_size")
        .distinct()
    )
    return (
        candidates_df.join(broadcast_if_small(item_shingles_df), "item")
        .join(matched_shingles_df, ["doc_key", "shingle"])
        .groupBy("doc_key", "item")
        .agg(count("*").alias("shared"))
        .join(broadcast_if_small(items_df.drop("shingles")), "item")
        .filter("shared >= needed")
        .selectExpr("doc_key", "item_ids", "shared / size AS containment")
    )
