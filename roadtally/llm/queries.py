"""Queries that run each operator on its full table with production parameters. ``sf_dir`` is the table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from roadtally.cluster import ensure_parallelism, new_work_dir
from roadtally.llm import (
    bpe,
    decontamination,
    jaccard_join,
    licenses,
    pii,
    search,
    secrets,
    sharding,
    toxicity,
)
from roadtally.llm.main_text import extract_main_text
from roadtally.llm.spans import format_spans, filter_by_kind
from roadtally.llm.tables import load

N_SHARDS = 24
QUERY_STRIDE = 20
N_NEIGHBOURS = 20


def _span_report(scanned: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Return per-kind counts and a digest of the pattern-matched spans, plus a listing of all spans."""
    spans = col("spans")
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the direct identifiers in each document and the terms that disclose them."""
    return _span_report(
        pii.sanitize(load(spark, sf_dir, "documents")), pii.IDENTIFIER_KINDS
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards on disk and return each written row's size, checksum and position."""
    written = sharding.write_shards(
        load(spark, sf_dir, "documents"), new_work_dir(spark, "shards"), N_SHARDS
    )
    return written.selectExpr(
        "doc_id",
        "zeroifnull(octet_length(text)) + 8L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every text, returning digests of the token ids and the decoded bytes."""
    encoded = bpe.encode_documents(
        ensure_parallelism(load(spark, sf_dir, "documents")), bpe.Tokenizer(spark)
    )
    return bpe.with_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences whose text appears in each document."""
    return licenses.scan_licenses(load(spark, sf_dir, "documents")).select(
        "doc_id", "license", "dice", "licenses"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets detected in each document by the patterns and the tagger."""
    docs = load(spark, sf_dir, "documents")
    return _span_report(
        secrets.scan_secrets(ensure_parallelism(docs), secrets.fit_secret_tagger(docs)),
        secrets.PATTERN_KINDS,
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items that each document contains."""
    annotated = decontamination.find_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    return annotated.select("doc_id", "contaminated", "item_ids", "containment")


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
split AS (SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM texts),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0),
shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM split, widths WHERE len(words) >= width AND (NOT is_item OR width = least(len(words), 5))),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
leaks AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / size AS containment
    FROM shingles d JOIN items i USING (shingle) WHERE NOT d.is_item
    GROUP BY d.id, i.id, size HAVING 100 * count(*) >= 80 * size),
found AS (SELECT doc_id, list(item_id ORDER BY item_id) AS item_ids, max(containment) AS most FROM leaks GROUP BY 1)
SELECT doc_id, most IS NOT NULL AS contaminated, coalesce(item_ids, []) AS item_ids, coalesce(most, 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
"""


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, by inner product after quantisation."""
    vectors = search.quantize(load(spark, sf_dir, "embeddings"))
    return search.top_k(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(ensure_parallelism(load(spark, sf_dir, "pages")))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at a Jaccard threshold of 0.8."""
    return jaccard_join.jaccard_components(load(spark, sf_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(origin) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
"""


def _is_holdout() -> Column:
    """Return true for the quarter of documents whose labels are held out for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return toxicity.fit_toxicity(
        load(spark, sf_dir, "documents"),
        load(spark, sf_dir, "labels").filter(~_is_holdout()),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and the passages that contribute to it."""
    scored = toxicity.score_toxicity(
        ensure_parallelism(load(spark, sf_dir, "documents")),
        toxicity_model(spark, sf_dir),
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "passages"
    )
