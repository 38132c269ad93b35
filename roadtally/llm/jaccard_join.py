"""Exact metric-space self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated into one weighted set. The sets are first blocked into neighbourhoods such
that no link crosses a neighbourhood boundary. Each neighbourhood is an initial region. A region too large for
one task is recursively partitioned by pivots into Voronoi regions, with boundary sets replicated according to
the triangle inequality. The recursion continues inside each task; see ``jaccard_regions``.

Pivots cannot partition a single dense cluster. Its core (the sets close to its pivot) is known to be linked
without pairwise comparison, and the remaining comparisons are distributed as tiles. Tasks return one row per
set rather than per pair, so a large group of near-duplicates causes neither task skew nor a large result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from roadtally.cluster import (
    broadcast_if_small,
    materialize,
    prepare_join_side,
    ensure_parallelism,
    drop_size_estimate,
)
from roadtally.llm import jaccard_regions
from roadtally.llm.batches import map_texts
from roadtally.llm.jaccard_regions import (
    MASK_BITS,
    MAX_RETAINED_FRACTION,
    N_PIVOTS,
    Sets,
)
from roadtally.llm.neighbourhoods import (
    find_isolated_docs,
    shingle_sets,
    with_neighbourhoods,
)
from roadtally.operators.graphs import find_connected_components

MAX_TASK_LOAD = 2_000_000

# Fixed overhead added to a set's size to estimate its load. This also bounds the number of sets per task.
_LOAD_PER_SET = 1_000

_MAX_SPARK_LEVELS = MASK_BITS // 2
_LEFT_BIT = 1 << MASK_BITS
_RIGHT_BIT = 2 << MASK_BITS

_MEMBER_COLUMNS = ["text_key", "node", "copies", "shingles"]
_LINK_SCHEMA = "text_key binary, node bigint, partner bigint, n_links bigint"


def jaccard_components(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    count_links: bool = True,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row of ``docs``.

    Two rows are linked if their sets of ``width``-word shingles, compared as 64-bit hashes, have a Jaccard
    similarity of at least ``percent`` percent. ``component_id`` is the smallest id in the connected component,
    and ``n_links`` is the number of directly linked rows. With ``count_links=False``, large groups of
    near-duplicates need far fewer comparisons. ``task_load`` bounds the number of shingles joined per task.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width`` words has
    one shingle. Null texts and texts without words have no shingles and no links. Duplicate rows link to each
    other, and rows with the same id share a component. A row with a null id has no links and a null component.
    """
    texts = ensure_parallelism(
        docs.select(col("doc_id").cast("bigint"), "text")
    ).withColumn("text_key", _text_key())
    profiles = _profile_documents(texts, percent, width)
    sets = _distinct_shingle_sets(texts, profiles.where("n_shingles IS NULL"), width)
    linkable = sets.where("node IS NOT NULL AND size(shingles) > 0")
    regions = with_neighbourhoods(linkable, percent).withColumn(
        "region", col("neighbourhood").cast("string")
    )
    links = materialize(_join_regions(regions, percent, count_links, task_load))

    set_sizes = sets.select(
        "text_key", "node", "copies", size("shingles").alias("set_size")
    )
    duplicate_id_rows = (
        profiles.where("shared_id")
        .distinct()
        .join(set_sizes.where("set_size > 0"), "text_key")
    )
    edges = (
        links.select("node", "partner")
        .union(duplicate_id_rows.select("node", "doc_id"))
        .where("node != partner")
        .selectExpr("greatest(node, partner) AS high", "least(node, partner) AS low")
        .distinct()
    )
    link_counts = links.groupBy("text_key").agg(F.sum("n_links").alias("outside_links"))
    is_linkable = col("doc_id").isNotNull() & (col("set_size") > 0)
    result = (
        profiles.join(
            broadcast_if_small(set_sizes.join(link_counts, "text_key", "left")),
            "text_key",
            "left",
        )
        .withColumns(
            {
                "node": when(is_linkable, col("node")).otherwise(col("doc_id")),
                "linking": is_linkable,
            }
        )
        .join(
            broadcast_if_small(
                find_connected_components(edges, []).select("node", "root")
            ),
            "node",
            "left",
        )
        .selectExpr(
            "doc_id",
            "bigint(coalesce(n_shingles, set_size)) AS n_shingles",
            "coalesce(root, node) AS component_id",
            "if(linking, copies - 1 + zeroifnull(outside_links), 0) AS n_links",
        )
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each component of ``jaccard_components``.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    components = jaccard_components(docs, percent, width, count_links=False).where(
        "doc_id IS NOT NULL"
    )
    id_status = components.groupBy("doc_id").agg(
        expr("min(component_id) = doc_id AS stays"), expr("count(*) AS n")
    )
    flagged_ids, stats = prepare_join_side(
        id_status.where("NOT stays OR n > 1"), repeated=count_if("stays")
    )
    deduplicated = docs.join(flagged_ids.select("doc_id"), "doc_id", "left_anti")
    if stats["repeated"]:
        duplicate_id_docs = docs.join(
            flagged_ids.where("stays").select("doc_id"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_id_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated


def _text_key() -> Column:
    """Return a 128-bit hash of the ``text`` column."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def _profile_documents(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and ``shared_id`` flag, plus ``n_shingles`` if provably isolated."""
    duplicate_ids = (
        texts.groupBy("doc_id")
        .count()
        .where("count > 1")
        .selectExpr("doc_id", "true AS shared_id")
    )
    isolated = find_isolated_docs(
        texts.select("doc_id", "text"), percent, width
    ).withColumnRenamed("doc_id", "sole_id")
    return materialize(
        texts.drop("text")
        .join(broadcast_if_small(duplicate_ids), "doc_id", "left")
        .withColumn("sole_id", when(col("shared_id").isNull(), col("doc_id")))
        .join(isolated, "sole_id", "left")
        .selectExpr(
            "doc_id", "text_key", "shared_id IS NOT NULL AS shared_id", "n_shingles"
        )
    )


def _distinct_shingle_sets(
    texts: DataFrame, profiles: DataFrame, width: int
) -> DataFrame:
    """Return ``shingles``, the number of ``copies`` and the smallest id (``node``) per distinct text in ``profiles``."""
    distinct_texts = profiles.groupBy("text_key").agg(
        F.min("doc_id").alias("node"),
        count("doc_id").alias("copies"),
        F.max("shared_id").alias("shares_node"),
    )
    canonical_keys, stats = prepare_join_side(
        distinct_texts.withColumn("id_key", xxhash64("node")),
        n_unsure=count_if(expr("shares_node OR node IS NULL")),
    )
    canonical_texts = texts.withColumn("id_key", xxhash64("doc_id")).join(
        canonical_keys, ["text_key", "id_key"]
    )
    if stats["n_unsure"]:
        canonical_texts = canonical_texts.dropDuplicates(["text_key"])
    shingles = map_texts(
        "text", lambda batch: shingle_sets(batch, width), "array<bigint>"
    )
    return materialize(
        canonical_texts.select(
            "text_key", "node", "copies", "shares_node", shingles.alias("shingles")
        )
    )


def _join_regions(
    regions: DataFrame, percent: int, count_links: bool, task_load: int
) -> DataFrame:
    """Return ``_LINK_SCHEMA`` rows, each with a partial link count for a set and a ``partner`` in its component."""
    active = regions.selectExpr(
        *_MEMBER_COLUMNS,
        "region",
        "0L AS mask",
        "bigint(NULL) AS core",
        "bigint(NULL) AS parent_load",
    )
    links = None
    for level in range(_MAX_SPARK_LEVELS + 1):
        active = drop_size_estimate(materialize(active))
        loads = active.groupBy("region", "parent_load").agg(
            F.sum(_estimate_load()).alias("load"),
            F.sum(when(col("core").isNotNull(), _estimate_load())).alias("core_load"),
        )
        has_shrunk = coalesce(
            col("load") <= MAX_RETAINED_FRACTION * col("parent_load"), lit(True)
        )
        oversized, stats = prepare_join_side(
            loads.where(col("load") > task_load)
            .withColumn("splits", has_shrunk & lit(level < _MAX_SPARK_LEVELS))
            .drop("parent_load"),
            n_splitting=count_if("splits"),
        )
        level_links = _join_regions_locally(
            active.join(oversized, "region", "left_anti"), percent
        )
        if stats["n_rows"] > stats["n_splitting"]:
            clusters = active.join(oversized.where("NOT splits"), "region")
            level_links = level_links.union(
                _join_regions_locally(_tile_clusters(clusters, task_load), percent)
            ).union(_core_links(clusters))
        links = level_links if links is None else links.union(level_links)
        if not stats["n_splitting"]:
            break
        # Sets within half the radius of a pivot are pairwise linked; those within the full radius are connected.
        core_percent = (100 + percent) / 2 if count_links else percent
        active = _split_regions(
            active.join(oversized.where("splits"), "region"),
            level,
            percent,
            core_percent,
            task_load,
        )
    return links


def _estimate_load() -> Column:
    return size("shingles") + _LOAD_PER_SET


def _to_sets(table: pa.Table) -> Sets:
    return Sets(list(table["shingles"].to_numpy()))


def _split_regions(
    members: DataFrame, level: int, percent: int, core_percent: float, task_load: int
) -> DataFrame:
    """Split each region into Voronoi regions. Each task gets one partition of a region and the same pivot sample."""
    sample_hash = xxhash64(lit(level), "text_key")
    n_partitions = ceil(col("load") / task_load)
    sample = (
        members.groupBy(
            "region", "load", pmod(sample_hash, lit(N_PIVOTS)).alias("place")
        )
        .agg(min_by(struct("node", "shingles"), sample_hash).alias("drawn"))
        .select(
            col("region").alias("origin"),
            "place",
            "drawn.*",
            n_partitions.alias("n_parts"),
        )
    )

    def assign_regions(partition: pa.Table, candidates: pa.Table) -> pa.Table:
        children = [pa.Table.from_pylist([], arrow_schema)]
        if len(partition):
            candidates = candidates.sort_by("place")
            sets = _to_sets(partition)
            pivots = candidates.take(
                jaccard_regions.choose_pivots(_to_sets(candidates), percent)
            )
            pivot_sets = _to_sets(pivots).members
            for i, (rows, is_replica) in enumerate(
                jaccard_regions.split(sets, pivot_sets, percent)
            ):
                masks = (
                    partition["mask"].to_numpy()[rows]
                    | is_replica.astype(np.int64) << level
                )
                intersection, union = (
                    sizes[rows] for sizes in sets.overlaps(pivot_sets[i])
                )
                in_core = (masks == 0) & (100 * intersection >= core_percent * union)
                child = {
                    **{name: partition[name].take(rows) for name in _MEMBER_COLUMNS},
                    "region": [f"{partition['region'][0]}/{i}"] * len(rows),
                    "mask": masks,
                    "core": pa.array(
                        np.full(len(rows), pivots["node"][i].as_py()), mask=~in_core
                    ),
                    "parent_load": partition["load"].take(rows),
                }
                children.append(pa.table(child, arrow_schema))
        return pa.concat_tables(children)

    output_schema = members.select(
        *_MEMBER_COLUMNS, "region", "mask", "core", "parent_load"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    partitions = members.withColumn(
        "part", pmod(xxhash64(sample_hash), n_partitions)
    ).groupBy("region", "part")
    replicated_samples = sample.withColumn(
        "copy", expr("explode(sequence(0, n_parts - 1))")
    ).groupBy("origin", "copy")
    return partitions.cogroup(replicated_samples).applyInArrow(
        assign_regions, output_schema
    )


def _tile_clusters(clusters: DataFrame, task_load: int) -> DataFrame:
    """Hash-partition each cluster into strips and create a region per pair of strips, skipping core-core pairs."""
    in_core = col("core").isNotNull()
    n_core_strips = ceil(2 * zeroifnull("core_load") / task_load)
    n_outer_strips = ceil(2 * (col("load") - zeroifnull("core_load")) / task_load)
    key_hash = xxhash64("text_key")
    strip = col("strip")
    other_strip = col("other")
    side_bit = (
        when(strip < other_strip, _LEFT_BIT)
        .when(strip > other_strip, _RIGHT_BIT)
        .otherwise(0)
    )
    return (
        clusters.where(n_outer_strips > 0)
        .withColumn(
            "strip",
            when(in_core, n_outer_strips + pmod(key_hash, n_core_strips)).otherwise(
                pmod(key_hash, n_outer_strips)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(in_core, n_outer_strips).otherwise(
                        n_outer_strips + n_core_strips
                    )
                    - 1,
                )
            ),
        )
        .withColumn(
            "region",
            concat_ws(
                " ", "region", least(strip, other_strip), greatest(strip, other_strip)
            ),
        )
        .withColumn("mask", col("mask").bitwiseOR(side_bit))
    )


def _core_links(clusters: DataFrame) -> DataFrame:
    """Return the links within each cluster's core, which follow from the triangle inequality."""
    cores = clusters.where("core IS NOT NULL").drop("shingles")
    totals = broadcast_if_small(
        cores.groupBy("region").agg(F.sum("copies").alias("total"))
    )
    return cores.join(totals, "region").selectExpr(
        "text_key", "node", "core AS partner", "total - copies AS n_links"
    )


def _join_regions_locally(members: DataFrame, percent: int) -> DataFrame:
    """Self-join each region, which must fit in one task, and aggregate its links per set."""

    def join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("node")
        masks = region["mask"].to_numpy()
        copies = region["copies"].to_numpy()
        roots = np.arange(len(region))
        n_links = np.zeros(len(region), np.int64)
        for left, right in jaccard_regions.find_links(
            _to_sets(region), masks, percent, _MAX_SPARK_LEVELS
        ):
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = jaccard_regions.merge_components(roots, left, right)
        columns = {
            "text_key": region["text_key"],
            "node": region["node"],
            "partner": region["node"].take(roots),
        }
        return pa.table(columns | {"n_links": n_links}).filter(n_links > 0)

    return (
        members.select(*_MEMBER_COLUMNS, "region", "mask")
        .groupBy("region")
        .applyInArrow(join_region, _LINK_SCHEMA)
    )
