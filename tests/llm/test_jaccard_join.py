import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm import jaccard_regions, queries
from roadtally.llm.jaccard_join import drop_near_duplicates, jaccard_components
from roadtally.llm.neighbourhoods import shingle_sets
from tests.helpers import assert_same_rows, checkpoints, estimate_bits
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_ASCII))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    linkable = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and sets[i]
    ]
    component = {doc_id: {doc_id} for doc_id, _ in rows}
    n_links = [0] * len(rows)
    for i in linkable:
        for j in linkable:
            if i != j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                n_links[i] += 1
                merged = component[rows[i][0]] | component[rows[j][0]]
                component.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(doc_shingles), min(component[doc_id]), n)
        for (doc_id, _), doc_shingles, n in zip(rows, sets, n_links)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Build a corpus of near duplicates.

    It has a long chain, one large and several small clusters, exact duplicates, and texts that share only boilerplate.
    """
    rng = random.Random(1)
    words = generate_text(1, 800).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 600, 7)]
    texts += [
        apply_random_edits(generate_text(2, 150), rng.randint(0, 4), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(10 + i % 8, 80), rng.randint(0, 2), rng)
        for i in range(40)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + i, rng.randint(1, 30))}"
        for i in range(40)
    ]
    texts += [generate_text(200 + i, 200) for i in range(10)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("count_links", [True, False])
def test_regions_and_tiles_across_many_tasks_match_brute_force(
    spark, tangled, count_links
):
    result = jaccard_components(
        documents(spark, tangled), count_links=count_links, task_load=30_000
    )
    assert_same_rows(
        result, [row[: len(result.columns)] for row in brute_force_clusters(tangled)]
    )


def test_size_estimates_stay_bounded_across_levels(spark):
    words = generate_text(1, 400).split()
    rows = [(start, " ".join(words[start : start + 100])) for start in range(0, 280, 7)]
    with checkpoints(spark) as checkpointed_dfs:
        result = jaccard_components(documents(spark, rows), task_load=15_000)
    assert_same_rows(result, brute_force_clusters(rows))
    assert max(map(estimate_bits, checkpointed_dfs)) < 512


def test_pivot_search_within_task_finds_each_link_exactly_once(tangled):
    sets = [shingles(text) for _, text in tangled]
    hashed_sets = jaccard_regions.Sets(shingle_sets([text for _, text in tangled], 5))
    blocks = jaccard_regions.find_links(
        hashed_sets, np.zeros(len(sets), np.int64), 80, 0
    )
    links = sorted((min(pair), max(pair)) for block in blocks for pair in zip(*block))
    pairs = ((i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)))
    assert links == [
        (i, j)
        for i, j in pairs
        if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé \t\n\x0b\x1c\xa0\x00", max_size=30), min_size=2, max_size=2)
)
def test_hashing_preserves_shingle_set_and_intersection_sizes(texts):
    (left_hashes, right_hashes), (left, right) = shingle_sets(texts, 5), map(
        shingles, texts
    )
    assert (
        len(left_hashes),
        len(right_hashes),
        len(np.intersect1d(left_hashes, right_hashes)),
    ) == (len(left), len(right), len(left & right))


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    nine_words = "a b c d e f g h i"
    edge_cases = [
        *enumerate(
            [
                None,
                None,
                "",
                " \n",
                "Hi there",
                "hi\tTHERE",
                "É",
                "é",
                long_text,
                f"{long_text} more",
            ]
        ),
        (10, nine_words),
        (11, nine_words[:-2]),  # Jaccard similarity to document 10 is exactly 0.8
        (12, nine_words[4:]),
        (None, nine_words),
        (None, generate_text(2, 50)),
        (None, generate_text(6, 3)),
        (13, generate_text(3, 50)),
        (13, generate_text(3, 50)),
        (20, generate_text(4, 90)),
        (20, f"{generate_text(4, 90)} more"),
        (21, generate_text(5, 50)),
        (21, "hi there"),
        (22, generate_text(5, 50)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, edge_cases), "node", "text_key", "n_shingles"
    )
    assert_same_rows(jaccard_components(docs_df), brute_force_clusters(edge_cases))


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, ""),
        (9, ""),
        (7, generate_text(2, 100)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "component_id", "stays")
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(3,), (None,), (8,), (9,), (7,)]
    )
    assert_columns_preserved(deduplicated_df, "component_id", "stays")


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
