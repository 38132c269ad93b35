import random

from roadtally.llm import queries
from roadtally.llm.decontamination import find_contamination
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_no_python_udf_or_cross_join,
    assert_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.benchmark_contamination(spark, corpus_dir)
    assert result.filter("contaminated").count() > 0
    assert_same_rows(result, run_sql(queries.BENCHMARK_CONTAMINATION_SQL, corpus_dir))
    assert_no_python_udf_or_cross_join(result)


def test_containment_threshold_is_exact_across_item_sizes(spark):
    rng = random.Random(3)
    items = [
        (size, generate_text(size, size + 4))
        for size in [*range(1, 40), 63, 64, 100, 255, 256, 700]
    ]
    texts = []
    for size, text in items:
        for n_shared in {-(-size * 4 // 5) + offset for offset in (-1, 0)} | {size}:
            start = rng.randint(0, size - n_shared)
            excerpt = " ".join(text.split()[start : start + n_shared + 4])
            texts.append(
                f"{generate_text(len(texts) + 1000, rng.choice([0, 50, 3000]))} before {excerpt} after"
            )
    shingles_by_item = {item_id: shingles(text) for item_id, text in items}
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item_shingles in shingles_by_item.items()
                if 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
            ],
        )
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
    ]
    result = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert_same_rows(result.select("doc_id", "item_ids"), expected)


def test_items_shorter_than_a_shingle_are_found_inside_long_documents(spark):
    items = [
        (size, " ".join(f"item{size}word{i}" for i in range(size)))
        for size in range(1, 7)
    ]
    full_matches = [
        (size, f"{generate_text(size, 300)} {text} {generate_text(9, size % 2 * 300)}")
        for size, text in items
    ]
    partial_matches = [
        (-size, f"{generate_text(size, 300)} {text.partition(' ')[2]}")
        for size, text in items
    ]
    result = find_contamination(
        documents(spark, full_matches + partial_matches), benchmark(spark, items)
    )
    expected = [
        (doc_id, [doc_id] if doc_id > 0 else [])
        for doc_id, _ in full_matches + partial_matches
    ]
    assert_same_rows(result.select("doc_id", "item_ids"), expected)


def test_edge_case_rows(spark):
    item = "Which of the seven rivers runs north?"
    items = [
        (1, item),
        (1, item),
        (2, item.upper()),
        (3, None),
        (4, "?!"),
        (5, "Yes"),
        (None, "a b c d e f"),
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(1, 200_000)}\nWHICH of,  the seven\nrivers runs north"),
        (4, "yes, it is so"),
        (5, "yes!"),
        (6, "a b c d e f g"),
        (None, item),
        (7, item),
        (7, item),
        (7, "another text under the same id"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, edge_cases), "contaminated", "doc_key", "item", "shingle"
    )
    result = find_contamination(
        docs_df, with_conflicting_columns(benchmark(spark, items), "words", "size")
    )
    clean = (False, [], 0.0)
    leaked = (True, [1, 2], 1.0)
    short_match = (True, [5], 1.0)
    outcomes = [
        clean,
        clean,
        leaked,
        short_match,
        short_match,
        (True, [], 1.0),
        leaked,
        leaked,
        leaked,
        clean,
    ]
    expected = [
        (doc_id, *outcome) for (doc_id, _), outcome in zip(edge_cases, outcomes)
    ]
    assert_same_rows(
        result.select("doc_id", "contaminated", "item_ids", "containment"), expected
    )
    assert_columns_preserved(result, "doc_key", "item", "shingle")


def test_empty_tables(spark):
    assert not collect_by_doc_id(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    )[1].contaminated
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
