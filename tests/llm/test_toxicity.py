"""Tests for toxicity scoring. All insults are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadtally.llm import queries
from roadtally.llm.tables import load
from roadtally.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["zork", "blurg", "grumbler", "grumbling"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def brute_force_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    spans = [
        (a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
        if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    best = (offset + a, offset + b - 1, sum(scores[a:b]))
    return [
        *brute_force_maximal_segments(scores[:a], offset),
        best,
        *brute_force_maximal_segments(scores[b:], offset + b),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        words = generate_text(doc_id, 100).split()
        for _ in range(4 if doc_id % 5 == 0 else 0):
            words[rng.randrange(100)] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    texts += ["the innocent bystander is a zork"] * 50
    labels = [(i, int(i % 5 == 0 or i >= 400)) for i in range(450)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, [*enumerate(texts), (2, None)]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_maximal_segments(
        scores
    )


def test_held_out_f1_score_exceeds_threshold(spark, corpus_dir):
    labels = load(spark, corpus_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, corpus_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    pairs = [
        (row.predicted, row.toxic)
        for row in scored
        if row.held_out and row.toxic is not None
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.85


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(1, 50_000)} Zork ba BLURG zork {generate_text(2, 50_000)} grumbles, grumbler! zork"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Zork ba BLURG zork",
        "grumbles, grumbler! zork",
    ]
    assert row.predicted == 1


def test_deduplicates_toxic_texts_in_large_training_set(spark):
    common_words = "the river runs past our town".split()

    def make_text(seed: int, toxic: bool) -> str:
        words = [*generate_text(seed, 30).split(), *common_words, *INSULTS * toxic]
        return " ".join(random.Random(seed).sample(words, len(words)))

    def fit_model(rows: list[tuple[str, int]]):
        docs = documents(spark, enumerate(text for text, _ in rows))
        return fit_toxicity(
            docs,
            spark.createDataFrame(
                list(enumerate(toxic for _, toxic in rows)), LABEL_SCHEMA
            ),
        )

    rows = [(make_text(i, i < 2000), int(i < 2000)) for i in range(30_000)]
    baseline_model = fit_model(rows)
    model_with_duplicates = fit_model(rows + rows[:1] * 15_000)
    for expected, actual in zip(
        baseline_model.lexicon.value, model_with_duplicates.lexicon.value
    ):
        np.testing.assert_array_equal(expected, actual)
    assert model_with_duplicates.calibration == baseline_model.calibration
    scored = collect_by_doc_id(
        score_toxicity(
            documents(spark, [(1, " ".join(common_words)), (2, rows[0][0])]),
            model_with_duplicates,
        )
    )
    assert (scored[1].predicted, scored[2].predicted) == (0, 1)


def test_handles_edge_case_rows(spark, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "the innocent bystander"),
        (None, "zork blurg"),
        (4, "zork zork"),
        (4, "zork zork"),
    ]
    result = score_toxicity(
        with_conflicting_columns(
            documents(spark, edge_cases), "score", "passages", "toxic"
        ),
        model,
    )
    assert [row.predicted for row in result.collect()] == [0, 0, 0, 1, 1, 1]
    assert_columns_preserved(result, "toxic")
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_predicts_non_toxic_without_training_labels(spark):
    docs = documents(spark, [(1, "zork"), (2, None)])
    scored = collect_by_doc_id(
        score_toxicity(
            docs, fit_toxicity(docs, spark.createDataFrame([], LABEL_SCHEMA))
        )
    )
    assert 0 < scored[1].score == scored[2].score < 0.3
