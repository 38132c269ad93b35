"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings

from roadtally.llm import crf, queries
from roadtally.llm.secret_examples import generate_credential, generate_hard_negative
from roadtally.llm.secrets import (
    MASK,
    PATTERNS,
    TAGGED_KIND,
    fit_secret_tagger,
    scan_secrets,
)
from roadtally.llm.spans import match_rules
from roadtally.llm.tables import load
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    text_strategy,
    with_conflicting_columns,
)


def find_secrets_naive(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(model: crf.ChainCrf, emissions: np.ndarray, tags) -> float:
    transitions = itertools.pairwise([crf.OUTSIDE, *tags, crf.OUTSIDE])
    return sum(emissions[i, tag] for i, tag in enumerate(tags)) + sum(
        model.transitions[transition] for transition in transitions
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(
        documents(spark, [(i, generate_text(i, 10 + i)) for i in range(300)])
    )


@settings(max_examples=500)
@given(
    text_strategy(
        *"=: '\"g😀", "Token", "api_key", "ſecret", "AKIA", "ABCDEF1", "abc12345"
    )
)
def test_secret_patterns_match_naive_regexes(text):
    assert match_rules(text, PATTERNS) == find_secrets_naive(text)


@pytest.mark.parametrize("seed", range(20))
def test_crf_decode_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    model = crf.ChainCrf(
        rng.normal(size=(12, 3)) * 3 + [seed % 7, 0, 0], rng.normal(size=(3, 3)) * 2
    )
    bounds = np.array([0, 5, 5, 6, 12])
    tags = model.decode(np.arange(12)[None], bounds)
    for start, end in itertools.pairwise(bounds):
        paths = itertools.product(range(3), repeat=end - start)
        assert tuple(tags[start:end]) == max(
            paths, key=lambda path: path_score(model, model.weights[start:end], path)
        )


def test_crf_gradients_match_finite_differences():
    rng, tags = np.random.default_rng(0), [0, 1, 2]
    model = crf.ChainCrf(rng.normal(size=(3, 3)), rng.normal(size=(3, 3)))

    def log_likelihood() -> float:
        scores = [
            path_score(model, model.weights, path)
            for path in itertools.product(range(3), repeat=3)
        ]
        return path_score(model, model.weights, tags) - np.logaddexp.reduce(scores)

    padded = np.array([[0], [1], [2], [2]])
    for params, gradient in zip(
        model,
        crf._compute_gradients(model, padded[None], padded, np.arange(4)[:, None] < 3),
    ):
        for index in np.ndindex(3, 3):
            baseline = log_likelihood()
            params[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_masks_unseen_credentials_but_not_hard_negatives(spark, tagger):
    rng = random.Random(99)
    examples = [generate_credential(rng) for _ in range(300)] + [
        (generate_hard_negative(rng), "", "") for _ in range(300)
    ]
    texts = [
        f"{generate_text(1000 + i, 40)} {''.join(parts)} {generate_text(2000 + i, 40)}"
        for i, parts in enumerate(examples)
    ]
    result = collect_by_doc_id(scan_secrets(documents(spark, enumerate(texts)), tagger))
    is_masked = [
        not any(
            part in result[i].redacted for part in re.findall(r"\w{6,}", examples[i][1])
        )
        for i in range(300)
    ]
    assert sum(is_masked) >= 285
    assert sum(bool(find_secrets_naive(text)) for text in texts[:300]) < 150
    assert (
        sum(
            any(span.kind == TAGGED_KIND for span in result[i].spans)
            for i in range(300, 600)
        )
        <= 9
    )


def test_query_reports_every_document_without_flagging_prose(spark, corpus_dir):
    result = collect_by_doc_id(queries.secret_spans(spark, corpus_dir))
    for doc_id, text in (
        load(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_secrets_naive(text)
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert result[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_handles_edge_case_rows(spark, tagger):
    long_text = generate_text(1, 200_000)
    secret = "ghp_x7Kq2LmN9vRt4WzY8bCd3FgH6jPs1UaE5oQi"
    edge_cases = [
        (1, None, None),
        (2, "", ""),
        (3, "?!", "?!"),
        (4, f"{long_text} {secret}", f"{long_text} {MASK}"),
        (None, f"😀 {secret} ba", f"😀 {MASK} ba"),
        (5, "ba token = 0123456789abcdef00 de", f"ba {MASK} de"),
        (5, "ba token = 0123456789abcdef00 de", f"ba {MASK} de"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in edge_cases]), "spans", "redacted", "draw"
    )
    result = scan_secrets(docs, tagger)
    assert result.select("doc_id", "text", "redacted").collect() == edge_cases
    assert collect_by_doc_id(result)[None].spans == [(TAGGED_KIND, 2, 2 + len(secret))]
    assert_columns_preserved(result, "draw")


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        scan_secrets(empty_df, fit_secret_tagger(empty_df, n_examples=200)).collect()
        == []
    )
