"""Tests for PII detection and sanitization. All names, addresses and numbers are synthetic."""

import hashlib
import re

from hypothesis import given, settings

from roadtally.llm import pii, queries
from roadtally.llm.pii import IDENTIFIERS, SanitizationPolicy, sanitize
from roadtally.llm.spans import match_rules
from roadtally.llm.tables import load
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    text_strategy,
    with_conflicting_columns,
)


def find_pii_naive(text: str) -> list[tuple]:
    """Find PII spans with simple reference regexes, which can take quadratic time."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000)
@given(
    text_strategy(*"a_@.+- (é😀017", "b.c", "255.", "256.", "1.2.", "0000", "4242 4242")
)
def test_identifier_rules_match_naive_regexes(text):
    assert match_rules(text, IDENTIFIERS) == find_pii_naive(text)


def test_query_reports_pii_for_every_document(spark, corpus_dir):
    result = collect_by_doc_id(queries.personal_data(spark, corpus_dir))
    for doc_id, text in (
        load(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    ):
        spans = find_pii_naive(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert result[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_generalizes_or_redacts_disclosing_terms_across_corpus(spark):
    def pad_with_filler(seed: int, phrase: str) -> str:
        return f"{generate_text(seed, 12)} {phrase} {generate_text(seed + 500, 12)}"

    texts = [
        pad_with_filler(i, "write to Quillfeather at qf@example.org") for i in range(5)
    ]
    texts += [
        pad_with_filler(i, "Gloomitis needs zapamycin, an antigloom")
        for i in range(5, 10)
    ]
    texts += [
        pad_with_filler(i, "write to us at once, an aspirin needs water")
        for i in range(10, 200)
    ]
    texts += ["Copied boilerplate by Rarename, 10.1.2.3"] * 20
    texts += ["Ask Quillfeather about ZAPAMYCIN and aspirin, says Rarename"]
    hypernyms = {
        "zapamycin": "antigloom",
        "antigloom": "drug",
        "aspirin": "drug",
        "drug": "drug",
    }
    policy = SanitizationPolicy(protected=["gloomitis"], broader=hypernyms, alpha=1.2)
    result = collect_by_doc_id(sanitize(documents(spark, enumerate(texts)), policy))
    assert result[0].sanitized == pad_with_filler(0, "write to [removed] at [email]")
    assert result[5].sanitized == pad_with_filler(5, "[protected] needs drug, an drug")
    assert all(result[i].sanitized == texts[i] for i in range(10, 200))
    assert result[200].sanitized == "Copied boilerplate by Rarename, [ip]"
    assert (
        result[220].sanitized == "Ask [removed] about drug and aspirin, says Rarename"
    )


def test_redacts_terms_up_to_document_frequency_threshold(spark):
    # The entity appears in 4 of 110 documents. A term that co-occurs with every mention and appears in n documents
    # has a PMI of log(110 / n), which is at least half of log(110 / 4) for n <= 20.
    texts = (
        [f"{generate_text(i, 3)} rarer gloomitis commoner" for i in range(4)]
        + ["rarer commoner"] * 16
        + ["commoner"]
    )
    policy = SanitizationPolicy(protected=["gloomitis"], alpha=2)
    result = collect_by_doc_id(
        sanitize(documents(spark, enumerate(texts + ["other"] * 89)), policy)
    )
    assert result[4].sanitized == "[removed] commoner"


def test_redacts_disclosing_terms_at_any_distance_from_entity(spark):
    texts = [f"Quillfeather {generate_text(i, 200)} qf@example.org" for i in range(3)]
    texts += [
        f"{generate_text(i, 50)} {'regards ' * 12}Inkwell iw@example.org"
        for i in range(3, 6)
    ]
    texts += [f"{generate_text(i, 200)} regards" for i in range(6, 100)]
    expected = [
        re.sub(r"\S+@\S+", "[email]", re.sub("Quillfeather|Inkwell", "[removed]", text))
        for text in texts
    ]
    result = sanitize(documents(spark, enumerate(texts)))
    assert_same_rows(result.select("doc_id", "sanitized"), list(enumerate(expected)))


def test_skips_corpus_wide_counts_for_terms_shared_by_many_entities(spark, monkeypatch):
    frequency_dfs = []
    original_fn = pii._document_frequencies
    monkeypatch.setattr(
        pii,
        "_document_frequencies",
        lambda *args: frequency_dfs.append(original_fn(*args)) or frequency_dfs[-1],
    )
    shared_text = generate_text(1, 200)
    texts = [f"{shared_text} note{i} user{i % 10}@example.org" for i in range(30)]
    texts += [
        f"{shared_text} note{i} Quillfeather Inkwell qf@example.org"
        for i in range(30, 33)
    ]
    result = collect_by_doc_id(
        sanitize(documents(spark, enumerate(texts + [f"{shared_text} Inkwell"] * 50)))
    )
    assert result[30].sanitized == f"{shared_text} note30 [removed] Inkwell [email]"
    assert_same_rows(frequency_dfs[0].select("n_term"), [(3,), (53,)])


def test_handles_edge_case_rows(spark):
    long_text = f"{'a' * 300_000} {'9' * 300_000}.1.1.1 @ "
    edge_cases = [
        (1, None, None),
        (2, "", ""),
        (3, f"{long_text}x@example.org", f"{long_text}[email]"),
        (None, "😀 +1 (555) 010-9999", "😀 [phone]"),
        (4, "4242 4242 4242 4242", "[card]"),
        (4, "4242 4242 4242 4242", "[card]"),
        (4, "4242 4242 4242 4243", "4242 4242 4242 4243"),
        (5, "root@10.0.0.1!", "[email]!"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in edge_cases]),
        "spans",
        "sanitized",
        "doc_key",
        "term",
    )
    result = sanitize(docs)
    assert_same_rows(result.select("doc_id", "text", "sanitized"), edge_cases)
    assert collect_by_doc_id(result)[None].spans == [("phone", 2, 19, "[phone]")]
    assert_columns_preserved(result, "doc_key", "term")


def test_handles_empty_input(spark):
    assert sanitize(documents(spark, [])).collect() == []
