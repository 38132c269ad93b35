"""Secret detection using regex patterns, plus a conditional random field (CRF) for the formats they miss.

The CRF tags each token based on its shape, the surrounding separators and words, and the file type. It is
trained on corpus excerpts: pattern matches and injected synthetic credentials are the positives, and the
remaining corpus tokens and injected hard negatives are the negatives.
"""

import random
import re
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from roadtally.llm import crf
from roadtally.llm.batches import flat_map_texts, map_texts
from roadtally.llm.secret_examples import generate_credential, generate_hard_negative
from roadtally.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    match_rules,
    outside_spans_mask,
    replace_spans,
)
from roadtally.llm.words import Words, build_char_table

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = (
    Rule(
        "assign",
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        lambda match: len(match[2]) >= 12,
        ":=",
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]{14,}")),
    Rule("hex", re.compile("[0-9a-f][0-9a-f]{15,}")),
)
PATTERN_KINDS = [rule.kind for rule in PATTERNS]
TAGGED_KIND = "tagged"
MASK = "[secret]"

_EXCERPT_CONTEXT_CHARS = 70
_FEATURE_HASH_BITS = 16
_N_FEATURE_TEMPLATES = 14

# One bit per character class. The last two bits cover other alphanumerics and all remaining characters.
_CHAR_CLASSES = (
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
)
_SEPARATORS = (" \t", "\r\n", "=", ":", "\"'", "_-", "+/", ".", "@")
_CHAR_CLASS_BITS = {
    char: 1 << bit
    for bit, chars in enumerate((*_CHAR_CLASSES, *_SEPARATORS))
    for char in chars
}
_OTHER_LETTER, _OTHER_SEPARATOR = 1 << 14, 1 << 15
_LENGTH_BINS = np.array([2, 3, 4, 5, 7, 9, 12, 16, 20, 24, 32, 48])


def fit_secret_tagger(docs: DataFrame, n_examples: int = 8_000) -> Broadcast:
    """Train the CRF on ``n_examples`` short excerpts, sampled by hash from across ``docs``.

    If the corpus is too small, excerpts are reused with different injected text. If it is empty,
    the CRF is trained on synthetic text only.
    """
    rng = random.Random(0)
    excerpts = _sample_excerpts(docs, n_examples) or [("", "", 0)]
    samples = [excerpts[i % len(excerpts)] for i in range(n_examples)]
    texts, secret_spans = zip(
        *(_make_training_example(before, after, rng) for before, after, _ in samples)
    )
    words = Words.of(list(texts))
    tags = np.full(len(words.starts), crf.OUTSIDE)
    for origin, spans in zip(words.origins, secret_spans):
        for start, end in sorted(spans, key=lambda span: span[1] - span[0]):
            first_token = np.searchsorted(words.ends, origin + start, side="right")
            span_tags = tags[first_token : np.searchsorted(words.starts, origin + end)]
            span_tags[:1], span_tags[1:] = crf.BEGIN, crf.INSIDE
    features = _extract_features(words, [file_kind for _, _, file_kind in samples])
    model = crf.train(
        features, tags, words.bounds, _N_FEATURE_TEMPLATES << _FEATURE_HASH_BITS
    )
    return docs.sparkSession.sparkContext.broadcast(tuple(model))


def scan_secrets(docs: DataFrame, tagger: Broadcast) -> DataFrame:
    """Add the ``spans`` of secrets and the ``redacted`` text, without a shuffle.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Pattern spans cover the full match
    and use the pattern's kind; additional CRF detections use ``TAGGED_KIND``. Spans are ordered by start and
    then by kind. Overlapping spans are replaced by a single ``MASK``. Null and empty texts have no spans and
    are left unchanged.
    """

    def scan_batch(texts: list[str]) -> list[tuple]:
        results = []
        for text, (starts, ends) in zip(
            texts, _predict_spans(texts, crf.ChainCrf(*tagger.value))
        ):
            spans: list[Span] = match_rules(text, PATTERNS)
            if len(starts):
                is_new = outside_spans_mask(spans, starts, ends)
                spans += [
                    (TAGGED_KIND, start, end)
                    for start, end in zip(
                        starts[is_new].tolist(), ends[is_new].tolist()
                    )
                ]
                spans.sort(key=lambda span: span[1])
            results.append(
                (
                    spans,
                    (
                        replace_spans(text, [(*span[1:], MASK) for span in spans])
                        if spans
                        else None
                    ),
                )
            )
        return results

    scan_result = col("spans")
    return docs.withColumn(
        "spans",
        map_texts("text", scan_batch, f"struct<spans: {SPANS_TYPE}, redacted: string>"),
    ).withColumns(
        {"spans": scan_result.spans, "redacted": coalesce(scan_result.redacted, "text")}
    )


def _predict_spans(
    texts: list[str], model: crf.ChainCrf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and end offsets of the predicted spans for each text."""
    words = Words.of(texts)
    tags = model.decode(
        _extract_features(words, list(map(_classify_file, texts))), words.bounds
    )
    first_tokens, last_tokens = crf.tags_to_spans(tags, words.bounds)
    span_bounds = np.searchsorted(first_tokens, words.bounds)
    for origin, low, high in zip(words.origins, span_bounds, span_bounds[1:]):
        yield words.starts[first_tokens[low:high]] - origin, words.ends[
            last_tokens[low:high]
        ] - origin


def _classify_file(text: str) -> int:
    """Return a category id encoding the file's size and its per-line density of config and code punctuation."""
    n_lines = text.count("\n") + 1
    config_bin, code_bin = (
        min(3, 4 * sum(map(text.count, markers)) // n_lines) for markers in ("=:", "{;")
    )
    return len(text).bit_length() // 3 << 4 | config_bin << 2 | code_bin


def _extract_features(words: Words, file_kinds: list[int]) -> np.ndarray:
    """Return hashed features, one row per template and one column per token. Templates use disjoint index ranges."""
    if not len(words.starts):
        return np.zeros((_N_FEATURE_TEMPLATES, 0), np.int32)
    text_indices = words.owners
    lengths = words.ends - words.starts

    def shift_within_text(values: np.ndarray, offset: int) -> np.ndarray:
        indices = np.arange(len(values)) + offset
        return np.roll(values, -offset) * (
            (indices >= words.bounds[text_indices])
            & (indices < words.bounds[text_indices + 1])
        )

    def classify_char(char: str) -> int:
        return _CHAR_CLASS_BITS.get(
            char, _OTHER_LETTER if char.isalnum() else _OTHER_SEPARATOR
        )

    char_table = build_char_table(
        words.codes,
        lambda char: classify_char(char) | char.isupper() << 16 | char.isdigit() << 17,
    )
    char_flags = char_table.astype(np.int32)[words.codes]
    class_masks = (
        np.bitwise_or.reduceat(
            char_flags, np.column_stack([words.starts, words.ends]).ravel()
        )
        & 0xFFFF
    )
    token_classes = class_masks[0::2].astype(np.int64)
    separators = class_masks[1::2].astype(np.int64)
    sep_before = shift_within_text(separators, -1)
    sep_after = shift_within_text(sep_before, 1)
    transitions = np.cumulative_sum(
        np.diff(char_flags >> 16) != 0, dtype=np.int32, include_initial=True
    )
    transition_rate = (
        6
        * (transitions[words.ends - 1] - transitions[words.starts]).astype(np.int64)
        // lengths
    )
    length_bin = np.searchsorted(_LENGTH_BINS, lengths, side="right")
    shape = token_classes << 4 | length_bin
    attached_to_prev, attached_to_next = (
        (sep > 0) & (sep & (_CHAR_CLASS_BITS[" "] | _CHAR_CLASS_BITS["\n"]) == 0)
        for sep in (sep_before, sep_after)
    )
    is_value = sep_before & (_CHAR_CLASS_BITS["="] | _CHAR_CLASS_BITS[":"]) > 0
    token_hashes = words.hashes()
    prev_hashes = shift_within_text(token_hashes, -1)

    templates = (
        shape,
        transition_rate << 4 | length_bin,
        token_hashes,
        words.hashes(4) * (lengths > 4),
        prev_hashes + is_value,
        shift_within_text(token_hashes, -2) * is_value,
        shift_within_text(token_hashes, 1) * attached_to_next,
        sep_before,
        sep_after,
        sep_before << 16 | token_classes,
        (shift_within_text(shape, -1) + 1) * attached_to_prev,
        (shift_within_text(shape, 1) + 1) * attached_to_next,
        (transition_rate << 16 | token_classes) << 1 | (lengths >= 16),
        np.array(file_kinds)[text_indices] << 1 | (transition_rate > 0),
    )
    features = np.empty((_N_FEATURE_TEMPLATES, len(token_hashes)), np.int32)
    for i, values in enumerate(templates):
        features[i] = (
            values.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _FEATURE_HASH_BITS
        ) + (i << _FEATURE_HASH_BITS)
    return features


def _sample_excerpts(docs: DataFrame, n: int) -> list[tuple[str, str, int]]:
    """Sample up to ``n`` excerpts as ``(before, after, file_kind)``, each split at a hash-selected position."""

    def extract_excerpts(texts: list[str], batch) -> dict:
        hashes = batch["draw"].to_pylist()
        offsets = [
            text.rfind(" ", 0, doc_hash % len(text)) + 1
            for text, doc_hash in zip(texts, hashes)
        ]
        return {
            "before": [
                text[max(0, offset - _EXCERPT_CONTEXT_CHARS) : offset]
                for text, offset in zip(texts, offsets)
            ],
            "after": [
                text[offset : offset + _EXCERPT_CONTEXT_CHARS]
                for text, offset in zip(texts, offsets)
            ],
            "kind": list(map(_classify_file, texts)),
            "draw": hashes,
        }

    hashed_docs = docs.select("text", xxhash64("doc_id", "text").alias("draw")).filter(
        "text != ''"
    )
    sampled_docs = hashed_docs.filter(
        pmod(xxhash64("draw"), lit(max(1, docs.count()))) < 2 * n
    )
    excerpts = flat_map_texts(
        sampled_docs,
        extract_excerpts,
        "before string, after string, kind int, draw bigint",
    )
    return [
        tuple(row)
        for row in excerpts.distinct().orderBy("draw").limit(n).drop("draw").collect()
    ]


def _make_training_example(
    before: str, after: str, rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Inject a credential or hard negative into an excerpt, returning the text and the spans of all its secrets."""
    prefix, secret, suffix = (
        generate_credential(rng)
        if rng.random() < 0.5
        else (generate_hard_negative(rng), "", "")
    )
    head = rng.choice([before, before, before, f"{before}\n", ""]) + prefix
    text = (
        head
        + secret
        + suffix
        + rng.choice([f" {after}", f" {after}", f". {after}", f"\n{after}", ""])
    )
    injected_spans = [(len(head), len(head) + len(secret))] if secret else []
    matches = (
        match
        for rule in PATTERNS
        for match in rule.pattern.finditer(text)
        if rule.valid(match)
    )
    return text, injected_spans + [
        match.span(match.lastindex or 0) for match in matches
    ]
