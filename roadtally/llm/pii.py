"""PII detection and redaction for direct identifiers and the terms that disclose them.

Implements sanitisation by information content (Sánchez and Batet, 2016). An entity c has information content
IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log(p(c, t) / (p(c) p(t))). A term is unsafe if
it discloses at least IC(c) / alpha of some protected entity. Probabilities are fractions of all documents,
and c and t co-occur in every document that contains both. An unsafe term is generalised or removed
wherever it occurs, since it is most revealing where the entity itself is not mentioned.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    format_string,
    inline,
    lit,
    min_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from roadtally.cluster import broadcast_if_small, materialize, ensure_parallelism
from roadtally.llm.batches import flat_map_texts, decode_strings
from roadtally.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    match_rules,
    outside_spans_mask,
    replace_spans,
)
from roadtally.llm.tables import DOC_KEY_TYPE, join_findings, select_keyed_texts
from roadtally.llm.words import Words, distinct, mix64, ranges


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_valid_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The first two patterns also consume prefixes that never complete a match, which keeps the scan linear.
IDENTIFIERS = (
    Rule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
        "@",
    ),
    Rule(
        "ip", re.compile(r"[0-9][0-9]*((?:\.[0-9]+){3})?"), _is_valid_ip, "0123456789"
    ),
    Rule(
        "card", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_valid_card_number, "0123456789"
    ),
    Rule(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
        "+",
    ),
)
IDENTIFIER_KINDS = [rule.kind for rule in IDENTIFIERS]
KINDS = [*IDENTIFIER_KINDS, "protected", "disclosure"]
REMOVED = "[removed]"

_FILTER_BITS = 22


@dataclass(frozen=True)
class SanitizationPolicy:
    """Entities to protect in addition to the direct identifiers, and the disclosure thresholds."""

    protected: Sequence[str] = ()  # names or phrases, matched case-insensitively
    broader: Mapping[str, str] = field(
        default_factory=dict
    )  # word -> generalisation; entries may chain
    alpha: float = (
        1.05  # 1 flags only terms that uniquely identify an entity; higher is stricter
    )
    min_contexts: int = (
        3  # distinct texts an entity-term pair must occur in, so duplicates are not evidence
    )

    def rules(self) -> Sequence[Rule]:
        phrases = "|".join(
            map(re.escape, sorted(filter(None, self.protected), key=len, reverse=True))
        )
        protected_rule = Rule(
            "protected", re.compile(rf"(?<!\w)(?:{phrases})(?!\w)", re.IGNORECASE)
        )
        return (*IDENTIFIERS, protected_rule) if phrases else IDENTIFIERS


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Add the PII ``spans`` and the ``sanitized`` text.

    A span has a ``kind`` from ``KINDS``, a ``start`` and an exclusive ``end`` in code points, and a
    ``replacement``. Spans are ordered by start and then by kind. An entity is replaced by its kind in brackets.
    An unsafe word is replaced by its nearest safe generalisation, falling back to ``REMOVED``. Null and empty
    texts have no spans and are left unchanged.
    """
    texts = ensure_parallelism(select_keyed_texts(docs))
    taxonomy = _Taxonomy(policy.broader)
    mentions = materialize(_find_entity_mentions(texts, policy, taxonomy))
    unsafe_terms = materialize(
        _find_unsafe_terms(mentions, texts, docs.count(), policy, taxonomy)
    )
    replacements = broadcast_if_small(taxonomy.replacements(unsafe_terms))
    disclosures = _find_term_occurrences(
        texts, _build_term_filter(unsafe_terms), policy
    ).join(replacements, "term")
    spans = (
        mentions.select("doc_key", inline("spans"))
        .withColumn("replacement", format_string("[%s]", "kind"))
        .unionByName(
            disclosures.selectExpr(
                "doc_key", "'disclosure' AS kind", "start", "end", "replacement"
            )
        )
    )
    span = struct("kind", "start", "end", "replacement").alias("span")
    sorted_spans = sort_array(
        collect_set(struct("start", array_position(lit(KINDS), col("kind")), span))
    )
    annotated = join_findings(
        docs, spans.groupBy("doc_key").agg(sorted_spans["span"].alias("spans"))
    )
    return annotated.withColumns(
        {"spans": coalesce("spans", array()), "sanitized": _sanitized_text()}
    )


class _Taxonomy:
    """Maps each word to its generalisations, nearest first. A word also counts as an occurrence of each of them."""

    def __init__(self, broader: Mapping[str, str]):
        def hash_phrase(phrase: str) -> int:
            return int(Words.of([phrase]).hashes().sum())

        self._rows = []
        for word in broader:
            path = [word]
            while (label := broader.get(path[-1])) and label not in path:
                self._rows.append(
                    (hash_phrase(word), len(path), hash_phrase(label), label)
                )
                path.append(label)
        self._rows.sort()
        self._terms, self._ancestors = (
            np.array([row[i] for row in self._rows], np.int64) for i in (0, 2)
        )

    def extended(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms followed by their generalisations, and the index of each entry's source term."""
        starts = np.searchsorted(self._terms, terms)
        counts = np.searchsorted(self._terms, terms, side="right") - starts
        matched = np.flatnonzero(counts)
        ancestors = self._ancestors[ranges(starts[matched], counts[matched])]
        return np.append(terms, ancestors), np.append(
            np.arange(len(terms)), np.repeat(matched, counts[matched])
        )

    def replacements(self, unsafe_terms: DataFrame) -> DataFrame:
        """Return the ``replacement`` for each unsafe ``term``."""
        ancestors = unsafe_terms.sparkSession.createDataFrame(
            self._rows, "term bigint, depth int, ancestor bigint, label string"
        )
        safe_ancestors = ancestors.join(
            unsafe_terms.selectExpr("term AS ancestor"), "ancestor", "left_anti"
        )
        nearest = safe_ancestors.groupBy("term").agg(
            min_by("label", "depth").alias("label")
        )
        replacement = coalesce("label", lit(REMOVED)).alias("replacement")
        return unsafe_terms.join(nearest, "term", "left").select("term", replacement)


def _find_entity_mentions(
    texts: DataFrame, policy: SanitizationPolicy, taxonomy: _Taxonomy
) -> DataFrame:
    """Return the ``spans``, distinct ``entities`` and distinct other ``terms`` of documents that mention entities.

    ``context`` is a hash of the words outside the spans, so duplicate documents have the same value.
    """
    rules = policy.rules()

    def hash_entity(text: str, span: Span) -> int:
        kind, start, end = span
        normalized = (
            re.sub("[^0-9]", "", text[start:end])
            if kind in ("card", "phone")
            else text[start:end].lower()
        )
        return xxhash.xxh3_64_intdigest(f"{kind}:{normalized}".encode()) - 2**63

    def find_mentions(batch_texts: list[str], batch: pa.RecordBatch) -> dict:
        spans_by_row = {
            i: spans
            for i, text in enumerate(batch_texts)
            if (spans := match_rules(text, rules))
        }
        words = Words.of([batch_texts[i] for i in spans_by_row])
        per_text = zip(
            spans_by_row,
            words.origins,
            *map(words.per_text, (words.hashes(), words.starts, words.ends)),
        )
        context_terms = [
            terms[outside_spans_mask(spans_by_row[i], starts - origin, ends - origin)]
            for i, origin, terms, starts, ends in per_text
        ]
        return {
            "doc_key": batch["doc_key"].take(np.fromiter(spans_by_row, int)),
            "spans": list(spans_by_row.values()),
            "entities": [
                list({hash_entity(batch_texts[i], span) for span in spans})
                for i, spans in spans_by_row.items()
            ],
            "terms": [distinct(taxonomy.extended(terms)[0]) for terms in context_terms],
            "context": [int(terms.sum()) for terms in context_terms],
        }

    schema = f"doc_key {DOC_KEY_TYPE}, spans {SPANS_TYPE}, entities array<bigint>, terms array<bigint>, context bigint"
    return flat_map_texts(texts, find_mentions, schema)


def _find_unsafe_terms(
    mentions: DataFrame,
    texts: DataFrame,
    n_docs: int,
    policy: SanitizationPolicy,
    taxonomy: _Taxonomy,
) -> DataFrame:
    """Return each ``term`` that reaches the disclosure threshold for some entity."""

    def count_with_min_contexts(
        df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            count("*").alias(count_col), count_distinct("context").alias("n_contexts")
        )
        return counts.filter(col("n_contexts") >= policy.min_contexts).drop(
            "n_contexts"
        )

    entity_mentions = mentions.select(
        explode("entities").alias("entity"), "terms", "context"
    )
    # A pair cannot have more contexts than its entity, so prune rare entities before pairing them with terms.
    entities = broadcast_if_small(
        count_with_min_contexts(entity_mentions, ["entity"], "n_entity").filter(
            col("n_entity") < n_docs
        )
    )
    pairs = entity_mentions.join(entities, "entity").withColumn(
        "term", explode("terms")
    )
    pair_counts = count_with_min_contexts(
        pairs, ["entity", "n_entity", "term"], "n_both"
    )
    # PMI(c; t) >= IC(c) / alpha, solved for the term's document frequency. A common word co-occurs with many
    # entities, and only the highest of their thresholds matters.
    max_unsafe_frequency = col("n_both") * F.pow(
        n_docs / col("n_entity"), 1 - 1 / policy.alpha
    )
    thresholds = pair_counts.groupBy("term").agg(
        F.max(max_unsafe_frequency).alias("unsafe_up_to")
    )
    # Most terms exceed their threshold in the documents with mentions alone, so they need no full-corpus count.
    lower_bounds = (
        mentions.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_named"))
    )
    candidates = materialize(
        thresholds.join(lower_bounds, "term").filter("n_named <= unsafe_up_to")
    )
    frequencies = _document_frequencies(texts, _build_term_filter(candidates), taxonomy)
    return (
        candidates.join(frequencies, "term")
        .filter("n_term <= unsafe_up_to")
        .select("term")
    )


def _build_term_filter(terms: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership filter on ``term`` that drops most words before the shuffle.

    It has few false positives and no false negatives. Only the top ``_FILTER_BITS`` bits of each hash are
    stored, which bounds its size regardless of the number of terms.
    """
    shift = 64 - _FILTER_BITS
    prefixes = (
        terms.select(shiftright("term", shift).cast("int"))
        .distinct()
        .toArrow()
        .column(0)
        .to_numpy()
    )
    broadcast_prefixes = terms.sparkSession.sparkContext.broadcast(prefixes)
    return lambda hashes: np.isin(
        hashes >> shift, broadcast_prefixes.value, kind="table"
    )


def _document_frequencies(
    texts: DataFrame, wanted: Callable, taxonomy: _Taxonomy
) -> DataFrame:
    """Return the corpus-wide document frequency ``n_term`` of each ``term`` that passes the ``wanted`` filter."""

    def count_terms(batch_texts: list[str], _: pa.RecordBatch) -> dict:
        words = Words.of(batch_texts)
        terms, source_indices = taxonomy.extended(words.hashes())
        mask = wanted(terms)
        terms = terms[mask]
        text_indices = words.owners[source_indices[mask]]
        deduplicated_terms = terms[
            np.unique(terms + mix64(text_indices), return_index=True)[1]
        ]
        return dict(
            zip(("term", "n"), np.unique(deduplicated_terms, return_counts=True))
        )

    counts = flat_map_texts(texts.select("text"), count_terms, "term bigint, n bigint")
    return counts.groupBy("term").agg(F.sum("n").alias("n_term"))


def _find_term_occurrences(
    texts: DataFrame, wanted: Callable, policy: SanitizationPolicy
) -> DataFrame:
    """Return the offsets of words that pass the ``wanted`` filter, excluding those inside entity mentions."""
    rules = policy.rules()

    def locate_terms(batch_texts: list[str], batch: pa.RecordBatch) -> dict:
        words = Words.of(batch_texts)
        terms, text_indices = words.hashes(), words.owners
        starts = words.starts - words.origins[text_indices]
        ends = words.ends - words.origins[text_indices]
        mask = wanted(terms)
        for i in np.unique(text_indices[mask]):
            word_slice = slice(words.bounds[i], words.bounds[i + 1])
            mask[word_slice] &= outside_spans_mask(
                match_rules(batch_texts[i], rules), starts[word_slice], ends[word_slice]
            )
        doc_keys = batch["doc_key"].take(text_indices[mask])
        return {
            "doc_key": doc_keys,
            "term": terms[mask],
            "start": starts[mask],
            "end": ends[mask],
        }

    return flat_map_texts(
        texts, locate_terms, f"doc_key {DOC_KEY_TYPE}, term bigint, start int, end int"
    )


def _sanitized_text() -> Column:
    """Return the text with its spans replaced. Only texts that have spans are sent to the Python worker."""

    def apply_replacements(texts: pa.Array, spans: pa.Array) -> pa.Array:
        edits = (
            [(s["start"], s["end"], s["replacement"]) for s in text_spans or ()]
            for text_spans in spans.to_pylist()
        )
        sanitized = [
            replace_spans(text, text_edits) if text_edits else None
            for text, text_edits in zip(decode_strings(texts), edits)
        ]
        return pa.array(sanitized, pa.string())

    text_to_sanitize = when(col("spans").isNotNull(), col("text"))
    return coalesce(
        arrow_udf(apply_replacements, "string")(text_to_sanitize, "spans"), "text"
    )
