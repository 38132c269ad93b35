"""Licence detection using the Dice coefficient between the word bigrams of passages and templates.

Dice is 2|A ∩ B| / (|A| + |B|). To reach a threshold t, a passage must contain at least t / (2 - t) of the
template's bigrams, and vice versa. This bounds the sizes of candidate templates and implies that a matching
passage contains at least one of a small set of anchor words. Both filters prune without false negatives.

Only built-in Spark functions are used, and matching does not shuffle any text.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from roadtally.cluster import broadcast_if_small, materialize
from roadtally.llm.license_templates import TEMPLATES, Template
from roadtally.llm.ngrams import plain_words, word_ngrams
from roadtally.llm.tables import join_findings, select_keyed_texts

# A line without letters or digits, which may still contain comment markers.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
_SENTENCE_BREAK = r"[.!?]\s|\n"

_POSITIONED_MATCH_TYPE = "struct<match: struct<rank: double, template: int, license: string>, start: int, end: int>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Add the best-matching ``license``, its ``dice`` score, and all matched ``licenses`` from best to worst.

    The candidate passages are the whole text, its lines, its sentences, and runs of consecutive paragraphs up
    to the largest paragraph count of any template. Each passage is assigned its best template scoring at least
    ``percent``. Every template is also compared with sliding windows of the same word count, and with runs of
    lines and sentences of a compatible length. Such a match is suppressed if a better one covers most of it.

    Passages are normalised to lowercase letters and digits, so line wrapping, punctuation and comment markers
    are ignored. Ties are broken by template order. If nothing matches, as for null and empty texts, ``license``
    and ``dice`` are null and ``licenses`` is empty.
    """
    exploded_templates = posexplode(
        from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    )
    indexed_templates = docs.sparkSession.range(1, numPartitions=1).select(
        exploded_templates
    )
    templates_df = indexed_templates.selectExpr(
        "pos AS template", "col[0] AS license", "col[1] AS passage"
    )
    template_exprs = [
        "template",
        "license",
        "bigrams AS known_bigrams",
        "greatest(size(words) - 1, 1) AS length",
    ]
    templates_df = broadcast_if_small(
        _with_bigrams(templates_df).selectExpr(*template_exprs)
    )
    anchors = _select_anchor_words(
        [row.known_bigrams for row in templates_df.collect()], percent
    )

    def has_anchor(column_name: str) -> Column:
        return exists(plain_words(column_name), lambda word: word.isin(anchors))

    max_paragraphs = max(
        len(re.split(r"\n\s*\n", template.text)) for template in templates
    )
    texts = materialize(select_keyed_texts(docs).filter(has_anchor("text")))
    passages = _split_passages(texts, max_paragraphs)
    n_shared = size(array_intersect("bigrams", "known_bigrams"))
    n_total = col("size") + size("known_bigrams")
    matches = (
        _with_bigrams(passages.filter(has_anchor("passage")))
        .withColumn("size", size("bigrams"))
        .join(
            broadcast_if_small(_candidate_passage_sizes(templates_df, percent)), "size"
        )
        .join(templates_df, "template")
        .filter(200 * n_shared >= percent * n_total)
        .withColumn(
            "match",
            struct((-2 * n_shared / n_total).alias("rank"), "template", "license"),
        )
    )
    ranked = (
        matches.groupBy("doc_key", xxhash64("bigrams"))
        .agg(F.min("match").alias("match"))
        .select("doc_key", "match")
        .union(_find_embedded_matches(texts, templates_df, anchors, percent))
        .groupBy("doc_key")
        .agg(sort_array(collect_set("match")).alias("ranked"))
    )
    best_match_exprs = ["ranked[0].license AS license", "-ranked[0].rank AS dice"]
    findings = ranked.selectExpr(
        "doc_key", *best_match_exprs, "array_distinct(ranked.license) AS licenses"
    )
    return join_findings(docs, findings).withColumn(
        "licenses", coalesce("licenses", array())
    )


def _evaluate_once(value: Column) -> Column:
    """Explode a single-element array so that Spark evaluates ``value`` once, however often it is referenced."""
    return explode(array(value))


def _with_bigrams(passages: DataFrame) -> DataFrame:
    tokenized = passages.withColumn("words", _evaluate_once(plain_words("passage")))
    return tokenized.withColumn("bigrams", _evaluate_once(word_ngrams(col("words"), 2)))


def _split_passages(texts: DataFrame, max_paragraphs: int) -> DataFrame:
    """Return one row per distinct ``passage`` of each text."""
    paragraphs = col("paragraphs")

    def build_runs(length: Column) -> Column:
        starts = sequence(lit(1), size(paragraphs) - length + 1)
        return transform(
            starts, lambda start: array_join(F.slice(paragraphs, start, length), " ")
        )

    runs = flatten(
        transform(
            sequence(lit(1), least(size(paragraphs), lit(max_paragraphs))), build_runs
        )
    )
    passages = concat(
        array("text"), runs, split("text", "\n"), split("text", _SENTENCE_BREAK)
    )
    with_paragraphs = texts.withColumn("paragraphs", split("text", _PARAGRAPH_BREAK))
    return with_paragraphs.select(
        "doc_key", explode(array_distinct(passages)).alias("passage")
    )


def _find_embedded_matches(
    texts: DataFrame, templates_df: DataFrame, anchors: list[str], percent: int
) -> DataFrame:
    """Return a ``match`` wherever a sliding window of words, or a run of lines and sentences, matches a template."""
    template_specs = templates_df.selectExpr(
        "template",
        "license",
        "length",
        f"(size(known_bigrams) * {percent} + {199 - percent}) div {200 - percent} AS least",
        f"length * {200 - percent} div {percent} AS longest",
        "transform(known_bigrams, bigram -> xxhash64(bigram)) AS wanted",
    ).filter("least > 0")
    rows = [row.asDict() for row in template_specs.collect()]
    fields = "template: int, license: string, length: int, least: int, longest: int, wanted: array<bigint>"
    templates = from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")
    candidate_templates = F.filter(
        templates, lambda t: size(array_intersect(t.wanted, "familiar")) >= t.least
    )
    hits = transform(
        "pairs", lambda bigram, i: when(array_contains("wanted", bigram), i + 1)
    )

    def score_span(span: Column) -> Column:
        bigrams = F.slice("pairs", span.start, span.end - span.start)
        n_shared = size(array_intersect(bigrams, "wanted"))
        n_total = size(array_distinct(bigrams)) + size("wanted")
        return span.withField("shared", n_shared).withField("total", n_total)

    def to_positioned_match(span: Column) -> Column:
        match = struct(
            (-2 * span.shared / span.total).alias("rank"), "template", "license"
        )
        return struct(
            match.alias("match"),
            *((span[field] + col("offset")).alias(field) for field in ("start", "end")),
        )

    matching_spans = F.filter(
        transform(_candidate_spans(), score_span),
        lambda span: 200 * span.shared >= percent * span.total,
    )
    matches = (
        _extract_excerpts(
            texts, anchors, max((row["longest"] for row in rows), default=1)
        )
        .withColumn(
            "familiar",
            _evaluate_once(
                array_intersect("pairs", array_distinct(flatten(templates.wanted)))
            ),
        )
        .select("doc_key", "offset", "pairs", "breaks", inline(candidate_templates))
        .withColumn("hits", _evaluate_once(array_compact(hits)))
        .select(
            "doc_key",
            inline(
                _suppress_overlapping_matches(
                    transform(matching_spans, to_positioned_match)
                )
            ),
        )
    )
    position_window = Window.partitionBy("doc_key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("apart", col("start") >= max_previous_end)
        .withColumn("place", count_if("apart").over(position_window))
        .groupBy("doc_key", "place")
        .agg(collect_set(struct("match", "start", "end")).alias("rivals"))
        .select(
            "doc_key",
            explode(_suppress_overlapping_matches(col("rivals"))["match"]).alias(
                "match"
            ),
        )
    )


def _extract_excerpts(texts: DataFrame, anchors: list[str], max_span: int) -> DataFrame:
    """Return bounded-size excerpts such that any run of up to ``max_span`` bigrams with an anchor lies within one.

    Each excerpt has its ``offset`` in the text, its ordered bigram hashes in ``pairs``, and the 1-based positions
    of the words that start a line or sentence in ``breaks``. The end of the text also counts as a break.
    """
    words = col("words")
    start_flags = col("opens")

    def build_excerpt(block: Column) -> Column:
        offset = greatest((block - 1) * max_span, lit(0))
        slices = F.slice(words, offset + 1, 3 * max_span), F.slice(
            start_flags, offset + 1, 3 * max_span + 1
        )
        return struct(
            offset.alias("offset"), slices[0].alias("words"), slices[1].alias("opens")
        )

    is_first_word = flatten(
        transform("pieces", lambda sentence: transform(sentence, lambda _, i: i == 0))
    )
    anchor_blocks = transform(
        words, lambda word, i: when(word.isin(anchors), (i / max_span).cast("int"))
    )
    next_words = F.slice(words, 2, size(words))
    bigram_hashes = transform(
        next_words, lambda word, i: xxhash64(concat_ws(" ", words[i], word))
    )
    breaks = array_compact(
        transform(start_flags, lambda is_first, i: when(is_first, i + 1))
    )
    sentences = transform(split("text", _SENTENCE_BREAK), plain_words)
    return (
        texts.select("doc_key", _evaluate_once(sentences).alias("pieces"))
        .select(
            "doc_key",
            flatten("pieces").alias("words"),
            _evaluate_once(array_append(is_first_word, True)).alias("opens"),
        )
        .select(
            "doc_key",
            inline(
                transform(array_distinct(array_compact(anchor_blocks)), build_excerpt)
            ),
        )
        .select(
            "doc_key",
            "offset",
            breaks.alias("breaks"),
            _evaluate_once(bigram_hashes).alias("pairs"),
        )
    )


def _candidate_spans() -> Column:
    """Return the ``start`` and exclusive ``end`` in an excerpt's ``pairs`` of each span that could match a template.

    A span must contain at least ``least`` of the ``hits``, the positions of the template's bigrams in the excerpt.
    """
    hits, length, min_hits, max_length = map(
        col, ("hits", "length", "least", "longest")
    )

    def spans_with_first_hit(hit: Column, i: Column) -> Column:
        earliest_end = get(hits, i + min_hits - 1) + 1
        earliest_start = greatest(
            zeroifnull(get(hits, i - 1)) + 1, earliest_end - max_length
        )

        def spans_starting_at(start: Column) -> Column:
            window_end = array(start + length)
            with_run_ends = array_union(
                window_end, transform("breaks", lambda pos: pos - 1)
            )
            ends = when(array_contains("breaks", start), with_run_ends).otherwise(
                window_end
            )
            ends = F.filter(
                ends,
                lambda end: end.between(
                    earliest_end, least(start + max_length, size("pairs") + 1)
                ),
            )
            return transform(
                ends, lambda end: struct(start.alias("start"), end.alias("end"))
            )

        spans = flatten(transform(sequence(earliest_start, hit), spans_starting_at))
        return when(earliest_end.isNotNull() & (earliest_start <= hit), spans)

    return flatten(array_compact(transform(hits, spans_with_first_hit)))


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Sort matches from best to worst and drop any that is more than half covered by an already accepted match."""

    def add_if_uncovered(accepted: Column, match: Column) -> Column:
        def covers_match(other: Column) -> Column:
            return (
                2 * (least(match.end, other.end) - greatest(match.start, other.start))
                > match.end - match.start
            )

        return when(exists(accepted, covers_match), accepted).otherwise(
            concat(accepted, array(match))
        )

    return aggregate(
        sort_array(matches),
        array().cast(f"array<{_POSITIONED_MATCH_TYPE}>"),
        add_if_uncovered,
    )


def _candidate_passage_sizes(templates_df: DataFrame, percent: int) -> DataFrame:
    """Return one row for each ``template`` and passage ``size`` that could match it."""
    min_size = (
        f"(size(known_bigrams) * {percent} + {199 - percent}) div {200 - percent}"
    )
    max_size = f"size(known_bigrams) * {200 - percent} div {percent}"
    return templates_df.selectExpr(
        "template", f"explode(sequence(int({min_size}), int({max_size}))) AS size"
    ).filter("size > 0")


def _select_anchor_words(template_bigrams: list[list[str]], percent: int) -> list[str]:
    """Select words such that every matching passage contains one. Prefer long words, which are rare in other text."""
    anchors: set[str] = set()
    for bigrams in sorted(template_bigrams, key=len):
        uncovered = [
            pair for pair in map(str.split, bigrams) if anchors.isdisjoint(pair)
        ]
        while uncovered and (200 - percent) * len(uncovered) >= percent * len(bigrams):
            anchors.add(
                longest_word := max(
                    (word for pair in uncovered for word in pair), key=len
                )
            )
            uncovered = [pair for pair in uncovered if longest_word not in pair]
    return sorted(anchors)
