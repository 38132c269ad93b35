"""Toxic passage detection using maximal-scoring segments of token log-odds, with calibrated document scores.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document, under a Dirichlet
prior. Ordinary words score slightly below zero, so a segment extends only while toxic words keep occurring.
One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text the top segment score follows
an extreme value distribution (Karlin and Altschul, 1990), which determines the passages that are significant
for a given text length. Their surprisal is summed, and logistic regression maps the sum to a probability.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    log,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from roadtally.cluster import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    ensure_parallelism,
)
from roadtally.llm.batches import flat_map_texts, map_texts
from roadtally.llm.words import Words, find_sorted, mix64

DECISION_THRESHOLD = 0.3
SIGNIFICANCE_LEVEL = 0.05

_STEM_CHARS = 5
_PRIOR_WEIGHT = 2.0
_MIN_LOG_ODDS = 2.0
_CALIBRATION_FOLDS = 4

_PREDICTION_TYPE = "struct<score: double, passages: array<struct<start: int, end: int, log_odds: double, p_value: double>>>"


class Calibration(NamedTuple):
    """Null distribution of segment scores in clean text, and logistic coefficients mapping surprisal to probability."""

    rate: float  # segments per word of clean text
    decay: float  # a segment's score exceeds the minimum score by s with probability exp(-decay * s)
    intercept: float = 0.0
    slope: float = 0.0

    def log_expected(self, score: float, n_words: int) -> float:
        """Return the log of the expected number of segments reaching ``score`` in a clean text of ``n_words`` words."""
        return math.log(self.rate * n_words) - self.decay * (score - _MIN_LOG_ODDS)

    def p_value(self, score: float, n_words: int) -> float:
        return -math.expm1(-math.exp(self.log_expected(score, n_words)))

    def surprise(self, scores: list[float], n_words: int) -> float:
        """Return the total amount by which the segments exceed the significance threshold, on a log scale."""
        threshold = math.log(-math.log1p(-SIGNIFICANCE_LEVEL))
        return math.log1p(
            sum(
                max(0.0, threshold - self.log_expected(score, n_words))
                for score in scores
            )
        )

    def probability(self, scores: list[float], n_words: int) -> float:
        return 1 / (
            1 + math.exp(-self.intercept - self.slope * self.surprise(scores, n_words))
        )


class ToxicityModel(NamedTuple):
    lexicon: Broadcast  # sorted term hashes, their log-odds, and the background log-odds for all other words
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 500_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labels are used, sampled by a hash of the id, and the ``max_terms`` most frequent
    terms get their own log-odds. An id with both labels counts as toxic; null ids and labels are ignored.
    Unless both classes have examples, no word is toxic and all texts get the same score.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = broadcast_if_small(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    holdout_expr = f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0 AS set_aside"
    examples = ensure_parallelism(
        materialize(labelled.selectExpr("text", "toxic = 1 AS toxic", holdout_expr))
    )
    context_counts = materialize(_count_term_contexts(examples))
    # Words appear more predictive on their own training data, so calibrate on a holdout set.
    train_lexicon = _build_lexicon(
        context_counts.withColumn("n", col("n_trial")).filter("n > 0"), max_terms
    )
    calibration = _calibrate(examples.filter("set_aside"), train_lexicon, max_examples)
    return ToxicityModel(_build_lexicon(context_counts, max_terms), calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score reaches ``threshold``) and all significant ``passages``.

    The score depends only on the text, and no shuffle is needed. Null and empty texts have no passages and
    score the same as any text without toxic words. A passage's ``start`` and ``end`` are code point offsets.
    """
    lexicon, calibration = model

    def predict_batch(texts: list[str]) -> list[tuple]:
        predictions = []
        for n_words, segments in _scan(texts, lexicon):
            candidates = [
                (*segment, calibration.p_value(segment[2], n_words))
                for segment in segments
            ]
            score = calibration.probability(
                [segment[2] for segment in segments], n_words
            )
            predictions.append(
                (
                    score,
                    [
                        passage
                        for passage in candidates
                        if passage[3] <= SIGNIFICANCE_LEVEL
                    ],
                )
            )
        return predictions

    prediction = col("passages")
    predicted_label = (prediction.score >= threshold).cast("int")
    return docs.withColumn(
        "passages", map_texts("text", predict_batch, _PREDICTION_TYPE)
    ).withColumns(
        {
            "score": prediction.score,
            "predicted": predicted_label,
            "passages": prediction.passages,
        }
    )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal-scoring segment, in linear time."""
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    positive_idx = np.flatnonzero(scores > 0)
    # Each entry: first, last, the prefix sums before and after, and the nearest entry with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        first, lower_idx = last, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_sum:
                break
            merge_idx = lower_idx
            first, _, start_sum, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, start_sum, end_sum, lower_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def _hash_stems(words: Words) -> np.ndarray:
    """Hash each word's prefix, inverting the bits to avoid collisions with whole-word hashes."""
    return ~words.hashes(_STEM_CHARS)


def _scan(
    texts: list[str], lexicon: Broadcast
) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Yield each text's word count and ``(start, end, score)`` segments. Unknown words fall back to their stem."""
    terms, log_odds, background = lexicon.value
    words = Words.of(texts)
    word_idx = find_sorted(terms, words.hashes())
    stem_idx = find_sorted(terms, _hash_stems(words))
    scores = np.append(log_odds, background)[
        np.where(word_idx >= 0, word_idx, stem_idx)
    ]
    for offset, text_scores, starts, ends in zip(
        words.origins, *map(words.per_text, (scores, words.starts, words.ends))
    ):
        yield len(text_scores), [
            (starts[first] - offset, ends[last] - offset, score)
            for first, last, score in maximal_segments(text_scores)
        ]


def _count_term_contexts(examples: DataFrame) -> DataFrame:
    """Count distinct contexts per word and class, both overall (``n``) and excluding the holdout set (``n_trial``).

    A text contributes one context per word: the neighbours of its first occurrence. Duplicates, near-duplicates
    and boilerplate repeat a word between the same neighbours, so they count once however often they occur.
    """

    def extract_contexts(texts: list[str], batch: pa.RecordBatch) -> dict:
        words = Words.of(texts)
        hashes, text_idx = words.hashes(), words.owners
        prev_hashes = np.where(
            np.diff(text_idx, prepend=-1) == 0, np.roll(hashes, 1), 0
        )
        next_hashes = np.where(
            np.diff(text_idx, append=-1) == 0, np.roll(hashes, -1), 0
        )
        first_idx = np.unique(hashes + mix64(text_idx), return_index=True)[1]
        context_hashes = mix64(mix64(prev_hashes) + next_hashes)
        columns = {
            "word": hashes[first_idx],
            "stem": _hash_stems(words)[first_idx],
            "context": context_hashes[first_idx],
        }
        return columns | {
            name: batch[name].take(text_idx[first_idx])
            for name in ("toxic", "set_aside")
        }

    contexts = flat_map_texts(
        examples,
        extract_contexts,
        "word bigint, stem bigint, context bigint, toxic boolean, set_aside boolean",
    )
    # collect_set shuffles a word once per task, not once per context. Each set has at most one context per example.
    train_contexts, holdout_contexts = (
        collect_set(when(col("set_aside") == is_holdout, col("context")))
        for is_holdout in (False, True)
    )
    return contexts.groupBy("word", "stem", "toxic").agg(
        size(array_union(train_contexts, holdout_contexts)).alias("n"),
        size(train_contexts).alias("n_trial"),
    )


def _build_lexicon(context_counts: DataFrame, max_terms: int) -> Broadcast:
    """Broadcast the log-odds of significantly toxic terms and of the non-toxic words that share their stems."""
    word_counts, totals = materialize_with_metrics(
        context_counts.groupBy("word", "stem").agg(
            expr("sum(if(toxic, n, 0))").alias("bad"),
            expr("sum(if(toxic, 0, n))").alias("good"),
        ),
        bad=zeroifnull(F.sum("bad")) + 1,
        good=zeroifnull(F.sum("good")) + 1,
        n_tests=count_if(expr("bad + good >= 3")) + 20,
    )
    n_toxic, n_clean = col("bad"), col("good")
    base_rate = totals["bad"] / (totals["bad"] + totals["good"])

    def score_terms(counts: DataFrame, prior_rate: Column) -> DataFrame:
        """Add the posterior ``rate`` and ``log_odds``, and flag toxic terms that pass a Bonferroni-corrected G-test."""
        rate = (n_toxic + _PRIOR_WEIGHT * prior_rate) / (
            n_toxic + n_clean + _PRIOR_WEIGHT
        )
        log_odds = log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))
        counts_and_rates = ((n_toxic, base_rate), (n_clean, 1 - base_rate))
        log_likelihood_ratio = sum(
            zeroifnull(n * log(n / (n_toxic + n_clean) / class_rate))
            for n, class_rate in counts_and_rates
        )
        is_significant = (log_odds >= _MIN_LOG_ODDS) & (
            log_likelihood_ratio > math.log(totals["n_tests"])
        )
        return counts.withColumns(
            {"rate": rate, "log_odds": log_odds, "telling": is_significant}
        )

    stem_counts = word_counts.groupBy("stem").agg(
        F.sum(n_toxic).alias("bad"), F.sum(n_clean).alias("good")
    )
    toxic_stems = broadcast_if_small(
        score_terms(stem_counts, lit(base_rate)).filter("telling")
    )
    with_stems = word_counts.join(
        toxic_stems.selectExpr("stem", "rate AS stem_rate"), "stem", "left"
    )
    lexicon_words = score_terms(
        with_stems, coalesce("stem_rate", lit(base_rate))
    ).filter("telling OR stem_rate IS NOT NULL")
    terms = (
        lexicon_words.selectExpr(
            "word AS term", "log_odds", "bad", "good", "true AS is_word"
        )
        .union(toxic_stems.selectExpr("stem", "log_odds", "bad", "good", "false"))
        .orderBy((n_toxic + n_clean).desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    hashes, log_odds, toxic_counts, clean_counts, is_word = (
        column.to_numpy() for column in terms.columns
    )
    is_toxic = log_odds >= _MIN_LOG_ODDS
    is_toxic_word = is_toxic & is_word
    background = math.log(
        (1 - toxic_counts[is_toxic_word].sum() / totals["bad"])
        / (1 - clean_counts[is_toxic_word].sum() / totals["good"])
    )
    return context_counts.sparkSession.sparkContext.broadcast(
        (hashes, np.where(is_toxic, log_odds, background), background)
    )


def _calibrate(
    examples: DataFrame, lexicon: Broadcast, max_examples: int
) -> Calibration:
    """Fit the tail distribution of segment scores on the clean examples, then a logistic regression on all examples."""

    def score_segments(texts: list[str]) -> list[tuple]:
        return [
            (n_words, [segment[2] for segment in segments])
            for n_words, segments in _scan(texts, lexicon)
        ]

    scan_result = map_texts(
        "text", score_segments, "struct<n_words: int, scores: array<double>>"
    )
    deduplicated = examples.select(
        "toxic", xxhash64("text").alias("draw"), scan_result.alias("scanned")
    ).distinct()
    sample = (
        deduplicated.orderBy("draw", "toxic")
        .limit(max_examples)
        .select("toxic", "scanned.*")
        .toArrow()
    )
    labels, n_words, scores = (column.to_pylist() for column in sample.columns)

    n_clean_words = sum(n for n, is_toxic in zip(n_words, labels) if not is_toxic)
    exceedances = [
        score - _MIN_LOG_ODDS
        for text_scores, is_toxic in zip(scores, labels)
        if not is_toxic
        for score in text_scores
    ]
    # The prior is one segment per 10,000 words and a decay of 1, which exact log-odds would have.
    tail_model = Calibration(
        (len(exceedances) + 1) / (n_clean_words + 10_000),
        (len(exceedances) + 10) / (sum(exceedances) + 10),
    )
    surprisal = np.array(list(map(tail_model.surprise, scores, n_words)))
    intercept, slope = _fit_logistic(surprisal, np.array(labels, float))
    return tail_model._replace(intercept=intercept, slope=slope)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by damped Newton steps. A weak L2 prior favours a positive slope when data is scarce."""
    design_matrix = np.column_stack([np.ones_like(x), x])
    prior = np.array([-3.0, 2.0])
    l2_penalty = 0.25
    weights = prior.copy()
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (y - probs) - l2_penalty * (weights - prior)
        step = np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix
            + l2_penalty * np.eye(2),
            gradient,
        )
        weights += step / max(1.0, np.abs(step).max())
    return round(float(weights[0]), 9), round(max(float(weights[1]), 0.0), 9)
