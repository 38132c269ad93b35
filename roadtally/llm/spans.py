"""Utilities for matching, replacing and formatting text spans."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

# (kind, start, end). Offsets are zero-based code point indices, and the end is exclusive.
Span = tuple[str, int, int]
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule that selects the leftmost non-overlapping matches of ``pattern`` that pass ``valid``.

    ``markers`` is a prefilter: every valid match contains one of them, so texts with none are skipped.
    """

    kind: str
    pattern: re.Pattern
    valid: Callable[[re.Match], object] = bool
    markers: Sequence[str] = ("",)


def match_rules(text: str, rules: Sequence[Rule]) -> list[Span]:
    """Return the spans matched by all rules, sorted by start and then rule order. Different kinds may overlap."""
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        if any(marker in text for marker in rule.markers)
        for match in rule.pattern.finditer(text)
        if rule.valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def outside_spans_mask(
    spans: list[Span], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the ranges not contained in any span. ``spans`` must be sorted by start."""
    running_max_end = np.maximum.accumulate([0, *(end for _, _, end in spans)])
    return (
        running_max_end[
            np.searchsorted([start for _, start, _ in spans], starts, side="right")
        ]
        < ends
    )


def replace_spans(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits. Overlapping edits are merged and use the first one's replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
