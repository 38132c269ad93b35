"""Spark column expressions for word tokenisation and n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    greatest,
    lit,
    lower,
    sequence,
    size,
    split,
    transform,
)


def plain_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Returns null for null input."""
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]+"), "")


def word_ngrams(words: Column, width: int) -> Column:
    """Return the distinct n-grams of ``width`` words. A shorter, non-empty input yields a single n-gram."""
    starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, width))
    )
    return array_remove(array_distinct(ngrams), "")
