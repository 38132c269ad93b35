"""Vectorised NumPy tokenisation and word hashing for batches of texts within a task."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

CharNormalizer = Callable[[str], str]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective integer hash. Zero maps to zero."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def fold_alphanumeric(char: str) -> str:
    """Lowercase a letter or digit. Return ``""`` for any other character, marking it as a word separator."""
    return char.lower()[0] if char.isalnum() else ""


def build_char_table(
    code_points: np.ndarray, value_fn: Callable[[str], int]
) -> np.ndarray:
    """Build a lookup table, indexed by code point, of ``value_fn`` applied to each character in ``code_points``."""
    table = np.bincount(code_points)
    present = np.flatnonzero(table)
    table[present] = [value_fn(chr(code)) for code in present]
    return table


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == queries, indices, -1)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, concatenated with a newline after each text."""

    codes: np.ndarray  # code points of the concatenated texts
    origins: (
        np.ndarray
    )  # start offset of each text in ``codes``, plus the end offset of the last one
    starts: np.ndarray  # start offset of each word in ``codes``
    ends: np.ndarray
    sums: (
        np.ndarray
    )  # prefix sums over ``codes`` of a hash of each normalised character and its position in its word
    bounds: np.ndarray  # text i contains the words in the slice bounds[i]:bounds[i + 1]

    @classmethod
    def of(
        cls, texts: list[str], normalizer: CharNormalizer = fold_alphanumeric
    ) -> "Words":
        """Tokenise ``texts``. ``normalizer`` maps each character to its normalised form, or ``""`` for a separator."""
        codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        char_hashes = mix64(
            build_char_table(
                codes, lambda char: ord(normalizer(char)) + 1 if normalizer(char) else 0
            )
        )[codes]
        word_boundaries = np.flatnonzero(np.diff(char_hashes != 0, prepend=False))
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        if len(starts):
            word_strides = np.diff(starts, append=len(codes))
            position_weights = mix64(-1 - np.arange(word_strides.max())) | 1
            char_hashes[starts[0] :] *= position_weights[
                ranges(np.zeros_like(word_strides), word_strides)
            ]
        prefix_sums = np.cumulative_sum(char_hashes, include_initial=True)
        return cls(
            codes,
            text_offsets,
            starts,
            ends,
            prefix_sums,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``prefix_length`` characters. Words that normalise alike have equal hashes."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return mix64(self.sums[ends] - self.sums[self.starts])

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array with one value per word into one array per text."""
        return np.split(values, self.bounds[1:-1])

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct ``width``-word shingles as sorted hashes. A shorter text is a single shingle."""
        hashes = self.hashes()
        shingles = np.zeros_like(hashes)
        words_remaining = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(shingles)
        )
        for offset in range(width):
            shingles = mix64(
                shingles + np.roll(hashes, -offset) * (words_remaining > offset)
            )
        return [
            distinct(text_shingles[: max(len(text_shingles) - width + 1, 1)])
            for text_shingles in self.per_text(shingles)
        ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
