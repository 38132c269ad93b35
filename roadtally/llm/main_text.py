"""Main text extraction from web pages by two-pass, rule-based block classification (after Pomikálek, 2011).

The context-free pass classifies each block by its link density, length and stop-word density. The
context-sensitive pass resolves short and borderline blocks from their nearest good or bad neighbours.
If the markup identifies the article, the rules are relaxed inside it and its boundaries count as good
neighbours. Blocks outside the article go through both passes under the standard rules.
"""

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadtally.llm.batches import map_texts
from roadtally.llm.html_blocks import ARTICLE, MAIN, Block, extract_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by can for from had has have he her his i if in is it its not of on or she so
    that the their there they this to was we were which who will with would you
    als auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht sich
    sie sind und von war wie wir zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se sont sur
    un une à
    al como con del el la las lo los más no para pero por su sus una y
    """.split())

BAD, SHORT, NEAR_GOOD, GOOD = range(4)

# Marked content with less than this share of a page's text is treated as a teaser rather than the article.
_MIN_CONTENT_SHARE = 0.2
_WORD_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockRules:
    stop_words: frozenset[str] = STOP_WORDS
    short_chars: int = 70
    long_chars: int = 200
    some_stop_words: float = 0.10
    many_stop_words: float = 0.20
    max_link_density: float = 0.2
    max_link_density_in_content: float = 0.6

    def judge(self, block: Block) -> int:
        """Return the context-free class of a block."""
        in_content = block.place.content
        if block.link_density > (
            self.max_link_density_in_content if in_content else self.max_link_density
        ):
            return BAD
        if "©" in block.text and not in_content:
            return BAD
        if len(block.text) < self.short_chars:
            return SHORT
        words = _WORD_PATTERN.findall(block.text.lower())
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_word_density >= self.many_stop_words and (
            in_content or len(block.text) > self.long_chars
        ):
            return GOOD
        return (
            NEAR_GOOD
            if stop_word_density >= self.some_stop_words or in_content
            else BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main text of each row's ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. A null or empty page, or one without main text, yields an empty string. Unclosed and unmatched tags
    are tolerated. All rows and other columns are preserved; an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text",
        map_texts(
            "html",
            lambda batch: [extract_page_text(page, rules) for page in batch],
            "string",
        ),
    )


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    blocks = extract_blocks(page)
    classes = list(map(rules.judge, blocks))
    article_indices = _find_content_blocks(blocks)
    article = [blocks[i] for i in article_indices]
    other_indices = set(range(len(blocks))).difference(article_indices)
    # If a section has no good blocks, promote its near-good ones. Outside the article, they must exceed it in non-link text.
    for indices, min_chars in (
        (article_indices, 0),
        (other_indices, _non_link_chars(article)),
    ):
        near_good = [i for i in indices if classes[i] == NEAR_GOOD]
        if (
            all(classes[i] != GOOD for i in indices)
            and _non_link_chars([blocks[i] for i in near_good]) > min_chars
        ):
            for i in near_good:
                classes[i] = GOOD
    keep_mask = _classify_by_context(blocks, classes, BAD)
    for i, keep in zip(
        article_indices,
        _classify_by_context(article, [classes[i] for i in article_indices], GOOD),
    ):
        keep_mask[i] = keep
    return "\n\n".join(block.text for block in itertools.compress(blocks, keep_mask))


def _non_link_chars(blocks: list[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _find_content_blocks(blocks: list[Block]) -> list[int]:
    """Return the indices of the blocks that the markup identifies as the article, if any."""
    for content_level in (ARTICLE, MAIN):
        indices = [
            i for i, block in enumerate(blocks) if block.place.content >= content_level
        ]
        content = [blocks[i] for i in indices]
        has_title = any(
            block.place.tag == "h1" and not block.link_density for block in content
        )
        if content and (
            (has_title and len(content) > 1)
            or _non_link_chars(content) >= _MIN_CONTENT_SHARE * _non_link_chars(blocks)
        ):
            return indices
    return []


def _classify_by_context(
    blocks: list[Block], classes: list[int], boundary_class: int
) -> list[bool]:
    """Return a boolean mask of the blocks to keep.

    A short or near-good block takes the class of its nearest good or bad neighbours if they agree. Between a
    good and a bad block, it is kept if it is near-good, if a near-good block separates it from the bad one, if
    it is a heading above the good one, or if it has the same parent and tag as the good one.
    """

    def scan_neighbours(order: range) -> dict[int, tuple[bool, bool, Block | None]]:
        """Map each index to (last good or bad block was good, near-good block seen since, last good or bad block)."""
        context = {}
        state = (boundary_class == GOOD, False, None)
        for i in order:
            context[i] = state
            if classes[i] in (GOOD, BAD):
                state = (classes[i] == GOOD, False, blocks[i])
            elif classes[i] == NEAR_GOOD:
                state = (state[0], True, state[2])
        return context

    above = scan_neighbours(range(len(blocks)))
    below = scan_neighbours(range(len(blocks))[::-1])

    def should_keep(i: int, block: Block) -> bool:
        if classes[i] in (GOOD, BAD):
            return classes[i] == GOOD
        if above[i][0] == below[i][0]:
            return above[i][0]
        (_, _, good_block), (_, near_good_between, _) = (
            (above[i], below[i]) if above[i][0] else (below[i], above[i])
        )
        is_sibling = good_block is None or (
            good_block.place.parent,
            good_block.place.tag,
        ) == (block.place.parent, block.place.tag)
        return (
            classes[i] == NEAR_GOOD
            or near_good_between
            or is_sibling
            or (block.is_heading and below[i][0])
        )

    return [should_keep(i, block) for i, block in enumerate(blocks)]
