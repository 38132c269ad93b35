"""Split an HTML page into text blocks in a single pass that runs in linear time, even on malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# How strongly the markup identifies an element as main content, from weakest to strongest.
UNMARKED, MAIN, ARTICLE = range(3)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = frozenset("dd dt li td th tr".split())
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_HINTS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_HINTS = frozenset("article content entry main post story".split())
_MIN_WRAPPER_CHARS = 200

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]*"
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


class ElementContext(NamedTuple):
    """The context that a text fragment inherits from its enclosing elements."""

    tag: str = ""  # tag name of the nearest block element
    element: int = 0  # sequence number of that block element
    parent: int = 0  # sequence number of its parent block element
    content: int = UNMARKED
    furniture: int = (
        0  # sequence number of the nearest boilerplate element, or 0 if none
    )
    masthead: bool = (
        False  # inside an article's own header, where only headings count as content
    )
    link: bool = False


@dataclass(frozen=True)
class Block:
    text: str
    link_density: float
    place: ElementContext

    @property
    def is_heading(self) -> bool:
        return self.place.tag in _HEADING_TAGS


def extract_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in document order, excluding elements marked as boilerplate."""
    raw_blocks = list(filter(None, _iter_block_fragments(page)))
    allowed_ids = (
        0,
        _find_page_wrapper(
            [fragment for fragments in raw_blocks for fragment in fragments]
        ),
    )
    blocks = []
    for raw_fragments in raw_blocks:
        fragments = [
            (_decode_char_refs(text), context)
            for text, context in raw_fragments
            if context.furniture in allowed_ids
        ]
        visible = [
            (len(text.strip()), context)
            for text, context in fragments
            if not text.isspace()
        ]
        if n_chars := sum(n for n, _ in visible):
            text = " ".join("".join(text for text, _ in fragments).split())
            blocks.append(
                Block(
                    text,
                    sum(n for n, context in visible if context.link) / n_chars,
                    visible[0][1],
                )
            )
    return blocks


def _find_page_wrapper(fragments: list[tuple[str, ElementContext]]) -> int:
    """Return the sequence number of a boilerplate element that wraps the article (e.g. a page-wide form), or 0.

    The wrapper must have an ``h1`` and the most non-link text, and no marked content may lie outside boilerplate.
    """
    char_counts, ids_with_title = Counter(), set()
    for text, context in fragments:
        if context.link or text.isspace():
            continue
        if context.content and not context.furniture:
            return 0
        char_counts[context.furniture] += len(text.strip())
        if context.tag == "h1":
            ids_with_title.add(context.furniture)
    largest_id = max(char_counts, key=char_counts.get, default=0)
    return (
        largest_id
        if largest_id in ids_with_title
        and char_counts[largest_id] >= _MIN_WRAPPER_CHARS
        else 0
    )


def _iter_block_fragments(page: str) -> Iterator[list[tuple[str, ElementContext]]]:
    """Yield each block's text fragments. A block ends at a block-level tag or at two consecutive line breaks."""
    stack = _OpenElementStack()
    fragments = []
    after_break = False
    for text, name, is_end_tag, attributes in _tokenize(page):
        context = stack.place
        if text and (not context.masthead or context.tag in _HEADING_TAGS):
            fragments.append((text, context))
        if name in _BLOCK_TAGS or (name == "br" and after_break and not text.strip()):
            yield fragments
            fragments = []
        if after_break := name == "br":
            fragments.append((" ", context))
        if is_end_tag:
            stack.close(name)
        elif name and name not in _VOID_TAGS and not _is_self_closing(attributes):
            stack.open(name, attributes)
    yield fragments


def _tokenize(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag name, is end tag, attributes)`` for each run of text and the tag that follows it."""
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        text = page[position : tag.start()]
        position = tag.end()
        name = (tag["name"] or "").lower()
        attributes = tag["attributes"] or ""
        if (
            name in _RAW_TEXT_END_PATTERNS
            and not tag["closing"]
            and not _is_self_closing(attributes)
        ):
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
            name = ""
        yield text, name, bool(tag["closing"]), attributes
    yield page[position:], "", False, ""


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _decode_char_refs(text: str) -> str:
    """Decode character references. Overlong numeric ones are truncated first, as Python limits integer string length."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    )


class _OpenElementStack:
    """The stack of open elements. Handles the most common implied end tags in HTML."""

    def __init__(self):
        self._stack = [("", ElementContext())]
        self._n_open = Counter()
        self._n_opened = 0

    @property
    def place(self) -> ElementContext:
        return self._stack[-1][1]

    def close(self, name: str) -> None:
        remaining = self._n_open[name] - 1
        while 0 <= remaining < self._n_open[name]:
            self._n_open[self._stack.pop()[0]] -= 1

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
        if name == "a" or (name in _IMPLIED_END_TAGS and name == self.place.tag):
            self.close(name)
        self._n_opened += 1
        context = _child_context(
            self.place,
            self._n_opened,
            name,
            _extract_hints(attributes) if name not in ("html", "body") else set(),
        )
        if name in _BLOCK_TAGS:
            context = context._replace(
                tag=name, element=self._n_opened, parent=context.element
            )
        self._stack.append((name, context))
        self._n_open[name] += 1


def _extract_hints(attributes: str) -> set[str]:
    """Return the keywords in an element's class, id and role, plus ``hidden`` if the element is not displayed."""
    hints = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            hints.update(
                set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", value)))
                - {"hidden"}
            )
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            hints.add("hidden")
    return hints


def _child_context(
    parent: ElementContext, element_id: int, name: str, hints: set[str]
) -> ElementContext:
    boilerplate_markers = (
        ({name} & _BOILERPLATE_TAGS)
        | (hints & _BOILERPLATE_HINTS)
        | (hints & {"hidden"})
    )
    if boilerplate_markers == {"header"} and parent.content:
        return parent._replace(masthead=True)
    if boilerplate_markers:
        return parent._replace(furniture=element_id)
    if name == "a":
        return parent._replace(link=True)
    if name == "article":
        return parent._replace(content=ARTICLE)
    if name == "main":
        return parent._replace(content=max(parent.content, MAIN), furniture=0)
    return (
        parent._replace(content=MAIN)
        if hints & _CONTENT_HINTS and not parent.content
        else parent
    )
