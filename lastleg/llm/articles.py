"""Extract a web page's main text by scoring its DOM tree.

Each text block is scored by its length and comma count, and the score propagates to its ancestor
containers with a decreasing weight per level. A container's score is discounted by its link
density. The top-scoring container is kept, along with siblings that score well or read like prose.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.tasks import Columns, map_slices

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary th".split()
)
_GROUPING_TAGS = set(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article body center details div fieldset html main section td".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"hr"}
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that indicate an element's purpose.
_CONTENT_WORDS = set("article body content entry main post story text".split())
_COMMENT_WORDS = set(
    "comment comments discussion replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo related search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Class names that describe a state or a topic, such as `has-sidebar` or `tag-cookies`.
_MODIFIER = re.compile(r"(?<!\S)(?:\w+-)?(?:has|with|no|tag|category)[-_]\S+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# No alternative can fail once it starts matching, so even malformed markup is parsed in linear
# time, which the standard library's parser doesn't guarantee.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(script|style|textarea|title)(?=[\s>])[^>]*(?<!/)(?:>.*?(?:</\1[^>]*>?|\Z)|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"?|=\s*'[^']*'?|=|[^>=]+)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Eight digits already exceed the last code point, and thousands would hit Python's int digit limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_COMMAS = ",，、،"
_CONTENT_BONUS = 5
_TITLE_FACTOR = 3
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_SIBLING_LINK_DENSITY = 0.25
_MAX_LINK_DENSITY = 0.5


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and its length in code points, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. The text is empty if `html` is null, empty or contains only
    boilerplate. Markup may be malformed or truncated, and of any length and depth. Score ties go to
    the first container. Null and duplicate ids and URLs are passed through. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [extract_main_text(html or "") for html in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    inputs = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    articles = map_slices(
        inputs, extract_batch, "page_id bigint, url string, text string", "html"
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    article: _Element | None = None
    classes: str = ""
    is_unseen: bool = False
    is_link: bool = False
    is_content: bool = False
    is_furniture: bool = False
    is_comment: bool = False
    holds_article: bool = False
    is_kept: bool = False
    chars: int = 0
    own_chars: int = 0
    title_chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def has_title(self) -> bool:
        """Whether the element directly contains both an `h1` heading and other text."""
        return 0 < self.title_chars < self.own_chars

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        base_score = self.points + _CONTENT_BONUS * (
            self.is_content and self.points > 0
        )
        return (
            base_score
            * (_TITLE_FACTOR if self.has_title else 1)
            * (1 - self.link_density())
        )


class _Block(NamedTuple):
    element: _Element
    text: str
    link_chars: int


class _Page:
    """A parsed page's elements and visible text blocks, both in document order."""

    def __init__(self, html: str):
        root = self._current = _Element("")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        pos = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            if markup["end"]:
                self._end_element(markup["tag"].lower())
            elif markup["tag"]:
                self._start_element(markup["tag"].lower(), markup["rest"])
        self._add_text(html[pos:])
        self._end_block()

    def _start_element(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
            self._end_element(self._current.block.tag)
        parent = self._current
        if tag in _BLOCK_TAGS and not parent.is_unseen:
            self._end_block()
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and attributes.endswith("/")):
            self._add_text(" " if tag == "br" else "")
            return
        element = _Element(tag, parent, parent.block, parent.article)
        pairs = _ATTRIBUTE.findall(attributes)
        _classify_element(
            element, {name.lower(): value.strip("\"'") for name, value in pairs}
        )
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _end_element(self, tag: str) -> None:
        while self._open[tag]:
            element = self._current
            if element.tag in _BLOCK_TAGS and not element.is_unseen:
                self._end_block()
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.is_unseen:
            text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._current.is_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _Block(self._current.block, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _classify_element(element: _Element, attributes: dict[str, str]) -> None:
    """Set a new element's flags based on its tag, attributes and parent."""
    tag, parent = element.tag, element.parent
    words, is_hidden = set(), False
    if attributes:
        # A heading's id tends to repeat its text, which says nothing about its purpose.
        hint_attributes = (
            ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
        )
        hints = " ".join(attributes.get(name, "") for name in hint_attributes)
        words = {word.lower() for word in _NAME_PART.findall(_MODIFIER.sub("", hints))}
        style = attributes.get("style", "").replace(" ", "").lower()
        is_hidden = "hidden" in attributes or "display:none" in style
    element.classes = attributes.get("class", "")
    markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    is_title = markers == {"header"} and (
        parent.article is not None or tag in _PARAGRAPH_TAGS
    )
    element.is_furniture = (
        bool(markers) and not is_title and tag not in ("html", "body", "main")
    )
    element.is_comment = element.is_furniture and bool(markers & _COMMENT_WORDS)
    element.is_content = tag in ("article", "main") or bool(words & _CONTENT_WORDS)
    element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    is_inline_boilerplate = (
        element.is_furniture and tag not in _BLOCK_TAGS and parent.block.tag != "pre"
    )
    element.is_unseen = (
        parent.is_unseen or is_hidden or is_inline_boilerplate or tag in _HIDDEN_TAGS
    )
    if tag in _BLOCK_TAGS:
        element.block = element
    if tag == "article":
        element.article = element


def extract_main_text(html: str) -> str:
    page = _Page(html)
    _mark_boilerplate(page.elements)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    _score_elements(page.elements, blocks)
    best = max(page.elements, key=_Element.score)
    if best.score() == 0 or (
        best.link_density() > _MAX_LINK_DENSITY and not best.article
    ):
        return ""
    _keep_with_siblings(page.elements, best)
    return "\n\n".join(block.text for block in blocks if block.element.is_kept)


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Clear the boilerplate flag on article wrappers, then propagate it to descendants."""
    for element in reversed(elements[1:]):
        if (
            element.holds_article
            and element.tag in ("div", "form")
            and not element.is_comment
        ):
            element.is_furniture = False
        is_title = (
            element.tag == "h1" and (element.article or element.parent).is_content
        )
        if not element.is_furniture and (
            element.holds_article or element.tag == "main"
        ):
            element.parent.holds_article = True
        elif is_title and not element.parent.is_furniture:
            element.parent.holds_article = True
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        block_score = (
            min(len(text) / 25, 1) + len(text) / 100 + sum(map(text.count, _COMMAS))
        )
        container = element.parent if element.tag in _PARAGRAPH_TAGS else element
        container.own_chars += len(text)
        container.title_chars += len(text) if element.tag == "h1" else 0
        for weight in _ANCESTOR_WEIGHTS:
            container.points += weight * block_score
            if (container := container.parent) is None:
                break
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _keep_with_siblings(elements: list[_Element], best: _Element) -> None:
    threshold = _SIBLING_SCORE_RATIO * best.score()
    # A list, quotation or section may score highest, but is only part of the enclosing article.
    best = best.article or best
    while best.parent and best.tag not in ("article", "main"):
        is_fragment = best.parent.is_content and not (best.is_content or best.has_title)
        if (
            best.tag in _CONTAINER_TAGS
            and best.parent.chars > best.chars
            and not is_fragment
        ):
            break
        best = best.parent
    for element in elements:
        if element.parent is best.parent:
            element.is_kept = element is best or _is_article_continuation(
                element, best, threshold
            )
        elif element.parent and element.parent.is_kept:
            is_group = element.tag in _CONTAINER_TAGS or element.tag in ("ol", "ul")
            element.is_kept = (
                not is_group or element.link_density() <= _MAX_LINK_DENSITY
            )


def _is_article_continuation(
    sibling: _Element, best: _Element, threshold: float
) -> bool:
    """Return whether a sibling of the top-scoring container belongs to the same article."""
    if sibling.link_density() >= _SIBLING_LINK_DENSITY:
        return False
    if sibling.tag in _HEADING_TAGS:
        return not best.has_title
    if best.tag in ("article", "main") and sibling.tag != best.tag:
        return False
    if sibling.tag not in _CONTAINER_TAGS:
        return best.parent.tag != "body" or not (best.is_content or best.has_title)
    if best.classes and sibling.classes == best.classes:
        return True
    # Text spread across many small containers indicates a list of comments or teasers.
    if 2 * sibling.own_chars < sibling.chars:
        return False
    same_classes = sibling.classes == best.classes
    return sibling.score() >= (
        threshold if same_classes else max(threshold, _MIN_SIBLING_SCORE)
    )
