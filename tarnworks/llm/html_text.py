"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors.
Scores are then discounted by link density. The highest-scoring container is selected, along with
similar siblings.

Each page is parsed in full and independently, without a shuffle. Deep nesting and malformed tags
are tolerated. Null, empty and boilerplate-only pages produce an empty string.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column

from tarnworks.llm.tasks import map_column, sanitize_text

# HTML tags by category: void, inline and paragraph-level.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr"
    " picture q rp rt ruby s samp script select small span strike strong style sub sup svg time tt"
    " u var".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements whose content is not rendered as page text.
IGNORED_TAGS = set(
    "title script style noscript template iframe object svg canvas audio video select textarea"
    " button".split()
)
# Boilerplate is identified by tag, or by keywords in the class, id or role attribute.
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs byline"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog discussion"
    " disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords in the class, id or role attribute that indicate article content.
ARTICLE_KEYWORDS = set("article body content entry main post story text".split())
# Modifier classes such as has-sidebar describe the page, not the element itself.
MODIFIER_CLASS_RE = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a paragraph's score propagated to its parent, its grandparent and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SHARE, LINK_LIST_DENSITY = 0.2, 0.5
FRAME_SHARE, FRAME_PARAGRAPHS = 0.5, 3


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``chars`` and ``link_chars`` include the text of all descendants."""

    tag: str
    parent: "Element | None" = None
    words: set[str] = field(default_factory=set)
    unseen: bool = False
    furniture: bool = False
    article: "Element | None" = None
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of the text that is inside links."""
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        """The content score, discounted by link density and boosted for article markup."""
        boost = (
            3
            if self.tag in ("article", "main")
            else 2 if self.words & ARTICLE_KEYWORDS else 1
        )
        return boost * self.points * (1 - self.link_density)


def extract_main_text(html: Column | str, separator: str = "\n") -> Column:
    """Extract each page's main text blocks and join them with ``separator`` in document order."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [separator.join(extract_main_blocks(page)) for page in pages.to_pylist()]
        )

    return map_column(extract_batch, [sanitize_text(html)], "string")


def extract_main_blocks(html: str) -> list[str]:
    """Return the main text blocks, with character references decoded and whitespace collapsed."""
    page = _ParsedPage(html)
    blocks = page.visible_blocks()
    for container, text, link_chars in blocks:
        container.chars += len(text)
        container.link_chars += link_chars
        block_score = min(len(text) / 25, 1) + text.count(",") + min(len(text) / 100, 3)
        ancestor = (
            container.parent
            if container.tag in PARAGRAPH_TAGS or container in page.leaves
            else container
        )
        for weight in ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += weight * block_score
                ancestor = ancestor.parent
    for element in reversed(page.elements):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars

    best = max([*page.elements, page.root], key=lambda element: element.score)
    if best.score <= 0:
        return []
    min_score = SIBLING_SHARE * best.score
    best = best.article or best
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    selected = {best}
    for element in page.elements:
        is_link_list = (
            element.tag not in PARAGRAPH_TAGS
            and element.link_density > LINK_LIST_DENSITY
        )
        include_sibling = element.parent is best.parent and _should_include_sibling(
            element, best, min_score
        )
        if (element.parent in selected or include_sibling) and not is_link_list:
            selected.add(element)
    return [text for container, text, _ in blocks if container in selected]


def _should_include_sibling(sibling: Element, best: Element, min_score: float) -> bool:
    """Return whether a sibling is main content. Stricter for self-contained article or main tags."""
    same_markup = sibling.tag == best.tag and sibling.words == best.words
    if best.tag in ("article", "main"):
        return sibling.tag == "h1" or (same_markup and sibling.score >= min_score)
    if sibling.tag in PARAGRAPH_TAGS:
        return sibling.link_density < LINK_LIST_DENSITY / 2
    return sibling.score >= min_score or (
        same_markup and (best.tag == "section" or bool(best.words))
    )


class _ParsedPage(HTMLParser):
    """A parsed page: its elements in pre-order and its text runs between block boundaries.

    ``leaves`` are block elements with no nested blocks, which are treated as paragraphs.
    """

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("")
        self.elements: list[Element] = []
        self.leaves: set[Element] = set()
        self._open, self._open_blocks, self._open_tags = (
            [self.root],
            [self.root],
            Counter(),
        )
        self._runs: list[tuple[Element, list[tuple[Element, str, bool]]]] = [
            (self.root, [])
        ]
        # Browsers treat "<![" as the start of a comment; Python's parser may reject it.
        self.feed(html.replace("<![", "<! ["))
        self.close()

    def visible_blocks(self) -> list[tuple[Element, str, int]]:
        """Return (container, text, link length) for each visible text run, excluding boilerplate."""
        wrappers = self._frames()
        for element in self.elements:
            element.unseen |= element.parent.unseen or (
                element.furniture and element not in wrappers
            )
        blocks = []
        for container, fragments in self._runs:
            visible = [
                (text, is_link)
                for element, text, is_link in fragments
                if not element.unseen
            ]
            if text := " ".join("".join(text for text, _ in visible).split()):
                link_text = " ".join(
                    " ".join(text for text, is_link in visible if is_link).split()
                )
                blocks.append((container, text, min(len(link_text), len(text))))
        return blocks

    def _frames(self) -> set[Element]:
        """Return the elements that wrap the article, which are never treated as boilerplate.

        A wrapper contains the main element, an article's headline, or a headline together with
        most of the page's paragraphs.
        """
        paragraph_counts = Counter()
        wrappers = set()
        h1_ancestors = set()
        for element in reversed(self.elements):
            paragraph_counts[element.parent] += paragraph_counts[element] + (
                element.tag == "p"
            )
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
        threshold = max(FRAME_SHARE * paragraph_counts[self.root], FRAME_PARAGRAPHS)
        for element in reversed(self.elements):
            wraps_article = element in h1_ancestors and (
                element.article or paragraph_counts[element] >= threshold
            )
            if wraps_article or element in wrappers or element.tag == "main":
                wrappers |= {element, element.parent}
        return wrappers

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag == "a":
            self.handle_endtag(tag)
        while tag not in INLINE_TAGS and self._ends_before(
            self._open_blocks[-1].tag, tag
        ):
            self.handle_endtag(self._open_blocks[-1].tag)
        element = _build_element(
            tag, {name: value or "" for name, value in attrs}, self._open[-1]
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in INLINE_TAGS:
            self.leaves.discard(self._open_blocks[-1])
            if (
                tag not in ("article", "main", "body")
                and not element.words & ARTICLE_KEYWORDS
            ):
                self.leaves.add(element)
            self._open_blocks.append(element)
            self._runs.append((element, []))

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag can't close block elements that were opened inside it.
        while self._open_tags[tag]:
            if (
                tag in INLINE_TAGS - IGNORED_TAGS
                and self._open[-1] is self._open_blocks[-1]
            ):
                self._open_tags["a"] -= tag == "a"
                return
            closed = self._open.pop()
            self._open_tags[closed.tag] = max(self._open_tags[closed.tag] - 1, 0)
            if closed is self._open_blocks[-1]:
                self._open_blocks.pop()
                self._runs.append((self._open_blocks[-1], []))
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        self._runs[-1][1].append((self._open[-1], data, self._open_tags["a"] > 0))

    @staticmethod
    def _ends_before(open_tag: str, tag: str) -> bool:
        return (
            open_tag == "p"
            or open_tag in HEADING_TAGS
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        )


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(
        tag, parent, unseen=tag in IGNORED_TAGS, furniture=tag in BOILERPLATE_TAGS
    )
    element.article = element if tag == "article" else parent.article
    if attributes:
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        words = re.findall(
            r"[A-Z]?[a-z]+|[A-Z]+", MODIFIER_CLASS_RE.sub("", attribute_text)
        )
        element.words = {word.lower() for word in words}
        element.furniture |= tag not in ("html", "body") and bool(
            element.words & BOILERPLATE_KEYWORDS
        )
        hidden = "hidden" in attributes or HIDDEN_STYLE_RE.search(
            attributes.get("style", "")
        )
        element.unseen |= bool(hidden)
    return element
