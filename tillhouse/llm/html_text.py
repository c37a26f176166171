"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph is scored by length and comma count, and the score is propagated to its ancestors with a
weight that decays per level. An element's score is discounted by its link density. The top-scoring
element is kept, along with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.frames import text_or_empty

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
GROUP_TAGS = frozenset(
    "ul ol dl blockquote figure hgroup table thead tbody tfoot tr".split()
)
CONTENT_TAGS = PARAGRAPH_TAGS | GROUP_TAGS
CONTAINER_TAGS = frozenset(
    "html body main article section div center details td th".split()
)
BOILERPLATE_TAGS = frozenset("nav menu footer aside form fieldset dialog".split())
BLOCK_TAGS = CONTENT_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | {"header", "br", "hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
WIDGET_TAGS = frozenset(
    "button select datalist noscript template svg canvas object audio video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
CONTENT_KEYWORDS = frozenset("article body content entry main post story".split())

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
PAGE_FORM_PATTERN = re.compile(r"<body[^<>]*>\s*<form", re.IGNORECASE)
# Matches character references with more digits than any code point. Python rejects very long integer strings.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
COMMA_PATTERN = re.compile("[,،、，]")

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_CHARS = 80
MAX_SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None = None
    names: str = ""
    is_clutter: bool = False
    is_link: bool = False
    article: Element | None = None
    candidate: Element | None = None
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    is_kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        is_content = self.tag in ("article", "main") or not CONTENT_KEYWORDS.isdisjoint(
            self.names.split()
        )
        return (
            (self.points + CONTENT_BONUS * is_content) * (1 - self.link_density)
            if self.points
            else 0.0
        )


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from the full ``html``.

    The text has one line per block, in page order, with character references decoded and whitespace collapsed.
    It is empty if the page is null, empty or has no article. Malformed markup is parsed on a best-effort
    basis. Rows are processed independently, without a shuffle, and other columns are preserved.
    """

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html.as_py().decode(errors="replace"))
                for html in batch
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", extract_text_udf(text_or_empty("html").cast("binary"))
    )


def extract_main_text(html: str) -> str:
    """Extract one page's article text, falling back to form content for sites that wrap the whole page in a form."""
    return _extract_article_text(html, BOILERPLATE_TAGS) or (
        _extract_article_text(html, BOILERPLATE_TAGS - {"form"})
        if PAGE_FORM_PATTERN.search(html)
        else ""
    )


def _extract_article_text(html: str, boilerplate_tags: frozenset[str]) -> str:
    elements = [Element("")]
    blocks = list(_parse_blocks(html, boilerplate_tags, elements))
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    # Paragraphs, lists and wrapper-only elements are not candidates and do not count as an ancestor level.
    for element in elements[1:]:
        skip_parent = (
            element.parent.tag in CONTENT_TAGS or element.parent.chars == element.chars
        )
        element.candidate = (
            element.parent.candidate
            if skip_parent and element.parent.parent
            else element.parent
        )

    for block, text in blocks:
        points = (1 + len(COMMA_PATTERN.findall(text)) + min(len(text) / 100, 3)) * (
            1 - block.link_density
        )
        is_paragraph = block.tag in CONTENT_TAGS or block.chars <= len(text)
        ancestor = block.candidate if is_paragraph and block.parent else block
        if block.article and block.article.chars <= ancestor.chars:
            ancestor = block.article
        for weight in ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += weight * points
                ancestor = ancestor.candidate

    best = max(elements, key=lambda element: element.score)
    min_score = SIBLING_SCORE_RATIO * best.points
    best = best.article or best
    best.is_kept = best.link_density < 1
    for element in elements[1:]:
        is_sibling = element.parent is best.parent and _is_article_sibling(
            element, best, min_score
        )
        is_menu = (
            element.tag not in PARAGRAPH_TAGS
            and element.link_density > MENU_LINK_DENSITY
        )
        element.is_kept |= is_sibling or (element.parent.is_kept and not is_menu)
    return "\n".join(text for block, text in blocks if block.is_kept)


def _is_article_sibling(sibling: Element, best: Element, min_score: float) -> bool:
    """Return whether a sibling of the top-scoring element belongs to the same article."""
    if sibling.link_density > MAX_SIBLING_LINK_DENSITY:
        return False
    if best.tag in ("article", "main"):
        return sibling.tag == best.tag and sibling.points >= min_score
    if (sibling.tag, sibling.names) == (best.tag, best.names) and (
        best.names or best.tag == "section"
    ):
        return True
    if sibling.tag in CONTENT_TAGS:
        return sibling.tag in HEADING_TAGS or sibling.chars >= MIN_SIBLING_CHARS
    return sibling.score >= max(min_score, 10)


def _parse_blocks(
    html: str, boilerplate_tags: frozenset[str], elements: list[Element]
) -> Iterator[tuple[Element, str]]:
    """Yield ``(block, text)`` for non-boilerplate text. Blocks are appended to ``elements``, parents first."""
    # The stack holds an (element, innermost block) pair for each open tag.
    stack = [(elements[0], elements[0])]
    open_tags = Counter()
    text_parts = []
    tokens = MARKUP_PATTERN.split(html) + ["", "", "hr", ""]
    for text, _, slash, tag, attributes in zip(
        *(tokens[offset::5] for offset in range(5)), strict=True
    ):
        current, block = stack[-1]
        if text and not current.is_clutter:
            text_parts.append(
                unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            block.chars += (chars := len(text.strip()))
            block.link_chars += chars * current.is_link
        tag = (tag or "").lower()
        if tag in BLOCK_TAGS and (not slash or open_tags[tag] or tag in ("p", "br")):
            if line := " ".join("".join(text_parts).split()):
                yield block, line
            text_parts.clear()
        if not tag or tag in VOID_TAGS:
            continue

        if slash:
            is_open = open_tags[tag]
            while is_open and (
                tag in BLOCK_TAGS
                or tag in WIDGET_TAGS
                or stack[-1][0].tag not in BLOCK_TAGS
            ):
                open_tags[closed_tag := stack.pop()[0].tag] -= 1
                is_open = closed_tag != tag
        elif tag in BLOCK_TAGS or not attributes.endswith("/"):
            while tag in BLOCK_TAGS and (
                stack[-1][1].tag == "p"
                or stack[-1][1].tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                open_tags[stack.pop()[0].tag] -= 1
            element = _open_element(tag, attributes, *stack[-1])
            element.is_clutter |= tag in boilerplate_tags
            stack.append((element, element if tag in BLOCK_TAGS else element.parent))
            open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                elements.append(element)


def _open_element(
    tag: str, attributes: str, enclosing: Element, block: Element
) -> Element:
    attrs = (
        dict(ATTRIBUTE_PATTERN.findall(attributes.lower()))
        if attributes and not enclosing.is_clutter
        else {}
    )
    words = (
        re.findall(
            "[a-z]+", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        )
        if attrs
        else []
    )
    # A header inside an article contains its title. Layout classes such as "has-sidebar" do not indicate boilerplate.
    is_header = (
        (tag == "header" or "header" in words)
        and not block.article
        and CONTENT_KEYWORDS.isdisjoint(words)
    )
    is_layout = tag in ("html", "body", "main") or not {"has", "with", "no"}.isdisjoint(
        words
    )
    has_boilerplate_name = (
        is_header or not BOILERPLATE_KEYWORDS.isdisjoint(words)
    ) and not is_layout
    is_hidden = "hidden" in attrs or (
        "style" in attrs and HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
    )
    is_boilerplate = (
        enclosing.is_clutter or has_boilerplate_name or is_hidden or tag in WIDGET_TAGS
    )
    element = Element(
        tag,
        block,
        " ".join(words),
        is_boilerplate,
        enclosing.is_link or "href" in attrs,
        block.article,
    )
    if tag == "article":
        element.article = element
    return element
