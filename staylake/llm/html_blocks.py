"""Split a web page into text blocks with a single-pass parser that tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# A block's zone: boilerplate (FURNITURE); inside or outside a marked-up article (ARTICLE, OUTSIDE); if there
# is no article, inside or outside the container with the most prose (PROSE, BESIDE); otherwise OPEN.
ARTICLE, FURNITURE, OUTSIDE, PROSE, BESIDE, OPEN = ZONES = (
    "article furniture outside prose beside open".split()
)

# HTML tags grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe"
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg video".split()
)

# Open elements that each start tag implicitly closes. Every block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Keywords in a class, id or role that indicate boilerplate, article content, or just page state.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer gdpr legal login masthead menu meta modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond search share sharing side sidebar signup "
    "social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_ARTICLE_NAME = re.compile(
    r"article|(?:article|entry|post|story)[-_]*(?:body|content|text)"
)
_STATE_WORDS = frozenset("and category has is no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"(?P<text>[^<]++)|<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?|<[!?/][^>]*+>?|(?P<bracket><)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass
class Block:
    """Text between two block-level tags. `heading` is the heading level, or 0 for non-headings."""

    zone: str
    heading: int
    words: int
    linked_words: int
    text: str = ""


@dataclass
class _Element:
    tag: str
    zone: str
    first_block: int
    container: _Element | None = None
    in_form: bool = False
    prose_words: int = 0


def _classify_zone(tag: str, attributes: str, parent: _Element) -> str:
    attr_values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    word_sets = (set(re.findall("[a-z]+", name)) for name in names)
    words = set().union(
        *(word_set for word_set in word_sets if not word_set & _STATE_WORDS)
    )
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if tag == "main":
        return OPEN
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or parent.zone == FURNITURE
    ):
        return FURNITURE
    if tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names)):
        return ARTICLE
    is_header = (tag == "header" or "header" in words) and not words & {
        "article",
        "entry",
        "post",
    }
    return (
        FURNITURE
        if is_header and parent.zone != ARTICLE and parent.tag != "main"
        else parent.zone
    )


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", OPEN, 0)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_words = 0
        self._in_link = self._after_break = self._has_headline = False
        self._wordiest = (0, 0, 0)
        self._form_blocks: list[Block] = []

    def text(self, text: str) -> None:
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._in_link:
            self._linked_words += len(text.split())

    def tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _INLINE_TAGS:
            self._end_block()
            if is_end_tag:
                self._in_link &= tag not in _IMPLIED_END_TAGS and tag != "p"
                while self._open[tag] and self._close() != tag:
                    pass
            elif tag != "br" and tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        while self._stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close()
        if tag == "h1" and self._open["article"] and not self._has_headline:
            self._claim_article()
        parent = self._stack[-1]
        element = _Element(
            tag,
            _classify_zone(tag, attributes, parent),
            len(self.blocks),
            parent.container,
        )
        element.in_form = tag == "form" or (
            parent.in_form and tag not in ("article", "main")
        )
        if tag in _CONTAINER_TAGS:
            element.container = element
        self._stack.append(element)
        self._open[tag] += 1

    def _claim_article(self) -> None:
        """Mark the first article with an h1 as the main article, even in a wrapper like `content-sidebar`."""
        self._has_headline = True
        if not any(block.zone == ARTICLE for block in self.blocks) and not any(
            map(self._open.get, _BOILERPLATE_TAGS)
        ):
            for element in self._stack[
                [element.tag for element in self._stack].index("article") :
            ]:
                element.zone = ARTICLE

    def _close(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.prose_words > self._wordiest[0]:
            self._wordiest = (
                element.prose_words,
                element.first_block,
                len(self.blocks),
            )
        # A single-block container acts as a paragraph, so its words count towards the parent container.
        if len(self.blocks) - element.first_block == 1 and (
            parent_container := self._stack[-1].container
        ):
            parent_container.prose_words += element.prose_words
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            element = self._stack[-1]
            heading_level = int(element.tag[1]) if element.tag in _HEADING_TAGS else 0
            num_linked_words = min(self._linked_words, len(words))
            self.blocks.append(
                Block(
                    element.zone,
                    heading_level,
                    len(words),
                    num_linked_words,
                    " ".join(words),
                )
            )
            if element.in_form:
                self._form_blocks.append(self.blocks[-1])
            if element.container and element.zone == OPEN:
                element.container.prose_words += len(words) - num_linked_words
        self._parts, self._linked_words, self._after_break = [], 0, False

    def finish(self) -> list[Block]:
        self._end_block()
        while len(self._stack) > 1:
            self._close()
        # Treat forms as boilerplate, except on sites that wrap the whole page in one.
        if len(self._form_blocks) < len(self.blocks):
            for block in self._form_blocks:
                block.zone = FURNITURE
        _, start, end = self._wordiest
        has_article = any(block.zone == ARTICLE for block in self.blocks)
        for position, block in enumerate(self.blocks):
            if block.zone == OPEN and has_article:
                block.zone = OUTSIDE
            elif block.zone == OPEN and 0 < end - start < len(self.blocks):
                block.zone = PROSE if start <= position < end else BESIDE
        return self.blocks


def extract_text_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in document order, with entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. A single `<br>` becomes a space; two in a row end the block.
    """
    parser = _PageParser()
    for token in _TOKEN.finditer(html):
        if text := token["text"] or token["bracket"]:
            # Truncate numeric entities: thousands of digits would exceed Python's integer parsing limit.
            parser.text(
                unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
                if "&" in text
                else text
            )
        elif token["tag"]:
            parser.tag(token["tag"].lower(), token["attributes"], bool(token["end"]))
    return parser.finish()
