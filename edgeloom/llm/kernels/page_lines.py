"""Parse an HTML page into one line per text block, with markup statistics for each line."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Block tags start a new line, void tags have no end tag, and the content of skipped tags is never extracted.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, roles and class or id tokens that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr masthead menu menubar
    modal nav navbar navigation newsletter notice notices overlay pager pagination popup rail recommended related
    replies reply respond responses search share sharing side sidebar signup social subscribe toolbar topbar widget
    widgets""".split()
)
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | {"content", "main"}
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "sitefooter" and "commentbox" add a layout prefix or suffix to the keyword.
_LAYOUT_AFFIX_PATTERN = re.compile(
    "^(?:site|page|main|top|bottom|left|right|user)|(?:area|bar|block|box|list|slot|unit|wrapper)$"
)
# The parser raises on numeric character references with thousands of digits. Eight digits are already out of range.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the range `[first, stop)` of lines it contains."""

    tag: str
    names: str
    parent: Element | None
    first: int
    stop: int = 0
    furniture: bool = False
    article: bool = False
    story: bool = False
    in_story: bool = False
    unseen: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, its number of link characters, and the number of tags since the previous line."""

    text: str
    linked: int
    tags: int
    block: Element


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    tokens = {token.lower() for token in _WORD_PATTERN.findall(names)}
    return (
        _BOILERPLATE_WORDS.intersection(
            _LAYOUT_AFFIX_PATTERN.sub("", token) for token in tokens
        )
        | tokens
    )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("", "", None, 0)]
        self._open = [self.blocks[0]]
        self._open_tags = Counter()
        self._block = self.blocks[0]
        self._parts: list[str] = []
        self._linked = self._tags = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                tag != "br"
                and self._block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                and not self._shielded()
            ):
                self._close(self._block.tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        element = self._describe(tag, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._in_link |= tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            self._block = element
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.stop = len(self.lines)

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> Element:
        element = Element(
            tag, attributes.get("class") or "", self._block, len(self.lines)
        )
        tokens = {tag}
        # Classes and ids on html and body describe the page layout, and those on headings repeat the heading text.
        if attributes and tag not in ("html", "body", *HEADING_TAGS):
            attribute_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            # aria-label is free text, so match the whole value instead of tokenizing it.
            tokens.update(
                _tokenize_names(attribute_text),
                [(attributes.get("aria-label") or "").lower()],
            )
        element.story = not tokens.isdisjoint(_STORY_WORDS)
        element.in_story = self._block.in_story or tag == "main" or element.story
        is_page_header = "header" in tokens and not element.in_story
        # A nested article is treated as a comment or teaser.
        is_secondary = attributes.get("aria-hidden") == "true" or (
            tag == "article" and self._open_tags[tag] > 0
        )
        element.furniture = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or is_secondary
            or not tokens.isdisjoint(_BOILERPLATE_WORDS)
        )
        element.article = not tokens.isdisjoint(_ARTICLE_WORDS)
        is_hidden = "hidden" in attributes or bool(
            attributes and _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_inline_ad = tag not in _BLOCK_TAGS and not tokens.isdisjoint(_ADVERT_WORDS)
        element.unseen = (
            self._open[-1].unseen or tag in _SKIPPED_TAGS or is_hidden or is_inline_ad
        )
        return element

    def _shielded(self) -> bool:
        """Return whether a hidden or skipped inline element, such as a button, keeps its enclosing block open."""
        return self._open[-1].unseen and not self._block.unseen

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. A misnested inline end tag does not close a block."""
        self._in_link &= tag != "a"
        while (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or self._open[-1] is not self._block
        ):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._in_link &= element.tag != "a"
            element.stop, self._block = len(self.lines), element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._linked, self._tags, self._block))
            self._tags = 0
        self._parts, self._linked = [], 0


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements in document order. The first element is the document root."""
    parser = _LineParser()
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(
            r"&#\1", html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
    )
    parser.close()
    return parser.lines, parser.blocks
