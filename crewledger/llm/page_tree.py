"""Parse HTML, including malformed markup, into a tree of elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
COMPOUND_TAGS = frozenset("blockquote details dl figure hgroup ol table ul".split())

_CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header hr main menu nav section "
    "tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | COMPOUND_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main text".split())
# Modifier classes describe an element's state or topic rather than its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """A block element. ``parent`` indexes an earlier element, and ``name`` is the class or id."""

    tag: str
    parent: int
    name: str = ""
    furniture: bool = False
    content: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``element`` indexes its innermost block element."""

    element: int
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (root first) and visible text blocks, both in document order."""
    builder = _TreeBuilder()
    # The trailing space flushes buffered text. Closing the parser would emit an unterminated tag
    # or comment as text, in quadratic time, whereas browsers drop it.
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html) + " ")
    builder.end_block()
    return builder.elements, builder.blocks


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: int
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", -1)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", 0, False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._stack[-1].unread:
            self.end_block()
        if tag in _BLOCK_TAGS:
            self._end_optional(tag)
        elif tag == "a" and self._stack[-1].tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self._line_break()
        if tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        if not self._open[tag]:
            return
        while True:
            if (
                self._stack[-1].element != self._stack[-2].element
                and not self._stack[-1].unread
            ):
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data):
        current = self._stack[-1]
        if not current.unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if current.linked else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(self._stack[-1].element, text, link_chars))
        self._pieces, self._link_chars = [], 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_optional(self, tag: str) -> None:
        while self._stack[-1].tag not in _IGNORED_TAGS:
            innermost = self.elements[self._stack[-1].element].tag
            if innermost != "p" and innermost not in _IMPLICITLY_CLOSED_TAGS.get(
                tag, ()
            ):
                return
            self.handle_endtag(innermost)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        words = _extract_name_words(attributes)
        boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        if self._open["article"] or words & _ARTICLE_WORDS:
            boilerplate_markers.discard("header")
        skip_text = parent.unread or tag in _IGNORED_TAGS or _is_hidden(attributes)
        element_index = parent.element
        if tag in _BLOCK_TAGS:
            element_index = len(self.elements)
            is_content = tag in _CONTENT_WORDS or not words.isdisjoint(_CONTENT_WORDS)
            name = attributes.get("class") or attributes.get("id", "")
            self.elements.append(
                Element(
                    tag, parent.element, name, bool(boilerplate_markers), is_content
                )
            )
        elif boilerplate_markers and not (self._open["pre"] or self._open["code"]):
            skip_text = True
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        self._stack.append(_OpenElement(tag, element_index, skip_text, in_link))
        self._open[tag] += 1


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    if not attributes:
        return set()
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
    )
