"""Parse HTML into blocks of visible text, each annotated with its DOM position and markup hints."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
LIST_TAGS = frozenset("dd dl dt li ol table tbody td tfoot th thead tr ul".split())
BLOCK_TAGS = PARAGRAPH_TAGS.union(
    LIST_TAGS,
    "address article aside body caption center details dialog div fieldset figcaption figure footer form".split(),
    "header hgroup hr html legend main menu nav section summary".split(),
)

# Elements without an end tag, and elements whose content is not rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that indicate article content.
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())

# Tags and keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "category-social" don't indicate the element's own role.
_MODIFIER_CLASSES = re.compile(r"(?<![a-z])(?:has|with|without|no|category|tag)[-_]\S*")
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. After parsing, ``in_article`` and ``in_surroundings`` (boilerplate) also reflect its ancestors."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    classes: str | None = None
    is_block: bool = True
    is_unseen: bool = False
    is_link: bool = False
    marks_article: bool = False
    in_article: bool = False
    in_surroundings: bool = False
    is_header: bool = False
    holds_title: bool = False
    chars: int = 0


@dataclass(slots=True)
class Block:
    """The text between block tags, with its innermost enclosing block element and its link density."""

    text: str
    element: Element
    link_share: float


def read_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse a page into blocks and elements, both in document order. Unclosed and unmatched tags are tolerated."""
    parser = _BlockReader()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    _propagate_flags(parser.elements)
    return parser.blocks, parser.elements


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("")
        self.blocks, self.elements = [], [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                innermost := self._open_blocks[-1].tag
            ) == "p" or innermost in tags_to_close:
                self.handle_endtag(innermost)
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        element = _new_element(tag, dict(attrs), self._open[-1])
        if element.is_block:
            self.end_block()
            self._open_blocks.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if tag in BLOCK_TAGS or tag == "br" else "")
            return
        closed_tag = None
        while closed_tag != tag:
            element = self._open.pop()
            if element.is_block:
                self.end_block()
                self._open_blocks.pop()
            closed_tag = element.tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        innermost = self._open[-1]
        if not innermost.is_unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if innermost.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![...]>" as a comment, as browsers do; the base class may raise on it.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open_blocks[-1]
            element.chars += len(text)
            self.blocks.append(Block(text, element, min(1.0, self._linked / len(text))))
        self._parts, self._linked = [], 0


def _new_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    words, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        # Ignore heading ids, which usually just repeat the heading text.
        hint_attrs = (
            ("class", "role", "itemprop")
            if tag in HEADING_TAGS
            else ("class", "id", "role", "itemprop")
        )
        hint_text = _MODIFIER_CLASSES.sub(
            "", " ".join(attributes.get(name) or "" for name in hint_attrs)
        )
        words = {word.lower() for word in _NAME_WORDS.findall(hint_text)}
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden = is_hidden or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or tag == "form"
        or not words.isdisjoint(BOILERPLATE_WORDS)
    )
    is_boilerplate = is_boilerplate and parent.tag not in ("code", "pre")
    is_invisible = parent.is_unseen or is_hidden or tag in NON_CONTENT_TAGS
    return Element(
        tag,
        parent,
        parent.depth + 1,
        attributes.get("class") or attributes.get("id"),
        is_block=tag in BLOCK_TAGS or is_boilerplate and not is_invisible,
        is_unseen=is_invisible,
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        marks_article=tag in ARTICLE_TAGS or not words.isdisjoint(ARTICLE_WORDS),
        in_surroundings=is_boilerplate,
        is_header=tag == "header" or words & BOILERPLATE_WORDS == {"header"},
        holds_title=tag in ("h1", "main"),
    )


def _propagate_flags(elements: list[Element]) -> None:
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.holds_title |= element.holds_title
    for element in descendants:
        parent = element.parent
        # A form or "sidebar-layout" that contains the title and most of the text is a page wrapper, not boilerplate.
        is_page_wrapper = (
            element.holds_title
            and 2 * element.chars > root.chars
            and element.tag not in BOILERPLATE_TAGS
        )
        is_article_header = element.is_header and (
            parent.tag == "article" or parent.in_article and element.holds_title
        )
        if is_page_wrapper or is_article_header:
            element.in_surroundings = False
        element.in_surroundings |= parent.in_surroundings
        element.in_article = (
            element.marks_article or parent.in_article
        ) and not element.in_surroundings
