"""A lenient HTML parser that extracts a page's block elements, text blocks and template tokens.

A token is a hash of a tag or text block combined with its DOM path, so the same word produces
different tokens in a menu and in an article.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

ROOT_TOKEN = 0

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container tags divide a page into regions; paragraph tags structure the text within a region.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Raw text elements are not parsed as markup; non-content elements never contribute page text.
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
UNSEEN = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

# Keywords in a class, id or role that indicate ads, any noise in or around articles, and likely
# boilerplate. The last set is only a weak signal, since its words may be the article's topic.
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
NOISE_KEYWORDS = AD_KEYWORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disqus footer gdpr login masthead menu menubar modal nav navbar navigation "
    "newsletter pager pagination popup related replies respond share sharing sidebar signup social "
    "subscribe toolbar topbar".split()
)
BOILERPLATE_KEYWORDS = NOISE_KEYWORDS | frozenset(
    "alert aside disclaimer discussion foot header notice reply search side widget".split()
)
# Generic layout terms that carry no information about an element's content.
LAYOUT_KEYWORDS = frozenset(
    "area article articles bar block body bottom box button buttons col container content entry "
    "form icons inline inner item left link links list main notice page post posts right section "
    "site slot top unit widget wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-sidebar and tag-ads describe an element's content or topic, not the element.
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{4,}")
# Python rejects integer strings with thousands of digits, and no code point needs eight digits.
_LEADING_ZEROS = re.compile(r"&#0+(?=\d)")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{8,};?")


class ElementHints(NamedTuple):
    """Boilerplate and noise signals derived from an element's classes, id and role."""

    hints_at_furniture: bool = False
    """Whether any class, id or role contains one of the `BOILERPLATE_KEYWORDS`."""
    insert: frozenset[str] = frozenset()
    """Keywords from a name that unambiguously marks the element as noise, such as ad-slot."""
    by_id: bool = False
    """Whether `insert` was derived from the id."""


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the page's text blocks from `first` to `end` (exclusive)."""

    tag: str
    label: str
    token: int
    parent: "Element | None"
    naming: ElementHints
    first: int
    end: int = 0
    is_leaf: bool = True
    region: "Element | None" = None


class Block(NamedTuple):
    """A run of text between block tags. `prose` is its number of non-link characters."""

    text: str
    token: int
    element: Element
    prose: int


@dataclass
class Page:
    """A parsed page with `elements` (root first), `blocks` and `tokens` in document order.

    `holders` maps each token to its parent element.
    """

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)
    holders: dict[int, Element] = field(default_factory=dict)


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    hidden: bool
    linked: bool


def read_page(html: str) -> Page:
    """Parse any text as HTML in linear time, ignoring unmatched end tags and closing open ones."""
    parser = _PageParser()
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing:
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_END and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
        elif tag and tag not in IGNORED_TAGS:
            parser.start_tag(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


def tokenize_name(name: str) -> frozenset[str]:
    """Split a name or heading into lowercase words on delimiters and camelCase boundaries."""
    return frozenset(map(str.lower, _NAME_PART.findall(name)))


def _decode_entities(text: str) -> str:
    return unescape(
        _OVERSIZED_CHAR_REFERENCE.sub("\ufffd", _LEADING_ZEROS.sub("&#", text))
    )


@lru_cache(maxsize=1024)
def _describe_element(tag: str, attributes: str) -> tuple[str, ElementHints, bool]:
    """Return an element's token path label, its hints, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes, element_id, role = (
        attrs.get(name, "") for name in ("class", "id", "role")
    )

    def find_noise_keywords(names: str) -> frozenset[str]:
        word_sets = (tokenize_name(name) - LAYOUT_KEYWORDS for name in names.split())
        return next(
            (words for words in word_sets if words and words <= NOISE_KEYWORDS),
            frozenset(),
        )

    names = f"{classes} {element_id} {role}"
    class_keywords = find_noise_keywords(f"{classes} {role}")
    has_boilerplate_hint = not BOILERPLATE_KEYWORDS.isdisjoint(
        tokenize_name(_MODIFIER_CLASS.sub("", names))
    )
    hints = ElementHints(
        has_boilerplate_hint,
        class_keywords or find_noise_keywords(element_id),
        by_id=not class_keywords,
    )
    is_hidden = (
        tag in UNSEEN
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    return ".".join([tag, *_SERIAL_NUMBER.sub("", names).split()[:1]]), hints, is_hidden


class _PageParser:
    def __init__(self) -> None:
        root = Element("", "", ROOT_TOKEN, None, ElementHints(), 0)
        self._page = Page([root], tokens=[ROOT_TOKEN], holders={ROOT_TOKEN: root})
        self._stack = [_OpenElement("", root, False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        top = self._stack[-1]
        if not top.hidden:
            text = _decode_entities(text) if "&" in text else text
            self._parts.append(text)
            self._linked += len(text) * top.linked

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS
        if is_block or tag in BREAK_TAGS:
            self._end_block()
        if tag in BREAK_TAGS or (
            not is_block and attributes[-2:] in ("/", " /", '"/', "'/")
        ):
            return
        if is_block and self._open["p"]:
            self.end_tag("p")
        while self._stack[-1].element.tag in IMPLIED_END_TAGS.get(tag, ()):
            self.end_tag(self._stack[-1].element.tag)

        _, element, is_hidden, in_link = self._stack[-1]
        label, hints, hides_content = _describe_element(
            tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        token = self._add_token(f"<{label}", element)
        if is_block:
            element.is_leaf = False
            element = Element(tag, label, token, element, hints, len(self._page.blocks))
            self._page.elements.append(element)
        is_hidden = (
            is_hidden
            or hides_content
            or not (is_block or AD_KEYWORDS.isdisjoint(hints.insert))
        )
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(_OpenElement(tag, element, is_hidden, in_link))
        self._open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS or tag in BREAK_TAGS:
            self._end_block()
        elif self._stack[-1].tag == self._stack[-1].element.tag and tag not in UNSEEN:
            return
        while self._open[tag] and self._pop() != tag:
            pass

    def finish(self) -> Page:
        self._end_block()
        while self._stack:
            self._pop()
        sibling_counts = Counter(
            (element.parent, element.token) for element in self._page.elements
        )
        for element in self._page.elements:
            # Treat text-only sibling containers with the same token as paragraphs.
            is_paragraph_like = (
                element.is_leaf and sibling_counts[element.parent, element.token] > 1
            )
            inherits_region = element.tag in PARAGRAPH_TAGS or is_paragraph_like
            element.region = element.parent.region if inherits_region else element
        return self._page

    def _pop(self) -> str:
        tag, element, _, _ = self._stack[-1]
        if element.tag == tag:
            self._end_block()
            element.end = len(self._page.blocks)
        self._stack.pop()
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._stack[-1].element
                token = self._add_token(text, element)
                prose_length = max(len(text) - self._linked, 0)
                self._page.blocks.append(Block(text, token, element, prose_length))
            self._parts, self._linked = [], 0

    def _add_token(self, content: str, parent: Element) -> int:
        token = xxh64_intdigest(content.encode(errors="replace"), parent.token) >> 1
        self._page.tokens.append(token)
        self._page.holders.setdefault(token, parent)
        return token
