"""A lenient HTML parser that builds a tree of block elements and text nodes, even from malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags grouped by how browsers render them.
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Raw text elements are closed only by their own end tag; any markup inside them is ignored.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in ("script", "style", "textarea", "title")
}
# The open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords matched against tag names and class, id and role attributes, grouped by boilerplate kind.
BOILERPLATE_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc tags",
    "header": "header masthead banner topbar logo",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget related recommended trending popular share sharing social",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle promo promotion sponsor sponsored",
    "form": "form search login signup newsletter subscribe subscription",
    "comments": "comment comments commentlist reply replies respond responses discussion feedback",
}
_LANDMARK_KEYWORDS = {"article": "article articlebody", "main": "main"}
_BOILERPLATE_BY_KEYWORD = {
    word: kind for kind, words in BOILERPLATE_KEYWORDS.items() for word in words.split()
}
_LANDMARK_BY_KEYWORD = {
    word: kind for kind, words in _LANDMARK_KEYWORDS.items() for word in words.split()
}

# Names that do not indicate boilerplate: feature, topic and state modifiers, and an article's own header.
_QUALIFIER = re.compile(
    r"""(?<![a-z]) (?:has|with|without|no|category|tag) [-_] \S*
    | (?<!\S) \S* [-_] (?:open|closed|enabled|disabled) (?!\S)
    | (?<![a-z]) (?:article|entry|post|story) [-_]+ header""",
    re.VERBOSE,
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# As in a browser, unterminated markup extends to the end of the page. No match fails after scanning ahead, so
# parsing takes linear time on any input, unlike the standard library's parser.
_MARKUP = re.compile(
    r"""<!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<rest> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
    | <[!?/] [^>]*+ >?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
# Numeric character references far beyond the Unicode range, which can be too long for Python to convert.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """A block element or text node. Parents precede their children in the node list, starting with the root."""

    parent: int
    depth: int
    tag: str
    clutter: frozenset[str] = frozenset()
    landmark: str | None = None
    text: str = ""
    link_chars: int = 0
    links: int = 0


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements, with the state that applies to text directly inside it."""

    tag: str
    block: int
    is_silent: bool
    is_link: bool
    inline_clutter: frozenset[str]


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, decoding character references and collapsing and trimming whitespace.

    Scripts, styles, comments, form controls and hidden elements are dropped. Line breaks count as whitespace.
    """
    builder = _TreeBuilder()
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup["rest"])
            if _SELF_CLOSING.search(markup["rest"]):
                builder.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    builder.end_text()
    return builder.nodes


@lru_cache(maxsize=4096)
def _detect_boilerplate_kinds(tag: str, names: str) -> frozenset[str]:
    words = [
        *tag.split("-"),
        *map(str.lower, _NAME_PARTS.findall(_QUALIFIER.sub("", names))),
    ]
    return frozenset(
        _BOILERPLATE_BY_KEYWORD[word]
        for word in words
        if word in _BOILERPLATE_BY_KEYWORD
    )


def _is_block(tag: str) -> bool:
    return tag in _BLOCK_TAGS or "-" in tag


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, "html")]
        self._stack = [_OpenElement("", 0, False, False, frozenset())]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[str, _OpenElement]] = []
        self._links = 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.end("a")
            self._links += 1
        elif _is_block(tag):
            self._end_implied(tag)
        parent = self._stack[-1]
        if _is_block(tag) and not parent.is_silent:
            self.end_text()
        if tag not in _VOID_TAGS:
            self._open_at[tag].append(len(self._stack))
            attributes = {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
            }
            self._stack.append(self._enter(tag, attributes, parent))

    def end(self, tag: str) -> None:
        if not self._open_at[tag]:
            if tag == "p" and not self._stack[-1].is_silent:
                self.end_text()
            return
        depth = self._open_at[tag][-1]
        # The end tag of a misnested inline element does not close the blocks inside it.
        if _is_block(tag) or self._stack[depth].block == self._stack[-1].block:
            self._end_from(depth)

    def add_text(self, data: str) -> None:
        if data and not self._stack[-1].is_silent:
            self._runs.append(
                (unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", data)), self._stack[-1])
            )

    def end_text(self) -> None:
        if text := " ".join("".join([data for data, _ in self._runs]).split()):
            visible_runs = [
                (data.strip(), element)
                for data, element in self._runs
                if not data.isspace()
            ]
            parent = visible_runs[0][1].block
            boilerplate_kinds = frozenset.intersection(
                *(element.inline_clutter for _, element in visible_runs)
            )
            link_chars = min(
                sum(len(data) for data, element in visible_runs if element.is_link),
                len(text),
            )
            depth = self.nodes[parent].depth + 1
            self.nodes.append(
                Node(
                    parent,
                    depth,
                    TEXT,
                    boilerplate_kinds,
                    None,
                    text,
                    link_chars,
                    self._links,
                )
            )
        self._runs, self._links = [], 0

    def _enter(
        self, tag: str, attributes: dict[str, str], parent: _OpenElement
    ) -> _OpenElement:
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if parent.is_silent or is_hidden or tag in _NON_CONTENT_TAGS:
            return parent._replace(tag=tag, is_silent=True)
        role = attributes.get("role", "")
        # Ignore heading ids, which are usually generated from the heading text.
        names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')} {role}"
        boilerplate_kinds = _detect_boilerplate_kinds(tag, names)
        if not _is_block(tag):
            in_code = self._open_at["pre"] or self._open_at["code"]
            inline_kinds = (
                parent.inline_clutter
                if in_code
                else parent.inline_clutter | boilerplate_kinds
            )
            return _OpenElement(
                tag, parent.block, False, parent.is_link or tag == "a", inline_kinds
            )
        landmark = _LANDMARK_BY_KEYWORD.get(tag) or _LANDMARK_BY_KEYWORD.get(
            (role or attributes.get("itemprop", "")).lower()
        )
        self.nodes.append(
            Node(
                parent.block,
                self.nodes[parent.block].depth + 1,
                tag,
                boilerplate_kinds,
                landmark,
            )
        )
        return _OpenElement(
            tag, len(self.nodes) - 1, False, parent.is_link, parent.inline_clutter
        )

    def _end_implied(self, tag: str) -> None:
        """Close the open blocks whose end tags are implied by this start tag."""
        while not self._stack[-1].is_silent:
            current_tag = self.nodes[self._stack[-1].block].tag
            if current_tag != "p" and current_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self._end_from(self._open_at[current_tag][-1])

    def _end_from(self, depth: int) -> None:
        if self._stack[depth - 1].block != self._stack[-1].block:
            self.end_text()
        while len(self._stack) > depth:
            self._open_at[self._stack.pop().tag].pop()
