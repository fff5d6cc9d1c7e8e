"""Parse HTML, including malformed markup, into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT, ROOT = "#text", "#document"

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
CONTROLS = ("input", "button", "label", "select", "textarea")

# Elements that become nodes. All others are inline, and their text is merged into the enclosing block.
BLOCKS = (
    "main",
    "article",
    "section",
    "div",
    "center",
    "header",
    "footer",
    "nav",
    "aside",
    "menu",
    "dialog",
    "p",
    *HEADINGS,
    "hgroup",
    "pre",
    "blockquote",
    "address",
    "figure",
    "figcaption",
    "details",
    "summary",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "td",
    "th",
    "form",
    "fieldset",
    "legend",
    *CONTROLS,
)

# Bit flags derived from an element's attributes.
CONTENT_CUE, BOILERPLATE_CUE, HIDDEN_CUE = 1, 2, 4

# Keywords in a class, id or role that indicate main content or boilerplate.
CONTENT_WORDS = frozenset(
    "article blog body content entry main post prose story text".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs crumbs pager pagination skip
    masthead banner footer foot contentinfo colophon copyright legal
    sidebar side aside rail widget widgets complementary related recommended recommendations popular trending tags
    cookie cookies consent gdpr notice alert disclaimer modal popup overlay dialog paywall
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion
    newsletter subscribe signup login search form share sharing social
    comment comments reply replies respond responses discussion disqus""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>? | </?\Z
      | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# End tag patterns for elements whose content is never part of the page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE)
    for tag in "script style title noscript template iframe object svg canvas video audio select textarea".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(BLOCKS)
_PROSE_TAGS = frozenset(("p", "pre", "li", "td", *HEADINGS))
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Open elements that each start tag implicitly closes, in addition to <p>, which every block closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADINGS, HEADINGS),
}


class Node(NamedTuple):
    """An element or text node. Nodes are indexed in document order, so a parent precedes its children."""

    parent: int
    depth: int
    tag: str
    cues: int = 0
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into a list of nodes, root first, decoding HTML entities and collapsing whitespace."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        if (
            tag in _SKIPPED_TAG_END_PATTERNS
            and tag not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(html, position):
                position = end_match.end()
                builder.end(tag)
            elif tag in ("script", "style", "title"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes


def extract_cue_flags(attributes: str) -> int:
    """Return the bitmask of cue flags for an element's attribute string."""
    cues = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words = {part.lower() for part in _NAME_PART_PATTERN.findall(value)}
            cues |= CONTENT_CUE * bool(words & CONTENT_WORDS) | BOILERPLATE_CUE * bool(
                words & BOILERPLATE_WORDS
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            cues |= HIDDEN_CUE
    return cues


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, ROOT)]
        self._open = [0]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._link_depth = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and (self._run or not raw_text.isspace()):
            self._run.append(_decode_entities(raw_text))
            if self._link_depth:
                self._link_chars += len(self._run[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        cues = extract_cue_flags(attributes) if attributes else 0
        if tag == "a":
            self._link_depth = len(self._open)
        elif tag in ("br", "hr"):
            self.end_run()
        elif tag in _BLOCK_TAGS:
            while (
                self._innermost() == "p"
                and tag not in CONTROLS
                or self._innermost() in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._push(tag, cues)
        elif tag not in _VOID_TAGS and (
            cues & HIDDEN_CUE or cues and self._is_between_blocks()
        ):
            # Treat an inline element as a block if it is hidden, or has cue flags and sits between blocks.
            self._push(tag, cues)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif open_count := self._open_tags[tag]:
            while self._open_tags[tag] == open_count:
                self._close()
        elif tag == "p":
            self.end_run()

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                link_chars = min(self._link_chars, len(text))
                self.nodes.append(
                    Node(self._open[-1], len(self._open), TEXT, 0, text, link_chars)
                )
            self._run, self._link_chars = [], 0

    def _innermost(self) -> str:
        return self.nodes[self._open[-1]].tag

    def _is_between_blocks(self) -> bool:
        return not self._run and self._innermost() not in _PROSE_TAGS

    def _push(self, tag: str, cues: int) -> None:
        self.end_run()
        self.nodes.append(Node(self._open[-1], len(self._open), tag, cues))
        if tag not in _VOID_TAGS:
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1

    def _close(self) -> None:
        self.end_run()
        self._open_tags[self.nodes[self._open.pop()].tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Entities with thousands of digits exceed Python's int conversion limit and are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text))
