"""Parse HTML into text blocks, each linked to an element in the page tree that is classified by its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Content cues derived from markup. Forms and most boilerplate names are ambiguous, as they may wrap a whole page.
FURNITURE, MAYBE_WRAPPER, HINTED, NEUTRAL, CONTAINER, ARTICLE = range(-3, 3)

# HTML elements grouped by how they affect text extraction.
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_ENDED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_ENDED_BY_SIBLING["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """alert banner consent copyright foot header login modal notice popup recommended related replies reply respond
    share sharing side signup social subscribe widget""".split()
)
# Layout-only words. Combined with any other word, as in "side-effects", the keywords above are only a weak signal.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box btn button buttons col column container content form global icons
    inline inner item items left link links list main media news outer page panel post posts right row section site slot
    stories this tools top wrap wrapper""".split()
)
# Strong signals regardless of adjacent words. The longer ones also match as substrings, as in "mainnav" or "cookiebar".
_BOILERPLATE_PARTS = re.compile(
    r"""advert|breadcrumb|cookie|footer|menu|nav(?:bar|igation|\b)|newsletter|sidebar|sponsor
    |\b(?:ad|adbox|ads|adsbygoogle|adslot|adunit|gdpr|masthead|pager|pagination|promo|toolbar|topbar)\b""",
    re.VERBOSE,
)
_DISCUSSION_PARTS = re.compile("comment(?!ar)|disqus")
# A class name with one of these words describes a layout or a topic, as in "has-sidebar" and "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_CONTAINER_WORDS = frozenset("content main".split())

# Matches a comment, tag or declaration. Unterminated markup runs to the end of the page, which keeps the search linear.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}
# Used to truncate numeric references: eight digits already exceed Unicode, and Python rejects thousands of digits.
_LONG_NUMBER = re.compile("&#0*([0-9]{8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """A node in the element tree. A parent has a lower index than its children, and index 0 is the page root."""

    tag: str
    parent: int
    depth: int
    cue: int
    in_article: bool


class Block(NamedTuple):
    """A run of text between block-level tags, with its element index and link density.

    An inline element classified as boilerplate is also a block. ``is_glued`` is true if no whitespace precedes a block.
    """

    text: str
    element: int
    link_share: float
    is_glued: bool


def read_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks in page order, along with the element tree.

    Character references are decoded and whitespace is collapsed. Malformed markup is mostly handled as in browsers:
    unclosed elements end with their parents, and unmatched end tags are ignored.
    """
    reader = _BlockReader()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            reader.add_text(html[position : markup.start()])
        position, (is_end_tag, tag, raw_attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            reader.close(tag)
        elif tag in _HIDDEN_TAGS and raw_attributes.endswith("/"):
            continue
        elif tag in _RAW_TEXT_ENDS:
            end_match = _RAW_TEXT_ENDS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
        elif tag:
            reader.open(tag, raw_attributes)
    reader.add_text(html[position:])
    reader.end_block()
    return reader.blocks, reader.elements


class _BlockReader:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, 0, NEUTRAL, False)]
        self._current, self._open_tags = 0, Counter()
        self._hidden_from_depth = None
        self._parts = []
        self._link_characters = 0
        self._in_link = False
        self._is_mid_word = False

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.add_text(" ")
            return
        attributes = (
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or _HIDING_STYLE.search(attributes.get("style", ""))
        )
        # Inside a code block, a class such as "comment" is only syntax highlighting.
        cue = (
            NEUTRAL
            if self._open_tags["pre"]
            else _classify_element(
                tag, attributes, self.elements[self._current].in_article
            )
        )
        if tag == "a":
            self._in_link = "href" in attributes
        is_inline = tag in _INLINE or tag in _HIDDEN_TAGS
        # An inline element needs a tree node only if it, or an ancestor with the same tag, is hidden or boilerplate.
        if is_inline:
            cue = cue if cue < HINTED and not is_hidden else NEUTRAL
            if not (is_hidden or cue or self._open_tags[tag]):
                return
        if (cue or not is_inline) and self._hidden_from_depth is None:
            self.end_block(is_inline)
        while not is_inline and self.elements[self._current].tag in {
            "p",
            *_ENDED_BY_SIBLING.get(tag, ()),
        }:
            self._leave()

        parent = self.elements[self._current]
        self.elements.append(
            Element(
                tag,
                self._current,
                parent.depth + 1,
                cue,
                parent.in_article or cue == ARTICLE,
            )
        )
        self._current = len(self.elements) - 1
        self._open_tags[tag] += 1
        if (
            is_hidden
            and self._hidden_from_depth is None
            and tag not in ("html", "body")
        ):
            self._hidden_from_depth = parent.depth + 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            if tag not in _INLINE and tag not in _HIDDEN_TAGS:
                self.end_block()
            while self._leave() != tag:
                continue

    def add_text(self, data: str) -> None:
        if self._hidden_from_depth is None:
            data = unescape(_LONG_NUMBER.sub(r"&#\1", data)) if "&" in data else data
            self._parts.append(data)
            if self._in_link:
                self._link_characters += len(" ".join(data.split()))

    def end_block(self, is_inline: bool = False) -> None:
        if raw := "".join(self._parts):
            if text := " ".join(raw.split()):
                continues_word = self._is_mid_word and not raw[0].isspace()
                self.blocks.append(
                    Block(
                        text,
                        self._current,
                        min(1.0, self._link_characters / len(text)),
                        continues_word,
                    )
                )
                self._in_link &= is_inline
            self._parts, self._link_characters, self._is_mid_word = (
                [],
                0,
                not raw[-1].isspace(),
            )
        self._is_mid_word &= is_inline

    def _leave(self) -> str:
        element = self.elements[self._current]
        if element.cue and element.tag in _INLINE and self._hidden_from_depth is None:
            self.end_block(is_inline=True)
        self._current = element.parent
        self._open_tags[element.tag] -= 1
        if element.depth == self._hidden_from_depth:
            self._hidden_from_depth = None
        return element.tag


def _classify_element(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    """Return an element's content cue. A header inside an article holds its headline, so it is not boilerplate.

    Heading ids are ignored because they are generated from the heading text. Section ids often are too, so count less.
    """
    names = []
    role = attributes.get("role", "").lower()
    if attributes and tag not in ("html", "body"):
        for attribute in (
            ("class", "itemprop") if tag in _HEADINGS else ("class", "id", "itemprop")
        ):
            for name in attributes.get(attribute, "").split():
                if _QUALIFIERS.isdisjoint(
                    parts := {word.lower() for word in _NAME_WORD.findall(name)}
                ):
                    names.append((parts, (tag, attribute) == ("section", "id")))
    if role in _BOILERPLATE_ROLES or (
        tag in _BOILERPLATE_TAGS and not (in_article and tag == "header")
    ):
        return FURNITURE
    words = set().union(*(parts for parts, _ in names))
    ignored_words = {"header"} if in_article or words & _ARTICLE_WORDS else set()
    cues = [
        _classify_name(parts - ignored_words, may_be_topic)
        for parts, may_be_topic in names
    ]
    min_cue = min([*cues, MAYBE_WRAPPER if tag == "form" else NEUTRAL])
    if min_cue < HINTED or (min_cue == HINTED and tag not in ("article", "main")):
        return min_cue
    if "article" in (tag, role) or words & _ARTICLE_WORDS:
        return ARTICLE
    return CONTAINER if "main" in (tag, role) or words & _CONTAINER_WORDS else NEUTRAL


def _classify_name(words: set[str], may_be_topic: bool) -> int:
    discussion_matches, strong_matches = (
        {*filter(pattern.search, words)}
        for pattern in (_DISCUSSION_PARTS, _BOILERPLATE_PARTS)
    )
    if not (
        matches := discussion_matches | strong_matches | (words & _BOILERPLATE_WORDS)
    ):
        return NEUTRAL
    if words - matches - _LAYOUT_WORDS and (
        may_be_topic or not discussion_matches | strong_matches
    ):
        return HINTED
    return FURNITURE if discussion_matches else MAYBE_WRAPPER
