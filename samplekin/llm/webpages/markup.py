"""Strip HTML markup from a page, producing one line of text per block element.

Parsing is a single linear-time pass that tolerates unclosed and unmatched tags. Elements marked as
boilerplate (menus, adverts, comments and the like) are removed along with their content.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tag names grouped by role.
_CELL_TAGS = {"td", "th"}
_BOX_TAGS = _CELL_TAGS | set(
    "article aside center div footer form header main nav section".split()
)
_BLOCK_TAGS = _BOX_TAGS | set(
    "address blockquote body br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
    "h6 hr html legend li menu ol p pre summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CODE_TAGS = {"code", "pre"}
_PAGE_LEVEL_TAGS = {"body", "html", "main"}
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Words in a class, id or role that mark boilerplate, except in layout modifiers such as "has-sidebar".
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar".split()
)
# Words that often accompany boilerplate words. Other combinations, like "related-work", may just name a topic.
_NEUTRAL_WORDS = set(
    "area article articles bar block body bottom box btn button buttons container content form icon icons "
    "inner item items left link links list main page panel post posts primary right secondary section site "
    "slot stories text thread top unit widget wrap wrapper".split()
)
_LAYOUT_WORDS = {"category", "has", "no", "tag", "with", "without"}
_PARAGRAPH_CHARS = 80

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
             (?:[^<>]*+(?<=/)> | .*?(?:</(?P=raw)\s*>|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Box:
    """A layout container. Siblings with the same class share a box, as do all elements in an article."""

    parent: "Box | None" = None
    is_article: bool = False
    in_main: bool = False
    is_cell: bool = False
    children: dict[object, "Box"] = field(default_factory=dict, repr=False)

    @property
    def standing(self) -> int:
        """A score for how explicitly the markup identifies this box as content; higher is stronger."""
        return self.is_article + 2 * self.in_main

    @property
    def owner(self) -> "Box":
        """The box containing the table if this is a cell, otherwise the box itself."""
        return self.parent if self.is_cell else self

    def outwards(self) -> Iterator["Box"]:
        box = self
        while box:
            yield box
            box = box.parent


class Line(NamedTuple):
    text: str
    link_chars: int
    box: Box
    is_headline: bool


class _Element(NamedTuple):
    tag: str
    box: Box
    text_box: Box
    furniture: int | None
    in_link: bool
    in_headline: bool


def extract_text_lines(html: str) -> list[Line]:
    """Return the non-empty, non-boilerplate text blocks, with entities decoded and whitespace collapsed."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[offset : match.start()])
        offset = match.end()
        if tag := (match["tag"] or "").lower():
            if tag in _BLOCK_TAGS:
                parser.end_line()
            if match["end"]:
                parser.close(tag)
            elif tag not in _VOID_TAGS and not (
                tag == "svg" and match["attributes"].endswith("/")
            ):
                parser.open(tag, match["attributes"], position=offset)
    parser.add_text(html[offset:])
    parser.end_line()
    parser.unwrap_misnamed_article()
    return [
        line
        for line, boilerplate_pos in parser.lines
        if boilerplate_pos in parser.wrappers
    ]


class _PageParser:
    """Accumulates text lines, each with the position of its innermost enclosing boilerplate element."""

    def __init__(self) -> None:
        root = Box()
        self.lines: list[tuple[Line, int | None]] = []
        self.wrappers: set[int | None] = {None}
        self._open = [_Element("", root, root, None, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._last_form: int | None = None
        self._furniture_by_name: set[int] = set()
        # Maps each ambiguously named element to its enclosing boilerplate element, by position.
        self._doubted: dict[int, int | None] = {}

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append((_decode_entities(raw_text), self._open[-1]))

    def end_line(self) -> None:
        spans, self._pieces = self._pieces, []
        if text_elements := [element for text, element in spans if text.strip()]:
            outermost = min(text_elements, key=lambda element: element.furniture or 0)
            line_spans = [
                (text, element)
                for text, element in spans
                if element.furniture == outermost.furniture
            ]
            line_text = " ".join("".join(text for text, _ in line_spans).split())
            link_chars = sum(
                len(text.strip()) for text, element in line_spans if element.in_link
            )
            line = Line(
                line_text, link_chars, outermost.text_box, outermost.in_headline
            )
            self.lines.append((line, outermost.furniture))
            if len(line_text) - link_chars >= _PARAGRAPH_CHARS:
                self._acquit(outermost.furniture)

    def open(self, tag: str, raw_attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        parent = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        box, text_box = _resolve_boxes(tag, attributes, parent, position)
        # Inside code blocks, classes such as "comment" are only for syntax highlighting.
        names = (
            []
            if any(self._open_tags[name] for name in _CODE_TAGS)
            else _tokenize_element_names(tag, attributes)
        )
        words = set().union(*names)
        boilerplate_pos = parent.furniture
        if _is_boilerplate(tag, attributes, words, parent.box):
            boilerplate_pos = position
        elif not words.isdisjoint(_BOILERPLATE_WORDS):
            is_unambiguous = any(map(_is_boilerplate_name, names))
            if is_unambiguous or tag in _BLOCK_TAGS:
                boilerplate_pos = position
                self._furniture_by_name.add(position)
            if not is_unambiguous:
                self._doubted[position] = parent.furniture
        if (
            tag == "main"
            or tag == "h1"
            and (box.is_article or parent.furniture == self._last_form)
        ):
            # Treat the element containing the article as a content wrapper, regardless of its name.
            self.wrappers.add(parent.furniture)
        in_link = tag == "a" and "href" in attributes or parent.in_link
        self._open.append(
            _Element(
                tag,
                box,
                text_box,
                boilerplate_pos,
                in_link,
                tag == "h1" or parent.in_headline,
            )
        )
        self._open_tags[tag] += 1
        if tag == "form":
            self._last_form = position

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def unwrap_misnamed_article(self) -> None:
        """Keep a box such as ``sidebar-left`` if it has the most paragraph text and the page's headline."""
        char_counts: Counter[int | None] = Counter()
        with_headline = set()
        for line, boilerplate_pos in self.lines:
            if line.is_headline:
                with_headline.add(boilerplate_pos)
            elif len(line.text) - line.link_chars >= _PARAGRAPH_CHARS:
                char_counts[boilerplate_pos] += len(line.text)
        longest_pos = max(char_counts, key=char_counts.get, default=None)
        if (
            longest_pos in with_headline & self._furniture_by_name
            and with_headline.isdisjoint(self.wrappers)
        ):
            self.wrappers.add(longest_pos)

    def _acquit(self, boilerplate_pos: int | None) -> None:
        """Mark a paragraph's ambiguous ancestors as content, unless they are inside definite boilerplate."""
        ambiguous_positions = []
        while boilerplate_pos in self._doubted and boilerplate_pos not in self.wrappers:
            ambiguous_positions.append(boilerplate_pos)
            boilerplate_pos = self._doubted.pop(boilerplate_pos)
        if boilerplate_pos in self.wrappers:
            self.wrappers.update(ambiguous_positions)


def _resolve_boxes(
    tag: str, attributes: dict[str, str], parent: _Element, position: int
) -> tuple[Box, Box]:
    """Return the box for an element's child blocks and the box for its direct text."""
    parent_box = parent.box
    if tag not in _BOX_TAGS or parent_box.is_article:
        return parent_box, parent_box if tag in _BLOCK_TAGS else parent.text_box
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    in_main = parent_box.in_main or tag == "main" or attributes.get("role") == "main"
    if tag in _CELL_TAGS:
        return (Box(parent_box, is_article, in_main, is_cell=True),) * 2
    name = attributes.get("class") or attributes.get("id")
    sibling_key = position if is_article else (tag, name, in_main)
    shared_box = parent_box.children.setdefault(
        sibling_key, Box(parent_box, is_article, in_main)
    )
    if name or is_article or tag == "section":
        return shared_box, shared_box
    return Box(parent_box, is_article, in_main), shared_box


def _tokenize_element_names(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Split each class, id and role into words. Heading ids are skipped because they repeat the text."""
    keys = (
        ()
        if tag in _PAGE_LEVEL_TAGS
        else ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(attributes.get(key, "") for key in keys).split()
    word_sets = ({word.lower() for word in _WORD.findall(name)} for name in names)
    return [words for words in word_sets if words.isdisjoint(_LAYOUT_WORDS)]


def _is_boilerplate_name(words: set[str]) -> bool:
    """Return whether a name clearly marks boilerplate, ignoring short words like the "js" or "wp" prefixes."""
    other_words = words - _BOILERPLATE_WORDS
    return other_words != words and all(
        len(word) <= 2 for word in other_words - _NEUTRAL_WORDS
    )


def _is_boilerplate(
    tag: str, attributes: dict[str, str], words: set[str], parent_box: Box
) -> bool:
    """Return whether an element is hidden, is the page header, or has a boilerplate tag."""
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_page_header = (tag == "header" or "header" in words) and not (
        parent_box.is_article or parent_box.in_main
    )
    return tag not in _PAGE_LEVEL_TAGS and (
        tag in _BOILERPLATE_TAGS or is_hidden or is_page_header
    )


def _decode_entities(text: str) -> str:
    """Decode character references. A number too long to be a code point decodes to U+FFFD."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)
