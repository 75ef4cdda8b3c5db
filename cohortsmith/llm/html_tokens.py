"""Tokenize HTML into a sequence of tags and text runs, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby, pairwise
from typing import NamedTuple

# Element names, as categorized by the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
# A table row with any of these in a cell is used for page layout rather than data.
PAGE_SECTIONS = frozenset("div h1 h2 h3 p table ul".split())

# Boilerplate is detected by element name, ARIA role, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class such as `has-sidebar` or `tag-social` describes content and does not imply boilerplate.
MODIFIER_KEYWORDS = frozenset(
    "category disabled enabled has no tag with without".split()
)
# Headers are the only boilerplate that may contain the headline. One with a name such as
# `entry-header` is assumed to belong to the article.
HEADER_KEYWORDS = frozenset("banner header masthead".split())
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# A token's region according to the markup: inside the main content, outside it, or unknown.
INSIDE, OUTSIDE, UNMARKED = "inside", "outside", "unmarked"
WORDS, LINK_WORDS, FURNITURE = "#words", "#link", "#furniture"
# Text next to a headline may be just a byline or summary if it has fewer words than this.
MIN_ARTICLE_WORDS = 80

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag (`p`, `/p`), an entire boilerplate element, or a text run with its word count."""

    place: str
    kind: str
    block: int
    text: str = ""
    words: int = 0


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    furniture: bool = False
    header: bool = False
    landmark: str | None = None
    attributes: str = ""
    container: _Element | None = None
    blocks: list[_Element] = field(default_factory=list)
    hidden: bool = False
    in_link: bool = False
    place: str = UNMARKED
    acts_as: str | None = None
    # `title` is the first `h1` in this element's text or headers; `headline` is the title of the
    # nearest enclosing landmark.
    title: _Element | None = None
    headline: _Element | None = None
    wraps_content: bool = False
    furniture_around: int = 0
    words: int = 0

    @property
    def only_frames(self) -> bool:
        """Whether this is boilerplate whose text is dropped, except possibly for the headline."""
        return self.furniture and not self.wraps_content and self.name != "h1"


def tokenize(page: str) -> list[Token]:
    """Return a page's tokens in document order, skipping scripts, styles and comments."""
    elements, events = _parse(page)
    word_counts = [len(text.split()) for _, _, text in events]
    _mark_content_wrappers(
        elements, zip((element for element, _, _ in events), word_counts)
    )
    _hide_boilerplate(elements)
    visible_events = []
    for (element, kind, text), word_count in zip(events, word_counts):
        if text and element.only_frames:
            continue
        if not element.hidden:
            element.words += 0 if element.in_link else word_count
            visible_events.append((element, kind, text, word_count))
        elif not element.parent.hidden and kind == element.name:
            visible_events.append((element, FURNITURE, "", 0))
    _assign_regions(elements)
    _normalize_layout_tags(elements)
    tokens, block = [], 0
    for element, kind, text, word_count in visible_events:
        if kind != WORDS:
            block += element.name not in INLINE_TAGS
            if element.acts_as and kind != FURNITURE:
                kind = kind.replace(element.name, element.acts_as)
        elif element.in_link:
            kind = LINK_WORDS
        tokens.append(Token(element.place, kind, block, text, word_count))
    return tokens


def extract_block_texts(tokens: list[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, with whitespace collapsed to single spaces."""
    groups = groupby(
        (token for token in tokens if token.text), lambda token: token.block
    )
    block_words = (
        (block, "".join(token.text for token in group).split())
        for block, group in groups
    )
    return {block: " ".join(words) for block, words in block_words if words}


def _parse(page: str) -> tuple[list[_Element], list[tuple[_Element, str, str]]]:
    """Parse a page into elements in document order and `(element, kind, text)` events."""
    root = current = _Element("", None)
    root.container = root
    elements, events, open_tag_counts = [root], [], Counter()

    def close_element(name: str) -> _Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    position = 0
    while position < len(page):
        tag = _MARKUP.search(page, position)
        if text := page[position : tag.start() if tag else None]:
            events.append(
                (current, WORDS, _decode_entities(text) if "&" in text else text)
            )
        if not tag:
            break
        position, (closing, name, attributes) = tag.end(), tag.groups()
        if not name:
            continue
        name = name.lower()
        self_closing = attributes == "/" or attributes.endswith(('"/', "'/", " /"))
        if closing:
            closed = (
                close_element(name)
                if open_tag_counts[name]
                else _Element(name, current)
            )
            if not closed.container:
                elements.append(closed)
            events.append((closed, "/" + name, ""))
        elif name in RAW_TEXT_TAGS:
            if not self_closing:
                position = _RAW_TEXT_END[name].search(page, position).end()
        else:
            if _implies_end_tag(name, current.container.name):
                auto_closed = close_element(current.container.name)
                events.append((auto_closed, "/" + auto_closed.name, ""))
            # In a code block, a class such as `comment` is only for syntax highlighting.
            is_highlight = name == "span" and (
                open_tag_counts["pre"] or open_tag_counts["code"]
            )
            classification = _classify_element(name, "" if is_highlight else attributes)
            element = _Element(name, current, *classification, attributes)
            element.in_link = current.in_link or name == "a"
            element.container = current.container if name in INLINE_TAGS else element
            if name not in INLINE_TAGS and name not in VOID_TAGS:
                current.container.blocks.append(element)
            elements.append(element)
            events.append((element, name, ""))
            if name not in VOID_TAGS and not self_closing:
                current = element
                open_tag_counts[name] += 1
    return elements, events


def _implies_end_tag(start_tag: str, container_tag: str) -> bool:
    """Return whether a start tag implicitly closes the open paragraph, item or cell."""
    if container_tag == "p":
        return start_tag not in INLINE_TAGS and start_tag not in VOID_TAGS
    return start_tag == container_tag and start_tag in CLOSED_BY_SIBLING


def _decode_entities(text: str) -> str:
    # Truncate decimal references to eight digits, which already exceeds the Unicode range.
    # Python raises an error when parsing integers with thousands of digits.
    return html.unescape(_LONG_DECIMAL_REFERENCE.sub(r"&#\1", text))


@lru_cache(maxsize=4096)
def _classify_element(name: str, attributes: str) -> tuple[bool, bool, str | None]:
    """Return `(is_boilerplate, is_header, landmark)` for an element; `landmark` may be None."""
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    word_sets = [
        {word.lower() for word in _NAME_WORD.findall(identifier)}
        for identifier in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    ]
    has_keyword = any(
        words & BOILERPLATE_KEYWORDS and not words & MODIFIER_KEYWORDS
        for words in word_sets
    )
    is_hidden = "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    is_boilerplate = (
        name in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or has_keyword
        or is_hidden
    )
    landmark = next(
        (kind for kind in ("article", "main") if kind in (name, role)), None
    )
    if not landmark and any(
        words & HEADER_KEYWORDS and words & ARTICLE_KEYWORDS for words in word_sets
    ):
        landmark = "story head"
    all_words = {name}.union(*word_sets)
    is_header = name == "h1" or bool(
        all_words & HEADER_KEYWORDS and "site" not in all_words
    )
    return bool(is_boilerplate) and name not in ("html", "body"), is_header, landmark


def _mark_content_wrappers(
    elements: list[_Element], event_word_counts: Iterable[tuple[_Element, int]]
) -> None:
    """Mark the wrappers of a main landmark, a titled article or an article nested in boilerplate."""
    word_counts = Counter()
    for element, count in event_word_counts:
        if count and not element.in_link:
            word_counts[element] += count
    candidate, with_visible_title = None, set()
    for element in reversed(elements[1:]):
        parent = element.parent
        if element.name == "h1":
            element.title = element
            with_visible_title.add(element)
        if element.landmark == "main" or (
            element.landmark == "article" and element.title
        ):
            _mark_ancestors_as_wrappers(element)
        is_visible = not element.furniture or element.wraps_content
        if is_visible:
            word_counts[parent] += word_counts[element]
            if element in with_visible_title:
                with_visible_title.add(parent)
        if is_visible or element.header:
            parent.title = element.title or parent.title
        elif element.title and word_counts[element] > word_counts[candidate]:
            candidate = element
    # Apparent boilerplate, such as a page-wide form or a `content-sidebar` layout, can contain
    # the title and most of the text.
    root = elements[0]
    has_article = root.wraps_content or root in with_visible_title
    if not has_article and word_counts[candidate] >= max(
        MIN_ARTICLE_WORDS, 2 * word_counts[root]
    ):
        _mark_ancestors_as_wrappers(candidate)


def _mark_ancestors_as_wrappers(element: _Element | None) -> None:
    while element and not element.wraps_content:
        element.wraps_content = True
        element = element.parent


def _hide_boilerplate(elements: list[_Element]) -> None:
    """Hide boilerplate subtrees unless they contain the main content or the article's headline."""
    for element in elements[1:]:
        parent = element.parent
        element.headline = element.title if element.landmark else parent.headline
        has_headline = element.title is not None and element.title is element.headline
        element.furniture |= parent.only_frames
        should_hide = (
            element.furniture and not has_headline and not element.wraps_content
        )
        element.hidden = parent.hidden or should_hide
        element.furniture_around = parent.furniture_around + parent.furniture


def _assign_regions(elements: list[_Element]) -> None:
    for element in reversed(elements[1:]):
        element.parent.words += element.words
    marked_content = _find_marked_content(elements)
    if region := marked_content or _find_headline_section(elements):
        elements[0].place = OUTSIDE
        for element in elements[1:]:
            region_place = INSIDE if marked_content else UNMARKED
            element.place = region_place if element is region else element.parent.place


def _find_marked_content(elements: list[_Element]) -> _Element | None:
    """Find the page's sole, titled or dominant article, falling back to its main landmark."""
    for kind in ("article", "main"):
        candidates = [
            element
            for element in elements
            if element.landmark == kind and element.words
        ]
        best = max(
            candidates,
            key=lambda e: (e.title is not None, -e.furniture_around, e.words),
            default=None,
        )
        if best and (
            len(candidates) == 1 or best.title or 3 * best.words >= elements[0].words
        ):
            return best
    return None


def _find_headline_section(elements: list[_Element]) -> _Element | None:
    """Find the innermost element that contains both a headline and body text."""
    sections = [
        e
        for e in elements[1:]
        if e.title and e.blocks and _count_body_words(e) >= MIN_ARTICLE_WORDS
    ]
    parents = {section.parent for section in sections}
    return max(
        (s for s in sections if s not in parents), key=_count_body_words, default=None
    )


def _count_body_words(element: _Element) -> int:
    return element.words - sum(
        block.words for block in element.blocks if block.name == "h1"
    )


def _normalize_layout_tags(elements: list[_Element]) -> None:
    """Layout cells act as divisions; a story's head and a run of like divisions as paragraphs."""
    for element in (element for element in elements[1:] if element.blocks):
        blocks = [block for block in element.blocks if not block.hidden]
        if element.landmark == "story head":
            element.acts_as = "p"
        elif element.name == "tr":
            if any(
                child.name in PAGE_SECTIONS for cell in blocks for child in cell.blocks
            ):
                for cell in blocks:
                    cell.acts_as = "div"
        elif element.name != "body" and not any(block.blocks for block in blocks):
            for prev_div, next_div in pairwise(
                block for block in blocks if block.name == "div"
            ):
                if prev_div.attributes == next_div.attributes:
                    prev_div.acts_as = next_div.acts_as = "p"
