"""Split an HTML page into leaf text blocks and extract features from each block's ancestors and text.

The parser tolerates missing end tags as a browser does, and runs in time linear in the page size.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import pairwise

_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML element categories: void elements, elements whose content is never page text, and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe svg select audio video canvas".split()
}
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul
    """.split())

# Elements that group blocks within body text.
_GROUPING_TAGS = frozenset("blockquote dl figure ol ul".split())

# Elements with optional end tags, mapped to the open elements that they implicitly close.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Tag names and class, id and role keywords that commonly identify each page region.
_REGION_WORDS = {
    "content": "article main content post entry story text body prose blog",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar skip toc",
    "header": "header masthead head hdr logo brand branding",
    "footer": "footer foot ftr contentinfo copyright colophon legal imprint",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular trending teaser",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup overlay notification disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo promoted sponsor sponsored",
    "form": "form button label fieldset search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion disqus feedback",
    "extras": "share sharing social byline meta tags",
}
_REGIONS = {
    word: region for region, words in _REGION_WORDS.items() for word in words.split()
}
_LONG_REGION_WORD = re.compile(
    "|".join(word for word in _REGIONS if len(word) > 5 or word in ("nav", "menu"))
)
_BOILERPLATE_MARKS = frozenset(
    f"region:{region}" for region in _REGION_WORDS if region != "content"
) | {"hidden"}

# Content score bonus per headline and weight per boilerplate character, relative to one character of body text.
_HEADLINE_WEIGHT = 200
_BOILERPLATE_WEIGHT = 0.1

_WORD_BINS = (2, 4, 8, 16, 32, 64)
_LINK_BINS = (0.01, 0.3, 0.6, 0.9)

# Number of DOM distance levels that `get_separation_level` can return for consecutive blocks.
NUM_SEPARATION_LEVELS = 3


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with state inherited from its ancestors. It spans the block indices [`first`, `end`)."""

    tag: str
    parent: Element | None = None
    first: int = 0
    end: int = 1 << 62
    block: Element | None = None
    marks: frozenset[str] = frozenset()
    region: str = ""
    name_words: tuple[str, ...] = ()
    in_link: bool = False

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with the `element` that contains its longest fragment."""

    text: str
    link_share: float
    element: Element

    @property
    def container(self) -> Element:
        """The enclosing element. A plain list or quotation is skipped, making its items siblings of adjacent blocks."""
        parent_block = _get_parent_block(self.element.block)
        is_plain_group = (
            parent_block.tag in _GROUPING_TAGS
            and parent_block.name_words == parent_block.parent.name_words
        )
        return _get_parent_block(parent_block) if is_plain_group else parent_block


def _get_parent_block(block: Element) -> Element:
    return block.parent.block if block.parent else block


class Page:
    """A parsed page's `title` and `blocks`, with character references decoded and whitespace collapsed."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self._open = Element("html")
        self._open.block = self._open
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []
        pos = int(html.startswith("\N{BYTE ORDER MARK}"))
        while tag_match := _TAG.search(html, pos):
            if tag_match.start() > pos:
                self._pieces.append(
                    (unescape(html[pos : tag_match.start()]), self._open)
                )
            closing_slash, tag, attributes = tag_match.groups()
            pos = tag_match.end()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                if tag == "title":
                    self.title = " ".join(
                        unescape(html[pos : end_match.start()]).split()
                    )
                pos = end_match.end()
        self._pieces.append((unescape(html[pos:]), self._open))
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (open_tag := self._open.block.tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ) or (open_tag == "p" and tag != "button"):
                self._end(open_tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self._pieces.append((" ", self._open))
            return
        parent = self._open
        element = Element(tag, parent, len(self.blocks))
        element.in_link = parent.in_link or (
            tag == "a" and "href" in attributes.lower()
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        words, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        regions = _classify_regions([tag, *words])
        marks = (
            [f"region:{region}" for region in regions]
            + [f"in:{tag}"] * (tag in _BLOCK_TAGS)
            + ["hidden"] * is_hidden
        )
        element.marks = parent.marks.union(marks) if marks else parent.marks
        element.region = regions[0] if regions else parent.region
        element.name_words = words[:8] if words or regions else parent.name_words
        self._open = element
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag cannot close elements outside its enclosing block.
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._open is not self._open.block
        ):
            closed, self._open = self._open, self._open.parent
            closed.end = len(self.blocks)
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            lengths = [len(fragment.strip()) for fragment, _ in fragments]
            link_length = sum(
                length
                for length, (_, element) in zip(lengths, fragments, strict=True)
                if element.in_link
            )
            self.blocks.append(
                Block(
                    text,
                    link_length / sum(lengths),
                    fragments[lengths.index(max(lengths))][1],
                )
            )


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the lower-cased words in an element's role, id, class and itemprop, and whether it is hidden."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        attrs[name] for name in ("role", "id", "class", "itemprop") if name in attrs
    )
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return tuple(map(str.lower, _NAME_PART.findall(identifiers))), is_hidden


def _classify_regions(words: list[str]) -> list[str]:
    """Map tag and attribute words to page regions.

    Boilerplate regions take precedence, so "post-comments" is not content. Words following a modifier are ignored, so
    "has-sidebar" is not a sidebar.
    """
    words = [
        word
        for previous, word in pairwise(["", *words])
        if previous not in ("has", "with", "no", "without")
    ]
    keywords = (
        keyword
        for word in words
        for keyword in ([word] if word in _REGIONS else _LONG_REGION_WORD.findall(word))
    )
    regions = [_REGIONS[keyword] for keyword in keywords]
    return [region for region in regions if region != "content"] or regions


def get_separation_level(previous: Block, block: Block) -> int:
    """Return 0 for sibling blocks, 1 if their containers are parent and child, and 2 otherwise."""
    left, right = previous.container, block.container
    return (
        0
        if left is right
        else (
            1
            if _get_parent_block(left) is right or _get_parent_block(right) is left
            else 2
        )
    )


def _find_main_content(blocks: list[Block]) -> Element | None:
    """Return the container with the most non-link text, boosting headlines and down-weighting boilerplate."""
    scores: Counter[Element] = Counter()
    for block in blocks:
        if "region:comments" not in block.element.marks:
            base_score = len(block.text) + _HEADLINE_WEIGHT * (
                block.element.block.tag == "h1"
            )
            weight = (
                1 if block.element.region in ("", "content") else _BOILERPLATE_WEIGHT
            )
            scores[block.container] += base_score * weight * (1 - block.link_share)
    return max(scores, key=scores.get, default=None)


def features(page: Page) -> Iterator[list[str]]:
    """Yield a list of feature names for each block.

    Marks from ancestors shared with the main content, such as a layout table or a page-wide form, carry no signal and
    are excluded.
    """
    blocks = page.blocks
    main_content = _find_main_content(page.blocks)
    h1_indices = [
        index for index, block in enumerate(blocks) if block.element.block.tag == "h1"
    ]
    headline_index = min(
        h1_indices,
        key=lambda index: abs(index - main_content.first) if main_content else 0,
        default=None,
    )
    page_marks = frozenset().union(*(block.element.marks for block in blocks))
    landmarks = [
        mark
        for mark in ("in:article", "in:main", "region:content")
        if mark in page_marks
    ]

    for index, block in enumerate(blocks):
        element, text = block.element, block.text
        tag = element.block.tag
        link_density_bin = bisect(_LINK_BINS, block.link_share)
        position = (
            "none"
            if not main_content
            else (
                "in"
                if main_content.holds(index)
                else "before" if index < main_content.first else "after"
            )
        )
        marks = element.marks - main_content.marks if main_content else element.marks
        in_boilerplate = element.region not in (
            "",
            "content",
            main_content and main_content.region,
        ) or bool(marks & _BOILERPLATE_MARKS)
        block_features = [
            *marks,
            f"set_apart:{in_boilerplate}",
            f"set_apart:{in_boilerplate}:{position}",
            f"set_apart:{in_boilerplate}:heading:{tag in ('h1', 'h2')}",
            f"set_apart:{in_boilerplate}:from:{main_content and main_content.region}",
            f"set_apart:{in_boilerplate}:{position}:{link_density_bin > 2}",
            *(f"outside:{mark}" for mark in landmarks if mark not in element.marks),
            *(f"name:{word}" for word in element.name_words if word not in _REGIONS),
            f"tag:{tag}",
            f"nearest:{element.region}",
            f"words:{bisect(_WORD_BINS, text.count(' ') + 1)}",
            f"links:{link_density_bin}",
            f"core:{position}",
            f"core:{position}:{tag}",
            f"core:{position}:{element.region}",
            f"child_of_core:{block.container is main_content}:{tag}",
            f"sentence:{text[-1] in '.!?…。'}",
        ]
        if headline_index is not None:
            side = (
                "before"
                if index < headline_index
                else "after" if index > headline_index else "self"
            )
            block_features.append(
                f"headline:{side}:{blocks[headline_index].container.holds(index)}"
            )
        if "©" in text:
            block_features.append("copyright")
        if page.title.startswith(text):
            block_features.append(f"title:{tag}")
        yield block_features
