"""Splits a web page into text blocks and computes numeric features for each block and its neighbours."""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np

# HTML tags grouped by role.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rb rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_TEXT_LEVEL_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody tfoot thead tr "
    "ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PAGE_LEVEL_TAGS = ("", "html", "body")
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Tags and class/id/role keywords that indicate boilerplate, weighted by the strength of the signal.
# The ambiguous keywords are also used for sections within articles.
_BOILERPLATE_TAG_WEIGHTS = {
    **dict.fromkeys("aside dialog footer header menu nav".split(), 1.0),
    "form": 0.75,
}
_STRONG_KEYWORDS = (
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary contentinfo cookie cookies foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo replies respond share sidebar signup sponsor "
    "sponsored subscribe toolbar topbar widget"
)
_AMBIGUOUS_KEYWORDS = (
    "consent copyright dialog disclaimer discussion related reply sharing social"
)
_BOILERPLATE_KEYWORD_WEIGHTS = {
    **dict.fromkeys(_STRONG_KEYWORDS.split(), 1.0),
    **dict.fromkeys(_AMBIGUOUS_KEYWORDS.split(), 0.5),
}
# Discounts a keyword's weight when it appears alongside non-keywords, as in "content-sidebar-wrap".
_PARTIAL_MATCH_FACTOR = 0.75
# Minimum number of non-link words for a block to count as body text.
_PARAGRAPH_WORDS = 25
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_UNCLOSED_TAG_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

FEATURES = (
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
    "heading",
    "mark_strength",
    "mark_link_density",
    "mark_words_per_block",
    "mark_share_of_prose",
    "mark_beside_title",
    "in_article",
    "beside_article",
    "in_densest_container",
    "is_unstructured",
)


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM element. `block`, `container` and `mark` are its innermost such ancestors (or itself), `article` the outermost.

    `mark` is a boilerplate marker: an element whose tag, class, id or role suggests, with confidence `strength`,
    that it is not part of the article.
    """

    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    container: _Element | None = None
    mark: _Element | None = None
    article: _Element | None = None
    strength: float = 0.0
    is_header: bool = False
    in_main: bool = False
    in_link: bool = False
    is_unseen: bool = False
    holds_title: bool = False
    first_block: int = 0
    end_block: int = 0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def prose(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def is_heading(self) -> bool:
        return self.element.block.tag in _HEADING_TAGS


class _BlockParser(HTMLParser):
    """Splits text into blocks at every non-inline tag, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self._inside = _Element("")
        self._inside.block = self._inside.container = self._inside
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def flatten(self, html: str) -> list[_Block]:
        self.feed(html)
        if _UNCLOSED_TAG_PATTERN.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self._end_block()
        while self._inside.parent:
            self._leave()
        self._inside.end_block = len(self.blocks)
        return self.blocks

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _INVISIBLE_TAGS
            and not self._inside.is_unseen
        ):
            self._end_block()
            if self._inside.block.tag == "p" and tag not in _VOID_TAGS:
                self.handle_endtag("p")
        while self._inside.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._inside.block.tag)
        if tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._inside.is_unseen:
            self._end_block()
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._inside.is_unseen:
            self._pieces.append((data, self._inside))

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._inside
        role = attributes.get("role", "")
        self._open_tags[tag] += 1
        self._inside = element = _Element(tag, parent, first_block=len(self.blocks))
        element.block = parent.block if tag in _INLINE_TAGS else element
        element.container = (
            parent.container
            if tag in _INLINE_TAGS or tag in _TEXT_LEVEL_TAGS
            else element
        )
        tokens = _name_tokens(tag, attributes)
        element.strength, element.is_header = max(
            _BOILERPLATE_TAG_WEIGHTS.get(tag, 0.0), _boilerplate_score(tokens)
        ), "header" in (tag, *tokens)
        element.mark = element if element.strength else parent.mark
        element.article = parent.article or (
            element if "article" in (tag, role) else None
        )
        element.in_main = parent.in_main or "main" in (tag, role)
        element.in_link = parent.in_link or tag == "a" and "href" in attributes
        element.holds_title = tag == "h1" or "main" in (tag, role)
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
        element.is_unseen = parent.is_unseen or tag in _INVISIBLE_TAGS or is_hidden

    def _leave(self) -> str:
        closed, self._inside = self._inside, self._inside.parent
        closed.end_block = len(self.blocks)
        self._inside.holds_title |= closed.holds_title
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join(text for text, _ in fragments).split()):
            lengths = [len(text.strip()) for text, _ in fragments]
            link_chars = sum(
                length
                for length, (_, element) in zip(lengths, fragments)
                if element.in_link
            )
            _, dominant_element = fragments[lengths.index(max(lengths))]
            self.blocks.append(
                _Block(
                    " ".join(words),
                    len(words),
                    link_chars / sum(lengths),
                    dominant_element,
                )
            )


def _name_tokens(tag: str, attributes: dict[str, str]) -> list[str]:
    if not attributes or tag in ("html", "body") or tag in _HEADING_TAGS:
        return []
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    return [token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)]


def _boilerplate_score(tokens: list[str]) -> float:
    weights = [_BOILERPLATE_KEYWORD_WEIGHTS.get(token, 0.0) for token in tokens]
    return max(weights, default=0.0) * (1 if all(weights) else _PARTIAL_MATCH_FACTOR)


class _BoilerplateMarkers:
    """Evaluates a page's boilerplate markers by their content, since names can mislead and some are just layout wrappers."""

    def __init__(self, blocks: list[_Block]) -> None:
        def prefix_sums(values: Iterable[float]) -> list[float]:
            return list(accumulate(values, initial=0))

        self._words = prefix_sums(block.words for block in blocks)
        self._prose = prefix_sums(block.prose for block in blocks)
        self._opening = _find_article_heading(blocks)
        self._strongest: dict[_Element | None, _Element | None] = {None: None}

    def strongest(self, marker: _Element | None) -> _Element | None:
        """Return the strongest non-layout marker among `marker` and its ancestors. Call in document order."""
        uncached = []
        while marker not in self._strongest:
            uncached.append(marker)
            marker = marker.parent.mark
        best = self._strongest[marker]
        for marker in reversed(uncached):
            if marker.strength > best.strength if best else not self._is_layout(marker):
                best = marker
            self._strongest[marker] = best
        return best

    def figures(
        self, marker: _Element | None, title_index: int | None
    ) -> tuple[float, ...]:
        """Return the features of a marker, given the block index of the page title."""
        if marker is None:
            return (0.0,) * 5
        n_words = max(_sum_within_element(self._words, marker), 1)
        n_blocks = max(marker.end_block - marker.first_block, 1)
        n_prose_words = _sum_within_element(self._prose, marker)
        excludes_title = (
            title_index is not None
            and not marker.first_block <= title_index < marker.end_block
        )
        return (
            marker.strength,
            1 - n_prose_words / n_words,
            n_words / n_blocks,
            n_prose_words / max(self._prose[-1], 1),
            excludes_title,
        )

    def _is_layout(self, marker: _Element) -> bool:
        """Return whether the marker wraps the article. A full-strength one must contain the title and most of the prose."""
        if marker.is_header:
            return False
        if (
            marker.holds_title
            and _sum_within_element(self._prose, marker) > self._prose[-1] / 2
        ):
            return True
        return (
            marker.strength < 1
            and marker.first_block <= self._opening < marker.end_block
        )


def _find_article_heading(blocks: list[_Block]) -> int:
    """Return the block index of the heading most likely to start the article, or -1.

    A heading is scored by the amount of text following it under the same marker, its level and how early it appears.
    A marker lowers the score in proportion to its strength. Unmarked text without a heading is also a candidate.
    """
    section_words, section_start = Counter[int](), 0
    for index, block in enumerate(blocks):
        if block.is_heading:
            section_start = index
        elif (marker := block.element.mark) and marker.strength == 1:
            continue
        else:
            section_marker = blocks[section_start].element.mark
            section_start = (
                section_start
                if marker is section_marker
                or section_marker
                and section_marker.is_header
                and marker is section_marker.parent.mark
                else index
            )
            section_words[section_start] += block.prose

    def score_section(index: int) -> float:
        element = blocks[index].element
        is_heading = blocks[index].is_heading
        marker = (
            element.mark.parent.mark
            if element.mark and element.mark.is_header
            else element.mark
        )
        if marker and not (
            element.article or is_heading and section_words[index] >= _PARAGRAPH_WORDS
        ):
            return 0
        heading_weight = 4 / int(element.block.tag[1]) if is_heading else 0.5
        region_weight = 4 if element.article or element.in_main else 1
        return (
            section_words[index] ** 0.5
            * heading_weight
            * region_weight
            * (1 - marker.strength * 0.9 if marker else 1)
        )

    candidates = [
        (score_section(index) / (1 + position / 2), index)
        for position, index in enumerate(filter(score_section, section_words))
    ]
    return max(candidates, default=(0, -1))[1]


def _sum_within_element(prefix_sums: list[float], element: _Element) -> float:
    return prefix_sums[element.end_block] - prefix_sums[element.first_block]


def _title(blocks: list[_Block], markers: list[_Element | None]) -> int | None:
    """Return the block index of the article's title heading, which may be a link or inside the article's own header."""
    body_indices = [
        index
        for index, marker in enumerate(markers)
        if not marker and not blocks[index].is_heading
    ]
    if not body_indices:
        return None
    lead_index = max(
        body_indices,
        key=lambda i: (
            bool(blocks[i].element.article),
            min(blocks[i].prose, 2 * _PARAGRAPH_WORDS),
        ),
    )
    article = blocks[lead_index].element.article
    container = blocks[lead_index].element.container
    scopes = (
        [article]
        if article
        else [container, container.parent and container.parent.container]
    )
    for scope in (
        scope for scope in scopes if scope and scope.tag not in _PAGE_LEVEL_TAGS
    ):
        for index in range(scope.first_block, lead_index):
            if blocks[index].is_heading and (
                not markers[index] or markers[index].is_header
            ):
                # Without an article element, a header followed by a menu or another heading is the site header.
                intervening_blocks = blocks[
                    index + 1 : body_indices[bisect(body_indices, index)]
                ]
                is_site_header = any(
                    block.is_heading or block.link_density > 0.9
                    for block in intervening_blocks
                )
                if article or not (markers[index] and is_site_header):
                    return index
    return None


def extract_blocks(html: str | None) -> tuple[list[str], np.ndarray]:
    """Return a page's visible text blocks in order, with whitespace normalised, and one row of `FEATURES` per block."""
    blocks = _BlockParser().flatten(html or "")
    if not blocks:
        return [], np.zeros((0, len(FEATURES)))
    page_markers = _BoilerplateMarkers(blocks)
    markers = [page_markers.strongest(block.element.mark) for block in blocks]
    if (title_index := _title(blocks, markers)) is not None:
        # A title often links to its own page, so do not treat it as navigation.
        markers[title_index], blocks[title_index].link_density, element = (
            None,
            0.0,
            blocks[title_index].element,
        )
        while element:
            element.holds_title, element = True, element.parent

    unmarked_blocks = [block for block, marker in zip(blocks, markers) if not marker]
    article_weights = _content_weights(
        (block.element.article, block.prose)
        for block in unmarked_blocks
        if block.element.article
    )
    min_weight = max(article_weights.values(), default=0) / 2
    if article_weights:
        in_article = [
            block.element.article in article_weights
            and article_weights[block.element.article] >= min_weight
            for block in blocks
        ]
    else:
        in_article = [block.element.in_main for block in blocks]
    has_article = any(in_article)
    densest_range = _find_densest_container(unmarked_blocks)
    # If no element separates the article from the navigation, only the block-level features are informative.
    is_unstructured = (
        not has_article
        and len(densest_range) == len(blocks)
        and any(block.link_density > 0.5 for block in unmarked_blocks)
    )

    padded_stats = [
        (0.0, 0),
        *((block.link_density, block.words) for block in blocks),
        (0.0, 0),
    ]
    rows = []
    for index, block in enumerate(blocks):
        text_features = (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
        )
        heading_feature = (
            2
            if block.element.block.tag == "h1" or index == title_index
            else block.is_heading
        )
        region_features = (
            in_article[index],
            has_article and not in_article[index],
            index in densest_range,
            is_unstructured,
        )
        rows.append(
            (
                *text_features,
                heading_feature,
                *page_markers.figures(markers[index], title_index),
                *region_features,
            )
        )
    return [block.text for block in blocks], np.array(rows, float)


def _content_weights(
    word_counts: Iterable[tuple[_Element, float]],
) -> dict[_Element, float]:
    """Sum the non-link word counts per element, boosting elements that contain a title."""
    weights: Counter[_Element] = Counter()
    for element, n_words in word_counts:
        weights[element] += n_words * (3 if element.holds_title else 1)
    return weights


def _find_densest_container(blocks: list[_Block]) -> range:
    """Return the block range of the highest-weighted container. Child containers contribute half their word count."""
    direct_counts = [(block.element.container, block.prose) for block in blocks]
    parent_counts = [
        (element.parent.container, n_words / 2)
        for element, n_words in direct_counts
        if element.parent
    ]
    weights = _content_weights(
        [
            *direct_counts,
            *(entry for entry in parent_counts if entry[0].tag not in _PAGE_LEVEL_TAGS),
        ]
    )
    best = max(weights, key=weights.get, default=None)
    return range(best.first_block, best.end_block) if best else range(0)
