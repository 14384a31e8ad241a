"""Labelled training data for the default extractor: common page layouts and their main text.

The pages are synthetic. The classifier only uses lengths, links and structure, so all text is placeholder text.
"""

from __future__ import annotations

from random import Random

# Wrapper element for each page region, in three styles: semantic tags, descriptive class names, and neither.
_MARKUP_VARIANTS = {
    "header": ("header", 'div class="header"', "div"),
    "menu": ("nav", 'div class="menu"', "div"),
    "notice": ('div role="alert"', 'div class="cookie-notice"', "div"),
    "advert": ('div class="ad"', 'div class="sponsored"', "div"),
    "article": ("article", 'div class="story"', "div"),
    "sidebar": ("aside", 'div id="sidebar"', "div"),
    "comments": ('section id="comments"', 'div class="comments"', "div"),
    "form": ("form", "form", "form"),
    "footer": ("footer", 'div class="footer"', "div"),
}
# Misleading markup for the article, its wrapper, and sections that may be either main content or boilerplate.
_ARTICLE_TAGS = ('article class="post comments-open"', 'div class="entry ads-enabled"')
_WRAPPER_TAGS = ('div class="content-sidebar-wrap"', 'div class="widget Blog"', "form")
_AMBIGUOUS_TAGS = (
    'section id="discussion"',
    'div id="social-history"',
    'div class="related-work"',
    'div class="social"',
)
_PROMO_TAGS = ('div class="promo"', 'div class="ad-slot"', "aside")
# Markup styles. Flat pages have no wrapper elements around their regions.
_SEMANTIC, _NAMED, _BARE, _FLAT = range(4)
_MARKUP_STYLE_MIX = (
    _SEMANTIC,
    _NAMED,
    _BARE,
    _SEMANTIC,
    _NAMED,
    _BARE,
    _SEMANTIC,
    _FLAT,
)


def generate_labelled_pages(count: int = 640) -> list[tuple[str, str]]:
    """Generate deterministic (HTML, main text) pairs. The main text has one line per block."""
    return [
        _PageGenerator(
            Random(seed), _MARKUP_STYLE_MIX[seed % len(_MARKUP_STYLE_MIX)]
        ).write()
        for seed in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: Random, markup_style: int) -> None:
        self._random, self._dialect = rng, markup_style
        self._main: list[str] = []
        self._n_texts = 0
        self._is_brief = markup_style < _BARE and rng.random() < 0.3

    def write(self) -> tuple[str, str]:
        top_regions = [
            self._part(
                "header",
                self._sometimes(0.3, f"<h1>{self._text(1, 4)}</h1>") + self._line(1, 8),
            ),
            self._part("menu", self._links(1, 2)),
            self._part(
                "notice",
                f'<p>{self._text(8, 30)} <a href="/">{self._text(1, 2)}</a></p>',
            ),
            self._part("advert", self._text(3, 20)),
        ]
        article = self._article()
        if self._misleads():
            article = _wrap_in_tag(_ARTICLE_TAGS[self._dialect], article)
        else:
            article = self._part("article", article)
            article = (
                _wrap_in_tag(self._random.choice(_WRAPPER_TAGS), article)
                if self._misleads()
                else article
            )
        bottom_regions = [
            self._part(
                "sidebar",
                f"<h3>{self._text(1, 3)}</h3>{self._links(2, 9)}{self._line(5, 40)}",
            ),
            self._part(
                "comments",
                "".join(self._comment() for _ in range(self._random.randint(1, 4))),
            ),
            self._part("form", self._line(2, 15)),
            self._part(
                "footer", self._line(3, 25) + self._sometimes(0.5, self._links(1, 2))
            ),
        ]
        top, bottom = (
            "".join(self._sometimes(0.7, region) for region in regions)
            for regions in (top_regions, bottom_regions)
        )
        return f"<html><body>{top}{article}{bottom}</body></html>", "\n".join(
            self._main
        )

    def _article(self) -> str:
        is_brief = self._is_brief
        title = self._title()
        sections = []
        for _ in range(1 if is_brief else self._random.choice((1, 1, 2, 3))):
            blocks = [self._kept("p", 1, 8) if is_brief else self._kept("p", 40, 200)]
            for _ in range(self._random.randint(0, 2 if is_brief else 7)):
                blocks.append(
                    self._article_part(self._random.random(), 8 if is_brief else 120)
                )
            sections.append("".join(blocks))
        is_nested = self._dialect != _FLAT and self._random.random() < 0.4
        depth = (
            self._random.randint(1, 2 if self._dialect == _SEMANTIC else 1) * is_nested
        )
        return title + "".join(
            "<div>" * depth + section + "</div>" * depth for section in sections
        )

    def _article_part(self, random_value: float, max_words: int) -> str:
        if random_value < 0.08:
            return self._kept("h2", 1, 8)
        if random_value < 0.14:
            return f"<ul>{self._kept('li', 1, 15)}{self._kept('li', 1, 15)}</ul>"
        if random_value < 0.3:
            text = self._text(3, 20)
            link_text = self._text(1, 6)
            self._main.append(f"{text} {link_text}")
            return f'<p>{text} <a href="/">{link_text}</a></p>'
        if random_value < 0.35:
            return self._links(2, 9)
        if random_value < 0.45 and self._dialect < _BARE:
            return _wrap_in_tag(
                self._random.choice(_PROMO_TAGS),
                self._prose(self._random.choice((20, 160))),
            )
        if random_value < 0.6 and self._dialect < _BARE and not self._is_brief:
            return _wrap_in_tag(
                self._random.choice(_AMBIGUOUS_TAGS),
                self._ambiguous_section(self._random.random()),
            )
        return self._kept("p", 1, self._random.choice((5, max_words)))

    def _ambiguous_section(self, random_value: float) -> str:
        if random_value < 0.5:
            heading = self._kept("h2", 1, 4) if random_value < 0.35 else ""
            return heading + "".join(
                self._kept("p", 15, 120) for _ in range(self._random.randint(1, 3))
            )
        if random_value < 0.7:
            return f"<h3>{self._text(1, 3)}</h3>{self._links(1, 9)}"
        return (
            self._line(1, 5)
            if random_value < 0.85
            else self._comment(8) + self._comment(8)
        )

    def _title(self) -> str:
        self._main.append(text := self._text(1, 12))
        tag = self._random.choice(("h1", "h1", "h2", "h3"))
        heading = _wrap_in_tag(
            tag, _wrap_in_tag('a href="/"', text) if self._misleads() else text
        )
        return (
            _wrap_in_tag("header", heading + self._line(2, 8))
            if self._misleads()
            else heading
        )

    def _misleads(self) -> bool:
        return (
            self._dialect < _BARE
            and not self._is_brief
            and self._random.random() < 0.25
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        self._main.append(text := self._text(min_words, max_words))
        return f"<{tag}>{text}</{tag}>"

    def _part(self, region: str, content: str) -> str:
        if self._dialect == _FLAT:
            return f"{content}<hr>"
        use_bare_tag = (
            region != "article"
            and self._dialect == _SEMANTIC
            and self._random.random() < 0.35
        )
        opening_tag = _MARKUP_VARIANTS[region][_BARE if use_bare_tag else self._dialect]
        if (
            region != "article"
            and self._dialect < _BARE
            and self._random.random() < 0.3
        ):
            opening_tag = self._random.choice(
                (self._random.choice(_AMBIGUOUS_TAGS), f'div class="{region}-area"')
            )
        if (
            region not in ("article", "menu")
            and opening_tag != "div"
            and self._random.random() < 0.4
        ):
            content = self._prose(160)
        return _wrap_in_tag(opening_tag, content)

    def _comment(self, max_words: int = 60) -> str:
        return f'<div><p><a href="/">{self._text(1, 2)}</a> {self._text(1, 4)}</p>{self._line(3, max_words)}</div>'

    def _prose(self, max_words: int) -> str:
        paragraphs = (
            self._line(2, max_words) for _ in range(self._random.randint(1, 3))
        )
        return self._sometimes(0.2, f"<h4>{self._text(1, 4)}</h4>") + "".join(
            paragraphs
        )

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f'<li><a href="/">{self._text(min_words, max_words)}</a></li>'
            for _ in range(self._random.randint(2, 5))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _line(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._text(min_words, max_words)}</p>"

    def _text(self, min_words: int, max_words: int) -> str:
        self._n_texts += 1
        return " ".join(
            [f"text{self._n_texts}"] * self._random.randint(min_words, max_words)
        )

    def _sometimes(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""


def _wrap_in_tag(opening_tag: str, content: str) -> str:
    return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"
