"""Typed message parts, and the chat template used to render them as text and parse them back.

A turn consists of `<|im_start|>role`, a newline, the content, `<|im_end|>` and a newline. Every special
token starts with `<|`. Roles and texts are escaped by adding one backslash between `<` and `|` wherever
zero or more backslashes separate them. This prevents special token injection and makes parsing lossless.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, content) pair per turn."""
    return [
        (unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted_text)
    ]


@dataclass(frozen=True)
class MediaTokenCosts:
    """Settings for how many tokens a media placeholder expands to. Missing or invalid sizes use the defaults."""

    patch_pixels: int = 28
    default_side: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 1024


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: TurnRenderer) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    reference: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: TurnRenderer) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    reference: str | None
    seconds: float | None

    def accept(self, visitor: TurnRenderer) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    reference: str | None
    pages: int | None

    def accept(self, visitor: TurnRenderer) -> None:
        visitor.visit_document(self)


def parse_part(fields: Mapping | None) -> Text | Image | Audio | Document:
    """Parse a struct into a message part. An unknown `kind` becomes a document if it has a reference, else text."""
    get_field = (fields or {}).get
    if get_field("kind") == "image":
        return Image(get_field("reference"), get_field("width"), get_field("height"))
    if get_field("kind") == "audio":
        return Audio(get_field("reference"), get_field("seconds"))
    if (
        get_field("kind") == "document"
        or get_field("kind") != "text"
        and get_field("reference")
    ):
        return Document(get_field("reference"), get_field("pages"))
    return Text(get_field("text") or "")


@dataclass
class TurnRenderer:
    """Visitor that renders the parts of one turn in order. Offsets are in code points of the rendered text."""

    role: str
    costs: MediaTokenCosts
    texts: list[str] = field(default_factory=list)
    text_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.heading = escape(self.role.replace("%", "%25").replace("\n", "%0A")) + "\n"
        self._written = [TURN_START, self.heading]
        self._length = len(TURN_START) + len(self.heading)
        self._unwritten: list[str] = []

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a special token could be split across them.
        self._unwritten.append(part.text)

    def visit_image(self, part: Image) -> None:
        sides = (
            _size_or_default(side, self.costs.default_side)
            for side in (part.width, part.height)
        )
        self._attach(
            "image",
            part.reference,
            math.prod(math.ceil(side / self.costs.patch_pixels) for side in sides),
        )

    def visit_audio(self, part: Audio) -> None:
        seconds = _size_or_default(part.seconds, self.costs.default_seconds)
        self._attach(
            "audio", part.reference, math.ceil(seconds * self.costs.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.reference,
            math.ceil(_size_or_default(part.pages, 1)) * self.costs.tokens_per_page,
        )

    def finish(self) -> str:
        self._write_text()
        return "".join(self._written) + TURN_END

    def _attach(self, kind: str, reference: str | None, n_tokens: int) -> None:
        self._write_text()
        span = self._write(f"<|{kind}|>")
        self.attachments.append(
            span | {"kind": kind, "reference": reference, "n_tokens": n_tokens}
        )

    def _write_text(self) -> None:
        if text := escape("".join(self._unwritten)):
            self.texts.append(text)
            self.text_spans.append(self._write(text))
        self._unwritten = []

    def _write(self, text: str) -> dict:
        self._written.append(text)
        self._length += len(text)
        return {"start": self._length - len(text), "end": self._length}


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 1e9 else default
