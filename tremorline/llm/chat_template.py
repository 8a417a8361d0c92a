"""Chat template: typed content parts, attachment placeholders and turn delimiters.

    [SYS]Be brief.[/SYS][INST]What is <image:0>?[/INST][ANSWER]A cat.</s>[ROLE]tool[/ROLE]42</s>

Text is escaped by doubling backslashes and inserting one after the first character of each
control token. This is reversible and prevents text from injecting delimiters or placeholders.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

ASSISTANT = "assistant"

_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
_ROLE_OPEN = "[ROLE]"
_ROLE_CLOSE = "[/ROLE]"
_END = "</s>"
_CONTROL_TOKEN_PATTERN = re.compile(
    r"(</?s>|\[/?(?:SYS|INST|ROLE)]|\[ANSWER]|<(?:image|audio|document):[0-9]+>)"
)


def escape(text: str) -> str:
    escaped = text.replace("\\", "\\\\")
    return _CONTROL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass(frozen=True)
class MediaTokenRates:
    """Rates and default sizes used to count a model's tokens for each attachment type."""

    patch_pixels: int = 28
    unknown_side_pixels: int = 448
    audio_tokens_per_second: float = 25.0
    unknown_seconds: float = 30.0
    tokens_per_page: int = 256


@dataclass(frozen=True)
class Part:
    """A content part of a turn. Its `type` determines which other fields apply."""

    type: str | None = None
    text: str | None = None
    uri: str | None = None
    width: int | None = None
    height: int | None = None
    seconds: float | None = None
    pages: int | None = None

    def accept(self, visitor: Flattener) -> None:
        handlers = {
            "text": visitor.visit_text,
            "image": visitor.visit_image,
            "audio": visitor.visit_audio,
            "document": visitor.visit_document,
        }
        handlers.get(
            self.type, visitor.visit_document if self.uri else visitor.visit_text
        )(self)


@dataclass
class Flattener:
    """A visitor that renders the parts of consecutive turns as a single text.

    `plain_texts` holds the escaped text fragments that need tokenizing. `fixed_tokens` counts
    one token per delimiter plus the expanded size of each placeholder.
    """

    rates: MediaTokenRates
    chars: int = 0
    turns: int = 0
    fixed_tokens: int = 0
    pieces: list[str] = field(default_factory=list)
    plain_texts: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _pending: list[str] = field(default_factory=list)
    _under_loss: bool = False

    def add_turn(self, role: str, parts: list[Part]) -> None:
        opening, closing = _ROLE_DELIMITERS.get(role, (_ROLE_CLOSE, _END))
        if role not in _ROLE_DELIMITERS:
            self._control(_ROLE_OPEN, 1)
            self._pending.append(role)
        self._control(opening, 1)
        self._under_loss = role == ASSISTANT
        for part in parts:
            part.accept(self)
        self._control(closing, 1)
        self._under_loss = False
        self.turns += 1

    def visit_text(self, part: Part) -> None:
        # Escape adjacent text parts together, since a control token could span their boundary.
        self._pending.append(part.text or "")

    def visit_image(self, part: Part) -> None:
        sides = (
            _known(side, self.rates.unknown_side_pixels)
            for side in (part.width, part.height)
        )
        patches = math.prod(math.ceil(side / self.rates.patch_pixels) for side in sides)
        self._attach("image", part, patches)

    def visit_audio(self, part: Part) -> None:
        seconds = _known(part.seconds, self.rates.unknown_seconds)
        self._attach(
            "audio", part, math.ceil(seconds * self.rates.audio_tokens_per_second)
        )

    def visit_document(self, part: Part) -> None:
        self._attach(
            "document", part, _known(part.pages, 1) * self.rates.tokens_per_page
        )

    def _attach(self, media_type: str, part: Part, token_count: int) -> None:
        placeholder = f"<{media_type}:{len(self.attachments)}>"
        self._control(placeholder, token_count)
        span = {"start": self.chars - len(placeholder), "end": self.chars}
        self.attachments.append(
            {"type": media_type, "uri": part.uri, "tokens": token_count} | span
        )

    def _control(self, control_token: str, token_count: int) -> None:
        """Escape and flush the pending text, then append a control token."""
        if text := escape("".join(self._pending)):
            self.plain_texts.append(text)
            if self._under_loss:
                self.loss_spans.append((self.chars, self.chars + len(text)))
        self._pending.clear()
        self.pieces += [text, control_token]
        self.chars += len(text) + len(control_token)
        self.fixed_tokens += token_count


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn, preserving placeholders."""
    role_by_opening = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}
    closing_tokens = {closing for _, closing in _ROLE_DELIMITERS.values()}
    role, content, pieces = "", "", _CONTROL_TOKEN_PATTERN.split(formatted)
    for text, control_token in zip(pieces[::2], pieces[1::2]):
        content += unescape(text)
        if control_token in role_by_opening:
            role = role_by_opening[control_token]
        elif control_token == _ROLE_CLOSE:
            role, content = content, ""
        elif control_token in closing_tokens:
            yield role, content
            content = ""
        elif control_token != _ROLE_OPEN:
            content += control_token


def _known(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < 2**31 else default
