"""Decoders that each remove one layer of encoding from a text while tracking source offsets.

Bytes are represented as the characters U+0000 to U+00FF (Latin-1), so text and binary data
share one layer type and decoders can be chained in any order.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

_PERCENT_ENCODING_PATTERN = r"%[0-9A-Fa-f]{2}"
# String literal escape sequences and HTML entities.
_ESCAPE_PATTERN = (
    r"[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|\\[\\/\"'nr]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);"
)
# Invisible characters and full-width ASCII, as characters and as UTF-8 bytes.
_CONFUSABLE_PATTERN = (
    "[\x00\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
    "|\xe2\x80[\x8b-\x8d]|\xef[\xbb-\xbd][\x80-\xbf]"
)
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# Distinguishes base64 from a long lowercase, uppercase or title-case word.
_BASE64_HINT_PATTERN = "(?:[a-z][A-Z]|[A-Z][A-Z][a-z]|[0-9+/])"
# Magic bytes at the start of each compression format.
_MAGIC_BYTE_PATTERNS = {
    "gzip": r"\x1f\x8b\x08",
    "zlib": r"\x78[\x01\x5e\x9c\xda]",
    "bzip2": r"BZh[1-9]1AY",
    "xz": r"\xfd7zXZ\x00",
    "zstd": r"\x28\xb5\x2f\xfd",
}
_DECOMPRESS_CHUNK_SIZE = 64

# Prefilter that matches any text one of the decoders below could decode.
ENCODING_HINT_PATTERN = "|".join(
    [
        _PERCENT_ENCODING_PATTERN,
        _ESCAPE_PATTERN,
        _CONFUSABLE_PATTERN,
        f"{_BASE64_CHAR}{{6}}{_BASE64_HINT_PATTERN}|{_BASE64_HINT_PATTERN}{_BASE64_CHAR}{{6}}",
        *_MAGIC_BYTE_PATTERNS.values(),
    ]
)


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded text whose i-th character maps to `starts[i]:ends[i]` in the source document."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...] = ()

    @classmethod
    def of_document(cls, text: str) -> DecodedLayer:
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, offsets[:-1], offsets[1:])

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])

    def decoded(
        self, encoding: str, text: str, first: np.ndarray, last: np.ndarray
    ) -> DecodedLayer:
        """Return a child layer whose characters each map to positions `first` through `last` in this one."""
        return DecodedLayer(
            text, self.starts[first], self.ends[last], (*self.encodings, encoding)
        )


def inner_layers(layer: DecodedLayer, max_chars: int) -> Iterator[DecodedLayer]:
    """Yield all layers produced by one decoding step. Decompression stops once output exceeds `max_chars`."""
    yield from _decode_escapes(layer)
    yield from _decode_base64_runs(layer)
    yield from _decompress_streams(layer, max_chars)


def _decode_escapes(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode URL and Unicode escapes inline, since a secret may be only partially escaped."""
    pieces, cursor, encodings = [], 0, set()
    keep_mask = np.ones(len(layer.text), bool)
    last = np.arange(len(layer.text), dtype=np.int32)
    for match in re.finditer(
        f"{_PERCENT_ENCODING_PATTERN}|{_ESCAPE_PATTERN}|{_CONFUSABLE_PATTERN}",
        layer.text,
    ):
        (start, end), is_url = match.span(), re.fullmatch(
            _PERCENT_ENCODING_PATTERN, match[0]
        )
        character = (
            chr(int(match[0][1:], 16)) if is_url else _decode_character(match[0])[:1]
        )
        encodings.add("url" if is_url else "unicode")
        pieces += [layer.text[cursor:start], character]
        keep_mask[start + len(character) : end], last[start], cursor = (
            False,
            end - 1,
            end,
        )
    if pieces:
        text = "".join(pieces) + layer.text[cursor:]
        yield layer.decoded(
            "+".join(sorted(encodings)), text, keep_mask, last[keep_mask]
        )


def _decode_character(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] in "\\%":
        if len(escape) == 2:
            return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
        return chr(min(int(escape[2:].strip("{}"), 16), sys.maxunicode))
    character = escape.encode("latin-1").decode() if len(escape) > 1 else escape
    is_visible = unicodedata.category(character) not in ("Cc", "Cf")
    return unicodedata.normalize("NFKC", character) if is_visible else ""


def _decode_base64_runs(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode standard or URL-safe base64 runs, including line-wrapped ones, at all four alignments."""
    for match in re.finditer(
        rf"({_BASE64_CHAR}{{16,}}(?:\r?\n{_BASE64_CHAR}+)*)=?=?", layer.text
    ):
        if not re.search(_BASE64_HINT_PATTERN, match[0].split(maxsplit=1)[0]):
            continue
        char_codes = np.frombuffer(match[1].encode(), np.uint8)
        offsets = np.flatnonzero(char_codes > ord(" "))
        for alignment in range(4):
            aligned_offsets = offsets[
                alignment : len(offsets) - ((len(offsets) - alignment) % 4 == 1)
            ]
            data = base64.urlsafe_b64decode(
                char_codes[aligned_offsets].tobytes() + b"=="
            )
            first_digit = np.arange(len(data)) * 4 // 3
            first = match.start() + aligned_offsets[first_digit]
            last = match.start() + aligned_offsets[first_digit + 1]
            last[-1] = match.end() - 1
            yield layer.decoded("base64", data.decode("latin-1"), first, last)


def _create_decompressor(encoding: str):
    if encoding == "bzip2":
        return bz2.BZ2Decompressor()
    if encoding == "xz":
        return lzma.LZMADecompressor()
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    return zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)


def _decompress_streams(layer: DecodedLayer, max_chars: int) -> Iterator[DecodedLayer]:
    """Decompress embedded streams up to the first error. Each output byte maps to the whole stream."""
    for encoding, magic in _MAGIC_BYTE_PATTERNS.items():
        for match in re.finditer(magic, layer.text):
            decompressor, data, end = (
                _create_decompressor(encoding),
                bytearray(),
                match.start(),
            )
            while (
                end < len(layer.text)
                and not decompressor.eof
                and len(data) <= max_chars
            ):
                chunk = layer.text[end : end + _DECOMPRESS_CHUNK_SIZE].encode(
                    "latin-1", "replace"
                )
                # Only zstd lacks an output limit, but one chunk expands to a few megabytes at most.
                limit_args = () if encoding == "zstd" else (max_chars + 1 - len(data),)
                try:
                    data += decompressor.decompress(chunk, *limit_args)
                except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
                    break
                end += len(chunk) - len(decompressor.unused_data)
            if data:
                span = layer.origin(match.start(), end)
                starts, ends = (
                    np.broadcast_to(np.int32(offset), len(data)) for offset in span
                )
                yield DecodedLayer(
                    data.decode("latin-1"), starts, ends, (*layer.encodings, encoding)
                )
