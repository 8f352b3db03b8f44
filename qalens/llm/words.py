"""Splitting documents into words on their UTF-8 bytes.

Both splitters lower-case A-Z only. Working on bytes keeps them in C code and
leaves every other character as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

BLOCK = 1 << 16  # characters or bytes of a text worked on at a time
_GAP = {bytes: re.compile(rb"[\t-\r ]"), str: re.compile(r"[\t-\r ]")}
_UPPER = bytes(range(65, 91))
# ASCII letters and digits stay, other ASCII characters separate; bytes of longer characters stay.
_LETTERS = bytes(
    b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if b in _UPPER else 32
    for b in range(256)
)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space."""
    return text.lower().split() if text else []


def letter_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_LETTERS).split() if text else []


def blocks_of(text: bytes | str) -> Iterator[bytes | str]:
    """A text in parts of little more than ``BLOCK``, cut behind ASCII white space; a longer word stays whole."""
    start = 0
    while start < len(text):
        gap = _GAP[type(text)].search(text, start + BLOCK)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


def texts_of(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each value of a string column, one at a time."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()
