"""Split texts into terms of chosen ASCII characters and all others beyond ASCII.

Works on UTF-8 bytes: one table lower-cases A-Z and turns every other ASCII character into a
space, which ``bytes.translate`` and ``bytes.split`` apply at the speed of copying.
"""

from __future__ import annotations

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def folding(kept: bytes) -> bytes:
    """The table that keeps ``kept`` and all bytes beyond ASCII, with A-Z lower-cased first."""
    return bytes(b if b >= 128 or b in kept else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes | None, table: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for a null text."""
    return text.translate(table).split() if text else []
