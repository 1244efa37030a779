"""Byte-level word splitting shared by the text operators.

Texts arrive as UTF-8 bytes (cast the column to binary), so nothing is decoded:
only ``A-Z`` are lower-cased and bytes above 0x7F always belong to a word.
"""

from __future__ import annotations

_UPPER, _LOWER = bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B))
_LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)
_SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalnum())
_LOWER_ALNUM = bytes.maketrans(_UPPER + _SEPARATORS, _LOWER + b" " * len(_SEPARATORS))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.translate(_LOWER_ASCII).split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_LOWER_ALNUM).split() if text else []
