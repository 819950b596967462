"""Words of UTF-8 texts."""

from __future__ import annotations

#: Bytes that are no part of a word become spaces; A-Z become a-z.
WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20
    for byte in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of digits, letters a-z and everything beyond ASCII."""
    return text.translate(WORD_BYTES).split()
