"""Words of a text: runs of digits, letters of any alphabet and other characters beyond ASCII."""

from __future__ import annotations

_WORD_BYTES = [byte >= 128 or chr(byte).isalnum() for byte in range(256)]
_WORDS_APART = bytes(byte if word else 32 for byte, word in enumerate(_WORD_BYTES)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, with A-Z in lower case; a null text has none."""
    return (text or b"").translate(_WORDS_APART).split()
