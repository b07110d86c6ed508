"""Words of whole texts as bytes, for operators that count or compare them in tasks."""

from __future__ import annotations

import string

_LETTERS = string.digits + string.ascii_letters
#: What each byte becomes: A-Z turn into a-z, the rest of ASCII but digits and letters parts words.
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in _LETTERS else ord(" ") for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: unbroken runs of ASCII letters, digits and whatever lies beyond ASCII."""
    return (text or b"").translate(_PLAIN).split()
