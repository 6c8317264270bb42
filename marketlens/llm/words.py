"""Plain words of a text, for operators that compare wording and not layout."""

from __future__ import annotations

_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words as UTF-8; every ASCII character but letters and digits separates them."""
    return (text or "").lower().encode().translate(_LETTERS).split()
