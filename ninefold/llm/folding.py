"""Normalize text so that obfuscated spellings of a word match: ``1D10T`` and ``ìdіоt`` both become ``idiot``."""

from __future__ import annotations

import re
import unicodedata

# Lowercase Cyrillic, Greek and Latin homoglyphs, mapped to the ASCII letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw")),
    **dict(zip("αβγεηικμνορςτυχω", "abyenikuvopctuxw")),
    **dict(zip("øđħıłɑɡ", "odhilag")),
}

# Uppercase Greek letters that resemble a different ASCII letter than their lowercase forms do.
_UPPERCASE_HOMOGLYPHS = dict(zip("ΖΗΜΝΥ", "zhmny"))

# Leetspeak digits. A 1 can mean i or l, so l is also mapped to i.
_LEET_DIGIT_TABLE = bytes.maketrans(b"01345789l", b"oieastbgi")

# Leetspeak symbols. These are decoded only before a letter or digit, and treated as punctuation elsewhere.
_LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a"}
_LEET_SYMBOL_TABLE = str.maketrans(_LEET_SYMBOLS)

_LEET_RUN = re.compile(r"[0-9!$@][0-9!$@]*")


class TextNormalizer(dict):
    """Normalizes text, caching the translation of each code point on first use."""

    def fold(self, text: str) -> list[str]:
        """Split into case-folded words without accents, invisible characters or homoglyphs. Numbers are dropped."""
        normalized = _LEET_RUN.sub(_decode_leetspeak, f" {text} ".translate(self))
        return normalized.encode().translate(_LEET_DIGIT_TABLE).decode().split()

    def __missing__(self, code_point: int) -> str:
        decomposed = "".join(
            _UPPERCASE_HOMOGLYPHS.get(char, char)
            for char in unicodedata.normalize("NFKD", chr(code_point))
        )
        base_chars = (
            char
            for char in decomposed.casefold()
            if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
        )
        cleaned_chars = (
            char if char.isalnum() or char in _LEET_SYMBOLS else " "
            for char in base_chars
        )
        self[code_point] = "".join(
            _HOMOGLYPHS.get(char, char) for char in cleaned_chars
        )
        return self[code_point]


def _decode_leetspeak(run: re.Match) -> str:
    follows_letter = run.string[run.start() - 1] != " "
    precedes_letter = run.string[run.end()] != " "
    if precedes_letter:
        return run[0].translate(_LEET_SYMBOL_TABLE)
    return (
        run[0].rstrip("".join(_LEET_SYMBOLS)).translate(_LEET_SYMBOL_TABLE)
        if follows_letter
        else ""
    )
