"""Normalization of obfuscated words, such as "ÍD10T" or Cyrillic homoglyphs, to one spelling."""

import unicodedata
from collections.abc import Sequence

import numpy as np

# Cyrillic, Greek and other homoglyphs of Latin letters. The characters l, I and 1 are confusable,
# so they all normalize to i.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВьΒ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕє",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "lіІιΙıłӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝո",
    "o": "оОοΟσø",
    "p": "рРρΡ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥγ",
    "z": "Ζ",
}

# Digits and symbols used in place of letters in leetspeak.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_BLANK, _INVISIBLE, _UNSEEN = ord(" "), 1, 0


def _normalize_character(character: str) -> int:
    if character in LEET_SUBSTITUTIONS:
        return ord(character)
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _INVISIBLE
    base = unicodedata.normalize("NFKD", _HOMOGLYPH_TO_LATIN.get(character, character))[
        0
    ]
    if unicodedata.category(base)[0] not in "LMN":
        return _BLANK
    return ord(
        _HOMOGLYPH_TO_LATIN.get(base)
        or _HOMOGLYPH_TO_LATIN.get(base.lower(), base.lower())
    )


class TextNormalizer:
    """Normalizes batches of text using a lazily populated code point lookup table."""

    def __init__(self):
        self._table = np.zeros(0, np.uint32)

    def fold(self, texts: Sequence[str]) -> list[str]:
        """Normalize texts to lowercase, unaccented words, with one space before and after each.

        Invisible characters are removed, and other non-alphanumeric characters separate words.
        """
        ends = np.cumsum([len(text) + 3 for text in texts], dtype=np.int64) - 1
        joined = "".join(f" {text}  " for text in texts)
        codes = self._look_up(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        _decode_leetspeak(codes)
        codes[ends] = ord("\n")
        codes = codes[codes != _INVISIBLE]
        is_space = codes == _BLANK
        codes = codes[~(is_space & np.roll(is_space, 1))]
        return codes.tobytes().decode("utf-32-le").split("\n")[:-1]

    def _look_up(self, codes: np.ndarray) -> np.ndarray:
        pad_width = int(codes.max(initial=0)) + 1 - len(self._table)
        self._table = (
            np.pad(self._table, (0, pad_width)) if pad_width > 0 else self._table
        )
        normalized = self._table[codes]
        if normalized.all():
            return normalized
        unseen_codes = np.flatnonzero(np.bincount(codes[normalized == _UNSEEN]))
        self._table[unseen_codes] = [
            _normalize_character(chr(code)) for code in unseen_codes
        ]
        return self._table[codes]


def _decode_leetspeak(codes: np.ndarray) -> None:
    """Decode leetspeak within words and replace other symbols with spaces, in place.

    A run of leetspeak characters is part of a word if a letter follows it. If a letter only precedes
    it, digits are decoded and symbols count as punctuation. So "1d10t!!" is a word, "1337" a number.
    """

    def is_letter(indices: np.ndarray) -> np.ndarray:
        return codes[indices] >= ord("a")

    indices = np.flatnonzero((codes < ord("a")) & (codes != _BLANK))
    is_run_start = np.diff(indices, prepend=-1) > 1
    run_starts = indices[is_run_start]
    run_ends = indices[np.roll(is_run_start, -1)]
    run_ids = np.cumsum(is_run_start) - 1
    candidates = codes[indices]
    is_symbol = np.isin(
        candidates, [ord(char) for char in LEET_SUBSTITUTIONS if not char.isdigit()]
    )
    in_word = is_letter(run_ends + 1)[run_ids] | (
        is_letter(run_starts - 1)[run_ids] & ~is_symbol
    )
    leet_table = np.array(
        [ord(LEET_SUBSTITUTIONS.get(chr(code), chr(code))) for code in range(ord("a"))]
    )
    codes[indices] = np.where(
        in_word, leet_table[candidates], np.where(is_symbol, _BLANK, candidates)
    )
