"""Lexicon matching with text normalization to detect obfuscated terms."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache

import ahocorasick
import numpy as np

from tripmart.llm.batches import lengths_to_offsets, run_offsets

# Cyrillic and Greek homoglyphs of Latin letters.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Leetspeak substitutions: digits and symbols used in place of letters.
_SUBSTITUTES = {
    **{"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"},
    **{"!": "i", "$": "s", "@": "a", "|": "l"},
}

_SPACE, _END, _INVISIBLE = ord(" "), ord("\n"), 0
_LAST_FOLDED = 0xFFFF


@cache
def _build_normalization_table() -> np.ndarray:
    glyph_to_latin = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }

    def normalize_char(char: str) -> int:
        category = unicodedata.category(char)
        lower = char.lower()[0]
        if category == "Cf" or 0x300 <= ord(char) < 0x370:
            return _INVISIBLE
        return (
            ord(glyph_to_latin.get(lower, lower))
            if category[0] in "LMN" or char in _SUBSTITUTES
            else _SPACE
        )

    return np.array(
        [normalize_char(chr(code)) for code in range(_LAST_FOLDED + 1)], "<u2"
    )


def normalize_texts(texts: Iterable[str | None]) -> list[str]:
    """Normalize each text to lowercase words, with a single space before, between and after them.

    Removes invisible characters and uncomposed combining accents, and maps homoglyphs to Latin letters. Leetspeak is
    decoded for digits adjacent to a letter, dollar signs followed by a letter, and other symbols between letters.
    """
    texts = [unicodedata.normalize("NFKC", text or "") for text in texts]
    joined = "".join(f" {text} \n" for text in texts)
    codes = _build_normalization_table().take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
    )
    codes[lengths_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = _END
    codes = codes[codes != _INVISIBLE]
    _replace_substitutes(codes)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    keep_mask[:1] = True
    return codes[keep_mask].tobytes().decode("utf-16-le").split("\n")[:-1]


def _replace_substitutes(codes: np.ndarray) -> None:
    positions = np.flatnonzero(
        (codes > _SPACE) & (codes < ord("a")) | (codes == ord("|"))
    )
    runs = run_offsets(positions - np.arange(len(positions)))
    after_letter = np.repeat(codes[positions[runs[:-1]] - 1] != _SPACE, np.diff(runs))
    before_letter = np.repeat(
        codes[positions[runs[1:] - 1] + 1] != _SPACE, np.diff(runs)
    )
    symbols = codes[positions]
    is_digit = (symbols >= ord("0")) & (symbols <= ord("9"))
    is_letter = np.where(
        is_digit,
        after_letter | before_letter,
        (after_letter | (symbols == ord("$"))) & before_letter,
    )
    substitution_table = np.array(
        [ord(_SUBSTITUTES.get(chr(code), chr(code))) for code in range(128)]
    )
    codes[positions] = np.where(
        is_letter, substitution_table[symbols], np.where(is_digit, symbols, _SPACE)
    )


class Matcher:
    """Aho-Corasick term matcher that ignores matches inside exception phrases.

    A term is a word or phrase. A trailing ``*`` makes it a prefix pattern that also matches longer words.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()):
        self._terms = len(terms)
        self._automaton = ahocorasick.Automaton()
        entries = [*terms, *exceptions]
        for index, (entry, normalized) in enumerate(
            zip(entries, normalize_texts(entries), strict=True)
        ):
            if normalized.strip():
                pattern = normalized.rstrip() if entry.endswith("*") else normalized
                self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> list[int]:
        """Return the term index of each match that is not contained in an exception phrase."""
        matches = []
        exception_start = len(normalized_text)
        raw_matches = (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        )
        # Sort by descending end position so each exception phrase precedes the matches it contains.
        for end, (index, length) in sorted(raw_matches, reverse=True):
            if index >= self._terms:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                matches.append(index)
        return matches
