"""Weighted lexicon matching that handles obfuscated spelling."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick

STEM_WILDCARD = "*"

# Cyrillic, Greek and extended Latin letters that resemble each ASCII letter.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьЬβΒ",
    "c": "сСς",
    "d": "ԁđĐ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏłŁ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols used in place of letters. A 1 can also mean l, which the matcher handles.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}

# Added to the word count to limit the effect of a single match in a very short text.
LENGTH_PADDING = 100

_PLAIN_LETTERS, _SPELLED_OUT = (
    {variant: letter for letter, variants in table.items() for variant in variants}
    for table in (HOMOGLYPHS, LEET_SUBSTITUTIONS)
)
_ACCENTS_AND_INVISIBLES = re.compile(r"[\u0300-\u036f\u00ad\u200b-\u200f\u2060\ufeff]")
_HOMOGLYPH = re.compile(f"[{''.join(_PLAIN_LETTERS)}]")
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
# A leading character class lets the regex engine skip ahead quickly, so each branch uses a lookbehind on that character.
_LITERAL_SYMBOLS_AND_NUMBERS = re.compile(
    r"""[0-9@!$](?:
        (?<=[!@])(?:[!@]+|(?!\w))                # signs in a row, or one after a word
      | (?<=\$)\${2,}                            # three dollars or more
      | (?<![\w@!$].)(?:
            (?<=[!@])                            # a sign before a word
          | [0-9]*+(?<=[0-9])(?![\w@$]|!\w)      # a number or price on its own
        )
    )""",
    re.VERBOSE,
)
# Applied to UTF-8 bytes: lowercases ASCII letters, decodes leetspeak and replaces ASCII punctuation with spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    ord(_SPELLED_OUT.get(char, char.lower() if char.isalnum() else " "))
    for char in map(chr, range(128))
) + bytes(range(128, 256))


def normalize_words(text: str) -> list[str]:
    """Return lowercase words with accents and invisible characters removed, and homoglyphs and leetspeak replaced."""
    if not text.isascii():
        text = _ACCENTS_AND_INVISIBLES.sub("", unicodedata.normalize("NFKD", text))
    text = _LITERAL_SYMBOLS_AND_NUMBERS.sub(" ", text)
    if not text.isascii():
        text = _HOMOGLYPH.sub(lambda match: _PLAIN_LETTERS[match[0]], text)
        text = _NON_ASCII_PUNCTUATION.sub(" ", text.casefold())
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE).decode().split()


@dataclass(frozen=True)
class Lexicon:
    """Linear model where a text's log-odds are ``bias`` plus each entry's weight times its matches per 100 words.

    An entry is a whole word or phrase, or a word prefix if it ends in ``*``. Matches contained in one of the
    ``exceptions``, which use the same syntax, are ignored.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


class Matcher:
    """Aho-Corasick matcher that finds all entries and exceptions in a single pass over the text."""

    def __init__(self, entries: Iterable[str], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        entry_ids = {
            _entry_pattern(entry): entry_id for entry_id, entry in enumerate(entries)
        }
        entry_ids |= dict.fromkeys(map(_entry_pattern, exceptions))
        for pattern, entry_id in [
            *((key.replace("l", "i"), i) for key, i in entry_ids.items()),
            *entry_ids.items(),
        ]:
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), entry_id))
        self._automaton.make_automaton()

    def densities(self, words: list[str]) -> dict[int, float]:
        """Return matches per 100 normalized words, keyed by entry index."""
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        hits = [(end - length, end, entry_id) for end, (length, entry_id) in matches]
        excluded = sorted(
            (start, end) for start, end, entry_id in hits if entry_id is None
        )
        max_ends = [-1, *accumulate((end for _, end in excluded), max)]
        counts = Counter(
            entry_id
            for start, end, entry_id in hits
            if end > max_ends[bisect_right(excluded, start, key=lambda span: span[0])]
        )
        return {
            entry_id: 100 * count / (len(words) + LENGTH_PADDING)
            for entry_id, count in counts.items()
        }


def _entry_pattern(entry: str) -> str:
    return f" {' '.join(normalize_words(entry))}{'' if entry.endswith(STEM_WILDCARD) else ' '}"
