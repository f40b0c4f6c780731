"""Term matching for a weighted lexicon, with character folding to catch obfuscated spellings."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick

STEM_WILDCARD = "*"

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits and symbols.
HOMOGLYPHS = {
    "a": "аАαΑ4@",
    "b": "ВΒ8",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һНΗ",
    "i": "іІιΙı!",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5$",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# This digit can stand for either i or l, so folding leaves it unchanged and matching accepts it for both.
I_OR_L = "1"

# Standalone numbers and symbols not followed by a letter are literal, not leetspeak.
_NON_LEET_PATTERN = re.compile(
    r"[0-9](?<![\w@$].)[0-9]*+(?![\w@$])|[@$](?<![@$].)[@$]*+(?!\w)|!(?:(?<!\w.)|(?![a-z0-9]))"
)
_LEET_CHAR_PATTERN = re.compile("[0-9@$!]")


class _CharFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if unicodedata.category(character) in ("Cf", "Mn"):
            folded = ""
        elif (lower := character.lower()) != character:
            folded = lower.translate(self)
        else:
            folded = character if character.isalnum() else " "
        self[code_point] = folded
        return folded


_CHAR_FOLDING_TABLE = _CharFoldingTable(
    {
        ord(homoglyph): letter
        for letter, variants in HOMOGLYPHS.items()
        for homoglyph in variants
    }
)


def folded_words(text: str) -> list[str]:
    """Split ``text`` into lowercase words, replacing homoglyphs and leetspeak and removing invisible characters.

    Accented letters are preserved because they distinguish words in many languages.
    """
    text = unicodedata.normalize("NFKC", text)
    if _LEET_CHAR_PATTERN.search(text):
        text = _NON_LEET_PATTERN.sub(" ", text)
    return text.translate(_CHAR_FOLDING_TABLE).split()


class Matcher:
    """An Aho-Corasick matcher that finds ``terms`` in a single pass, skipping matches contained in ``exceptions``.

    A term is a whole word or phrase. A trailing ``*`` makes it a stem that matches only as a prefix of longer words.
    If several terms start at the same word, the longest match is used.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        patterns_by_key = defaultdict(list)
        for term_index, term in [
            *((None, phrase) for phrase in exceptions),
            *enumerate(terms),
        ]:
            if words := folded_words(term):
                pattern = (
                    _join_padded(words).rstrip()
                    if term.endswith(STEM_WILDCARD)
                    else _join_padded(words)
                )
                patterns_by_key[_collapse_i_and_l(pattern)].append(
                    (pattern, term_index)
                )
        self._automaton = ahocorasick.Automaton()
        for key, patterns in patterns_by_key.items():
            self._automaton.add_word(key, patterns)
        self._automaton.make_automaton()

    def hits(self, words: Sequence[str]) -> list[int]:
        """Return the term index of each match in ``words``, which must already be folded."""
        term_indices, max_end = [], 0
        for _, end, term_index in sorted(
            self._matches(_join_padded(words)), key=lambda match: (match[0], -match[1])
        ):
            if end > max_end:
                max_end = end
                if term_index is not None:
                    term_indices.append(term_index)
        return term_indices

    def _matches(self, text: str) -> Iterator[tuple[int, int, int | None]]:
        for last_index, patterns in (
            self._automaton.iter(_collapse_i_and_l(text))
            if len(self._automaton)
            else ()
        ):
            is_bare_stem = text[last_index] != " " and text[last_index + 1] == " "
            for pattern, term_index in () if is_bare_stem else patterns:
                start = last_index + 1 - len(pattern)
                if all(
                    actual in (expected, I_OR_L)
                    for actual, expected in zip(text[start : last_index + 1], pattern)
                ):
                    yield start, last_index + 1, term_index


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _collapse_i_and_l(text: str) -> str:
    return text.replace("i", I_OR_L).replace("l", I_OR_L)
