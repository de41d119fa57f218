"""Weighted lexicon matching on deobfuscated text, using Aho-Corasick."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick

from stockloom.llm.words import CharNormalizer

# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak substitutions for digits inside a word. 1 is left as is because it can be "i" or "l".
_DIGITS_AS_LETTERS = str.maketrans("023456789", "ozeasgtbg")
_DIGITS = re.compile("[0-9][0-9]*")

# Leetspeak symbols, matched only at the positions in a word where they represent a letter.
_SYMBOLS_AS_LETTERS = {
    "s": re.compile(r"\$(?=\$?[^\W\d])"),
    "a": re.compile(r"@(?<=\w@)(?=\w)"),
    "i": re.compile(r"!(?<=\w!)(?=[a-z0-9])"),
}
_ACCENTS = re.compile("[\u0300-\u036f]")


def _build_skeleton_normalizer() -> CharNormalizer:
    to_latin = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def normalize_character(character: str) -> str:
        if _ACCENTS.match(character) or unicodedata.category(character) == "Cf":
            return ""
        normalized = unicodedata.normalize("NFKC", character)[0]
        if unicodedata.category(normalized)[0] not in "LMN":
            return " "
        return (
            to_latin.get(normalized)
            or to_latin.get(normalized.swapcase())
            or normalized.lower()
        )

    return CharNormalizer(normalize_character)


def _decode_leet_digits(digits: re.Match) -> str:
    """Convert leetspeak digits to letters, leaving standalone numbers unchanged."""
    is_number = digits.string[digits.start() - 1] == digits.string[digits.end()] == " "
    return digits[0] if is_number else digits[0].translate(_DIGITS_AS_LETTERS)


class Deobfuscator:
    """Normalizes case, styled letters, homoglyphs and leetspeak.

    Also removes format characters and any combining accents left after NFC normalization.
    """

    def __init__(self) -> None:
        self._fold = _build_skeleton_normalizer()

    def __call__(self, texts: Iterable[str]) -> list[str]:
        texts = [unicodedata.normalize("NFC", text) for text in texts]
        for letter, pattern in _SYMBOLS_AS_LETTERS.items():
            texts = [pattern.sub(letter, text) for text in texts]
        return [_DIGITS.sub(_decode_leet_digits, text) for text in self._fold(texts)]


class Lexicon:
    """Weighted words and phrases, with an allowlist of phrases that suppress matches inside them.

    Entries match whole words; a trailing ``*`` makes an entry a prefix match. When matches are
    nested, only the outermost counts. Unaccented letters in an entry also match their accented
    forms, but accented letters require the accent.
    """

    def __init__(
        self, weights: Mapping[str, float], exceptions: Sequence[str] = ()
    ) -> None:
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self._unmask = Deobfuscator()
        self._blur = CharNormalizer(_normalize_for_search)
        entries = [
            *self.weights.items(),
            *((phrase, 0.0) for phrase in self.exceptions),
        ]
        normalized = self._unmask(entry for entry, _ in entries)
        patterns_by_key = defaultdict(dict)
        for (entry, weight), term, search_key in zip(
            entries, normalized, self._blur(normalized)
        ):
            if term.strip():
                pattern = term.rstrip() if entry.endswith("*") else term
                patterns_by_key[search_key[: len(pattern)]][pattern] = weight
        self._automaton = ahocorasick.Automaton()
        for key, patterns in patterns_by_key.items():
            self._automaton.add_word(key, (len(key), patterns))
        self._automaton.make_automaton()

    def weigh(self, texts: Sequence[str]) -> list[tuple[float, int]]:
        """Return the total match weight and word count for each text."""
        normalized = self._unmask(texts)
        weights = map(
            _sum_outermost_weights,
            map(self._matches, normalized, self._blur(normalized)),
        )
        return [
            (weight, text.count(" ") - 1) for weight, text in zip(weights, normalized)
        ]

    def _matches(self, text: str, search_text: str) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, weight) for each match. Ambiguous matches use the lowest weight."""
        candidates = self._automaton.iter(search_text) if len(self._automaton) else ()
        for end, (length, patterns) in candidates:
            substring = text[end + 1 - length : end + 1]
            if weights := [
                w
                for pattern, w in patterns.items()
                if _matches_pattern(substring, pattern)
            ]:
                yield end - length, end, min(weights)


def _strip_accents(character: str) -> str:
    letter, *marks = unicodedata.normalize("NFD", character)
    return letter if marks and all(map(_ACCENTS.match, marks)) else character


def _normalize_for_search(character: str) -> str:
    """Strip accents and map "l" and "1" to "i". ``_matches_pattern`` verifies the candidates."""
    return "i" if _strip_accents(character) in "l1" else _strip_accents(character)


def _matches_pattern(text: str, pattern: str) -> bool:
    char_matches = (
        char in (expected, "1") or _strip_accents(char) == expected
        for char, expected in zip(text, pattern)
    )
    return text == pattern or (any(map(str.isalpha, text)) and all(char_matches))


def _sum_outermost_weights(spans: Iterable[tuple[int, int, float]]) -> float:
    total, max_end = 0.0, -1
    for _, end, weight in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > max_end:
            total, max_end = total + weight, end
    return total
