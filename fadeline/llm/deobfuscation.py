"""Normalise obfuscated addresses and numbers while tracking offsets into the source text."""

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

# Cyrillic and Greek homoglyphs, aligned by position with their Latin equivalents below.
_HOMOGLYPHS = "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ"
_LATIN_LETTERS = "ABEKMHOPCTYXSIJabekmhopctyxsijdABEZHIKMNOPTYXaikvopu"
# The minus sign, and the full-width and half-width ideographic full stops.
_PUNCTUATION_TO_ASCII = {"−": "-", "。": ".", "｡": "."}

_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT = "|".join(_DIGIT_NAMES)
_WORD_TO_SYMBOL = {name: str(digit) for digit, name in enumerate(_DIGIT_NAMES)} | {
    "plus ": "+"
}

_BRACKETED_DOT = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?"
_BRACKETED_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?"
# Common top-level domains that are not also everyday words.
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|mil|int|info|biz|io|co|uk|de|fr|es|nl|ru|cn|jp|br|ca|au|ch|eu|pl|se"
_ANY_DOT = rf"(?:\.| dot |{_BRACKETED_DOT})"
# A bare "at" is ordinary prose unless followed by a hostname ending in an obfuscated dot and domain.
_HOST = rf"[a-z0-9-]{{1,63}}(?:{_ANY_DOT}[a-z0-9-]{{1,63}}){{0,4}}"
_BARE_AT = rf" at (?={_HOST}(?: dot (?:{_TOP_LEVEL_DOMAINS})\b|{_BRACKETED_DOT}))"


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass
class RewrittenText:
    """The output of one transducer, with the edits that map its offsets back to the input."""

    text: str
    edits: list[_Edit] = field(default_factory=list)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span of ``text[start:end]``, including characters deleted within it."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        if num_preceding := bisect_right(
            self.edits, position, key=lambda edit: edit.start
        ):
            edit = self.edits[num_preceding - 1]
            if position < edit.end:
                return edit.source_start, edit.source_end
            position += edit.source_end - edit.end
        return position, position + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern``. ``hint`` is a prefilter regex that any matching text contains."""

    hint: str
    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def apply(self, text: str) -> RewrittenText:
        edits = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.replace(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return RewrittenText(self.pattern.sub(replace_and_record, text), edits)


def build_transducers() -> list[Transducer]:
    """Return the transducers in application order, which allows for nested obfuscation."""
    return [
        _homoglyph_transducer(),
        _spelled_digit_transducer(),
        _at_and_dot_transducer(),
        _digit_gap_transducer(),
    ]


def _homoglyph_transducer() -> Transducer:
    replacements = {
        character: ascii_form
        for character in map(chr, range(128, sys.maxunicode + 1))
        if (ascii_form := _to_ascii(character)) is not None
    }
    replacements |= (
        dict(zip(_HOMOGLYPHS, _LATIN_LETTERS, strict=True)) | _PUNCTUATION_TO_ASCII
    )
    code_points = set(map(ord, replacements))
    range_starts = sorted(code for code in code_points if code - 1 not in code_points)
    range_ends = sorted(code for code in code_points if code + 1 not in code_points)
    char_class = (
        "["
        + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(range_starts, range_ends))
        + "]"
    )
    return Transducer(
        char_class, re.compile(char_class), lambda match: replacements[match[0]]
    )


def _to_ascii(character: str) -> str | None:
    """Map a Unicode digit, dash or styled letter to ASCII, or return None if there is no mapping.

    Invisible format characters map to the empty string.
    """
    match unicodedata.category(character):
        case "Cn" | "Co" | "Cs":
            return None
        case "Cf":
            return ""
        case "Nd":
            return str(unicodedata.digit(character))
        case "Pd":
            return "-"
    normalised = unicodedata.normalize("NFKC", character)
    return normalised if len(normalised) == 1 and normalised.isascii() else None


def _spelled_digit_transducer() -> Transducer:
    pattern = re.compile(
        rf"\b(?:(?:{_DIGIT})\b|plus (?=[0-9]|(?:{_DIGIT})\b))", re.I | re.A
    )
    return Transducer(
        rf"(?i)\b(?:{_DIGIT}|plus)\b", pattern, lambda m: _WORD_TO_SYMBOL[m[0].lower()]
    )


def _at_and_dot_transducer() -> Transducer:
    at_pattern = rf"{_BRACKETED_AT}|{_BARE_AT}| @ |_at_"
    pattern = re.compile(
        rf"(?P<at>{at_pattern})|{_BRACKETED_DOT}| dot |_dot_", re.I | re.A
    )
    hint = rf"(?i){_BRACKETED_AT}|{_BRACKETED_DOT}| dot | @ |_at_|_dot_"
    return Transducer(hint, pattern, lambda match: "@" if match["at"] else ".")


def _digit_gap_transducer() -> Transducer:
    """Build a transducer that removes spaces between single digits, as left by spelled-out numbers."""
    pattern = re.compile(r" (?<=[0-9] )(?<![0-9]{2} )(?=[0-9](?![0-9]))")
    return Transducer("[0-9] [0-9]", pattern, lambda match: "")
