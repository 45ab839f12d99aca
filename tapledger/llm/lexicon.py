"""Match and score text against a weighted lexicon, allowing for obfuscated spellings."""

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, product

import ahocorasick

# Maps lowercase Cyrillic, Greek and uncommon Latin letters to the ASCII letter that they or their capitals resemble.
_HOMOGLYPHS = {
    **dict(zip("авеёкмнорстухѕіјһԁԛԝӏ", "abeekmhopctyxsijhdqwl")),
    **dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw")),
    **dict(zip("ıɑɡɩ", "iagi")),
}
# Soft hyphens, uncomposed combining marks and zero-width characters, which can be hidden inside a word.
_INVISIBLE_CHARACTERS = r"\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff"

# Maps leetspeak digits and symbols to letters. "1" can mean "i" or "l", so it is left unchanged and matches both.
_LEETSPEAK_TABLE = str.maketrans("0345789@$!", "oeastbgasi")
_MAX_SPELLINGS = 256

_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_HOMOGLYPHS)}{_INVISIBLE_CHARACTERS}]")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")

# Added to every word count to limit the impact of a single match in a short text.
_PADDING_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with their ``weights``. An entry ending in ``*`` matches any word with that prefix.

    Matches inside an allowlisted phrase in ``exceptions``, such as "trash can", are ignored. A text's score is the
    logistic function of ``bias`` plus its total match weight per 100 words.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0

    def score(self, hits: Iterable[str], n_words: int) -> float:
        """Return a score from 0 to 1 for a text of ``n_words`` words containing the entries in ``hits``."""
        logit = self.bias + sum(self.weights[entry] for entry in hits) * length_factor(
            n_words
        )
        return (1 + math.tanh(logit / 2)) / 2


class LexiconMatcher:
    """Match all entries and exceptions in a single pass over normalized text, using an Aho-Corasick automaton."""

    def __init__(self, entries: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for phrase, entry in [
            *((entry, entry) for entry in entries),
            *((phrase, None) for phrase in exceptions),
        ]:
            for spelling in _generate_spelling_variants(phrase):
                self._automaton.add_word(spelling, (entry, len(spelling)))
        self._automaton.make_automaton()

    def hits(self, folded: str) -> list[tuple[str, int]]:
        """Return each entry matched outside an exception, with the offset of the space preceding it."""
        if not len(self._automaton):
            return []
        matches = [
            (entry, end + 1 - length, end)
            for end, (entry, length) in self._automaton.iter(folded)
        ]
        # Matches are ordered by end offset, so each position maps to the furthest end of any exception covering it.
        exception_ends = {
            pos: end
            for entry, start, end in matches
            if entry is None
            for pos in range(start, end)
        }
        return [
            (entry, start)
            for entry, start, end in matches
            if exception_ends.get(start, -1) < end
        ]


def normalize_text(text: str) -> str:
    """Lowercase and deobfuscate ``text``, returning its words separated and surrounded by single spaces.

    Accents are preserved because they distinguish words. Numbers not adjacent to a letter are also preserved.
    """
    text = unicodedata.normalize("NFKC", text).lower()
    if not text.isascii():
        text = _OBFUSCATION_PATTERN.sub(
            lambda match: _HOMOGLYPHS.get(match[0], ""), text
        )
    return " ".join(
        [
            "",
            *_ALPHANUMERIC_PATTERN.findall(
                _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text)
            ),
            "",
        ]
    )


def count_words(folded: str) -> int:
    """Count the words in a text returned by :func:`normalize_text`."""
    return folded.count(" ") - 1


def length_factor(n_words: int) -> float:
    """Return the factor that converts a text's total match weight to a weight per 100 words."""
    return 100 / (n_words + _PADDING_WORDS)


def _decode_leetspeak(match: re.Match) -> str:
    chars, text = match[0], match.string
    if text[match.end() : match.end() + 1].isalpha():
        leading_punctuation = (
            "" if text[match.start() - 1 : match.start()].isalpha() else "!"
        )
        return chars.lstrip(leading_punctuation).translate(_LEETSPEAK_TABLE)
    if text[match.start() - 1 : match.start()].isalpha():
        # Treat symbols at the end of a word as punctuation.
        return chars.rstrip("@$!").translate(_LEETSPEAK_TABLE)
    return chars


def _generate_spelling_variants(phrase: str) -> Iterator[str]:
    normalized = normalize_text(phrase)
    if count_words(normalized):
        char_options = [char + "1" if char in "il" else char for char in normalized]
        yield from map(
            "".join,
            islice(
                product(*char_options[: -1 if phrase.endswith("*") else None]),
                _MAX_SPELLINGS,
            ),
        )
