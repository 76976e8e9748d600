"""Match a list of terms in texts that may be obfuscated with homoglyphs or leetspeak."""

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import ahocorasick

# Maps lower-case Cyrillic and Greek letters to the Latin letters that they or their capitals resemble.
HOMOGLYPHS = dict(zip("авекмнорстухѕіјԁαβεικνορτυχ", "abekmhopctyxsijdabeikvoptux"))
# Maps leetspeak digits and symbols to the letters they represent inside a word.
SUBSTITUTIONS = dict(zip("0134578@$!", "oieastbasi"))

_LEETSPEAK_PATTERN = re.compile(r"[\d@$!]+")


class TextNormaliser(dict):
    """Normalises a text to lower-case words, with look-alike characters replaced and a space around each word.

    ``1`` can represent ``i`` or ``l``, so all three map to ``i``. Accents are preserved because they distinguish
    words. The instance also serves as a lazily populated translation table for ``str.translate``.
    """

    def __missing__(self, point: int) -> str | None:
        char = chr(point)
        if char.isalnum() or char in SUBSTITUTIONS:
            replacement = "i" if char == "l" else HOMOGLYPHS.get(char, char)
        else:
            replacement = (
                None if unicodedata.category(char) in ("Cf", "Mn", "Mc") else " "
            )
        self[point] = replacement
        return replacement

    def __call__(self, text: str) -> str:
        normalised = unicodedata.normalize("NFKC", text).lower().translate(self)
        return f" {' '.join(_LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalised).split())} "


def _decode_leetspeak(match: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter. Symbols at the end of a word are treated as punctuation."""
    text, (start, end), token = match.string, match.span(), match[0]
    if text[end : end + 1].isalpha():
        return "".join(SUBSTITUTIONS.get(char, char) for char in token)
    if text[start - 1 : start].isalpha():
        return (
            "".join(SUBSTITUTIONS.get(char, char) for char in token.rstrip("@$!")) + " "
        )
    return re.sub(r"\D", " ", token)


class TermMatcher:
    """An Aho-Corasick automaton over terms and exception phrases, both normalised in the same way as the texts.

    Terms match whole words; a trailing ``*`` makes a term a prefix match. Matches contained in an exception phrase
    are ignored.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()) -> None:
        self.fold = TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        for index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = (
                self.fold(term).rstrip() if term.endswith("*") else self.fold(term)
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def count(self, normalised_text: str) -> Counter:
        """Count the occurrences of each term in a normalised text, keyed by the term's index in the list."""
        raw_matches = (
            self._automaton.iter(normalised_text) if len(self._automaton) else ()
        )
        matches = [(end - length, end, index) for end, (index, length) in raw_matches]
        exception_spans = sorted(
            (start, end) for start, end, index in matches if index is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return Counter(
            index
            for start, end, index in matches
            if end > max_ends[bisect_right(starts, start)]
        )
