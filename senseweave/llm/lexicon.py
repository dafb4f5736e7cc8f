"""Weighted lexicon matching with homoglyph and leetspeak normalization."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field

import ahocorasick

# Common English abusive terms, grouped by weight. A trailing * matches any suffix.
COMMON_ABUSIVE_TERMS = {
    1.0: """asshole* bastard* bitch* cretin* dickhead* dimwit* douchebag* dumbass* fuck* halfwit*
        idiot* imbecile* jackass* moron* motherfuck* scum scumbag* shithead* slut* twat* wanker*
        whore*""",
    0.6: """brainless bullshit disgusting dumb loser losers lowlife pathetic shit shitty stupid
        vermin worthless""",
    0.4: "clown clowns creep filth fool freak garbage jerk trash ugly",
}
ABUSIVE_PHRASES = ("drop dead", "go to hell", "i hate you", "kill yourself", "shut up")
# Allowlist of harmless phrases that contain one of the terms above.
HARMLESS_PHRASES = (
    "april fool",
    "circus clown",
    "clown fish",
    "garbage collection",
    "garbage collector",
    "jerk chicken",
    "knee jerk",
    "scope creep",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)
# Maps each Latin letter to the Cyrillic letters, Greek letters and digits that resemble it.
# Since 1 resembles both i and l, all three normalize to i.
HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "нһ",
    "i": "lıіι1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
}
# Symbols are treated as letters only when the word continues after them.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}
_SYMBOL_IN_WORD = re.compile(r"[@$!](?=[$]?[a-z0-9])(?<![^a-z]!)(?<!^!)")


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights``, allowlisted ``exceptions`` and the density ``threshold`` that scores 0.5.

    A term is a word or phrase, matched on word boundaries. A trailing ``*`` makes it a prefix match.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: (
            {
                term: weight
                for weight, terms in COMMON_ABUSIVE_TERMS.items()
                for term in terms.split()
            }
            | dict.fromkeys(ABUSIVE_PHRASES, 1.0)
        )
    )
    exceptions: tuple[str, ...] = HARMLESS_PHRASES
    threshold: float = 0.06


class TextNormalizer(dict):
    """Translation table that normalizes case, character width, font variants and homoglyphs.

    Removes invisible marks and replaces punctuation with spaces. Accented letters are preserved
    because they distinguish words in many languages.
    """

    _letters = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        return (
            _SYMBOL_IN_WORD.sub(lambda match: _SYMBOL_TO_LETTER[match[0]], text)
            .translate(self)
            .split()
        )

    def __missing__(self, codepoint: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(codepoint)).lower()
        visible = (
            c for c in normalized if unicodedata.category(c) not in ("Mn", "Me", "Cf")
        )
        self[codepoint] = "".join(
            self._letters.get(c, c) if c.isalnum() else " " for c in visible
        )
        return self[codepoint]


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass of an Aho-Corasick automaton."""

    # Smoothing added to the word count so that one mild term doesn't flag a short text as toxic.
    PRIOR_WORDS = 50

    def __init__(self, lexicon: Lexicon) -> None:
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := self._folding.words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> tuple[float, int]:
        """Return the hit density and hit count of a text.

        Density is the total hit weight divided by the square root of the smoothed word count.
        When several terms start at the same word, only the highest weight counts. Hits that start
        inside an exception phrase are ignored.
        """
        words = self._folding.words(text)
        hits, excluded_offsets = {}, set()
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        for end, (length, weight) in matches:
            start = end - length + 1
            if weight is None:
                excluded_offsets.update(range(start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        weights = [
            weight for start, weight in hits.items() if start not in excluded_offsets
        ]
        return sum(weights) / math.sqrt(len(words) + self.PRIOR_WORDS), len(weights)
