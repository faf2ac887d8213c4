"""A weighted finite-state grammar for detecting insults and threats.

A lexicon tags the words of a clause. Five transducers, composed into one, then rewrite the tags:
the first two match insults and threats, the third detects their target, and the last two
down-weight negation and reported speech. A clause's weight is the sum of its match weights.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from enum import IntEnum
from functools import reduce

import ahocorasick

from tablewright.llm.filters.transducers import Transducer

Tag = IntEnum(
    "Tag",
    "WORD PAUSE QUOTE INSULT INTENSIFIER VIOLENCE INTENT TARGET NEGATOR WRITER REPORT "
    "ABUSE VOW URGING MATCH",
    start=0,
)

# Seed lexicon of English insults. Training adds terms in any language and can down-weight these.
SEED_INSULTS = """
    asshole assholes bastard bastards bitch bitches clown clowns cretin cretins dimwit disgusting
    dumb dumbass fool fools idiot idiotic idiots imbecile imbeciles jerk jerks loser losers moron
    moronic morons pathetic scum scumbag scumbags stupid trash vermin worthless
""".split()

# The grammar's closed word classes: English, then German, French and Spanish.
_CUE_WORDS = {
    Tag.PAUSE: ", ( ) — but however aber sondern mais pero sino",
    Tag.QUOTE: '" “ ” „ « »',
    Tag.INTENSIFIER: "absolute bloody complete damn filthy fucking such total utter sale maldito",
    Tag.VIOLENCE: """
        behead choke hurt kill lynch murder punch rape shoot slaughter stab strangle torture
        erschießen töte töten umbringen tuer tuerai égorger matar mataré apuñalar
    """,
    Tag.INTENT: """
        going gonna i'll let's must shall should wanna want we'll will
        werde werden allons vais vamos voy
    """,
    Tag.TARGET: """
        he he's her him she she's them they they're u ur ya you you'll you're your yourself
        yourselves dich dir du euch te toi tu vous eres sois tú usted
    """,
    Tag.NEGATOR: """
        ain't aren't can't didn't doesn't don't isn't never no nobody not shouldn't wasn't weren't
        won't wouldn't kein keine nicht nie niemals jamais pas jamás nunca
    """,
    Tag.WRITER: "i we ich wir je nous yo",
    Tag.REPORT: """
        according alleged called calls claimed claims posted quoted reported said says shouted told
        tweeted wrote yelled nannte sagte schrieb disait déclaré traité dijo escribió llamó
    """,
}
CUE_TAGS = {word: tag for tag, words in _CUE_WORDS.items() for word in words.split()}

# Context multipliers applied to the weight of a match.
_INTENSIFIED = 1.5
_MERE_URGING = 0.4
_AIMED_INSULT = 4.0
_AIMED_THREAT = 8.0
_NEGATED, _REPORTED = 0.02, 0.05
# Cue scopes: the number of following tokens that each cue applies to.
_INTENT_REACH = 4
_TARGET_REACH = 5
_VICTIM_REACH = 3
_NEGATION_REACH = 4

STEM_LENGTHS = range(4, 9)
_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[,()—"“”„«»]""")
_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]")
# A quotation may span clauses, but must be closed on the same line.
_QUOTATION_PATTERN = re.compile(r'["“”„«»][^"“”„«»\n]*+["“”„«»]')


def _insult_rule(primed: bool, tag: int) -> tuple[bool, int, float]:
    """Tag an insult as ``ABUSE``, up-weighted directly after an intensifier or another insult."""
    if tag == Tag.INSULT:
        return True, Tag.ABUSE, _INTENSIFIED if primed else 1.0
    return tag == Tag.INTENSIFIER, tag, 1.0


def _threat_rule(reach: int, tag: int) -> tuple[int, int, float]:
    """Tag a violent verb as ``VOW`` in the scope of an intent cue, and as ``URGING`` otherwise."""
    if tag == Tag.VIOLENCE:
        return (0, Tag.VOW, 1.0) if reach else (0, Tag.URGING, 1.0)
    return _update_cue_scope(reach, tag, Tag.INTENT, _INTENT_REACH), tag, 1.0


def _target_rule(
    state: tuple[int, int, float], tag: int
) -> tuple[tuple[int, int, float], int, float]:
    """Emit ``MATCH`` for all abuse, up-weighted after a target, and for threats with a target.

    A threat's target must directly precede a ``VOW`` or closely follow any violent verb. In the
    latter case, the weight is carried in the state until the target is read.
    """
    reach, victim_reach, weight = state
    next_reach = _update_cue_scope(reach, tag, Tag.TARGET, _TARGET_REACH)
    if tag == Tag.ABUSE:
        return (next_reach, 0, 0.0), Tag.MATCH, _AIMED_INSULT if reach else 1.0
    if tag == Tag.VOW and reach == _TARGET_REACH:
        return (next_reach, 0, 0.0), Tag.MATCH, _AIMED_THREAT
    if tag in (Tag.VOW, Tag.URGING):
        weight = _AIMED_THREAT * (1.0 if tag == Tag.VOW else _MERE_URGING)
        return (next_reach, _VICTIM_REACH, weight), tag, 1.0
    if tag == Tag.TARGET and victim_reach:
        return (next_reach, 0, 0.0), Tag.MATCH, weight
    is_pending = victim_reach > 1 and tag != Tag.PAUSE
    return (
        (next_reach, victim_reach - 1, weight) if is_pending else (next_reach, 0, 0.0),
        tag,
        1.0,
    )


def _negation_rule(reach: int, tag: int) -> tuple[int, int, float]:
    """Down-weight matches in the scope of a negator."""
    weight = _NEGATED if tag == Tag.MATCH and reach else 1.0
    return _update_cue_scope(reach, tag, Tag.NEGATOR, _NEGATION_REACH), tag, weight


def _reported_speech_rule(
    state: tuple[bool, ...], tag: int
) -> tuple[tuple[bool, ...], int, float]:
    """Down-weight matches inside quotes, or after a reporting verb and before any quote mark.

    A reporting verb directly after "I" or "we" does not count as reported speech.
    """
    quoted, attributed, after_first_person = state
    if tag == Tag.QUOTE:
        return (not quoted, False, False), tag, 1.0
    weight = _REPORTED if tag == Tag.MATCH and (quoted or attributed) else 1.0
    attributed |= tag == Tag.REPORT and not after_first_person
    return (quoted, attributed, tag == Tag.WRITER), tag, weight


def _update_cue_scope(reach: int, tag: int, cue: Tag, max_reach: int) -> int:
    """Return the number of tokens left in a cue's scope after this tag. A pause ends the scope."""
    if tag == cue:
        return max_reach
    return 0 if tag == Tag.PAUSE else max(reach - 1, 0)


def normalize(text: str) -> str:
    """Normalize text for matching: lowercase it and replace curly apostrophes with ASCII ones."""
    return text.lower().replace("’", "'")


def tokenize(normalized_text: str) -> list[str]:
    """Split normalized text into words, pause punctuation and quote marks."""
    return _TOKEN_PATTERN.findall(normalized_text)


def get_lexicon_terms(word: str) -> list[str]:
    """Return the lexicon terms that would match a word: itself and its stems, ending in ``*``."""
    return [
        word,
        *[word[:length] + "*" for length in STEM_LENGTHS if length < len(word)],
    ]


def _iter_clause_tokens(
    text: str, start: int, end: int, quote_offsets: list[int]
) -> Iterator[tuple[str, int]]:
    """Yield a clause's tokens and offsets, preceded by any quote still open at its start.

    ``quote_offsets`` locates the opening and closing quote marks. Unpaired marks are skipped.
    """
    lo = bisect_left(quote_offsets, start)
    hi = bisect_left(quote_offsets, end)
    if lo % 2:
        yield '"', quote_offsets[lo - 1]
    paired_offsets = set(quote_offsets[lo:hi])
    for token in _TOKEN_PATTERN.finditer(text, start, end):
        if CUE_TAGS.get(token[0]) != Tag.QUOTE or token.start() in paired_offsets:
            yield token[0], token.start()


class ClauseGrammar:
    """Match clauses using the composed transducer and an insult lexicon with strengths in [0, 1]."""

    def __init__(self, insults: Mapping[str, float]):
        rules = [
            (_insult_rule, False),
            (_threat_rule, 0),
            (_target_rule, (0, 0, 0.0)),
            (_negation_rule, 0),
            (_reported_speech_rule, (False, False, False)),
        ]
        transducers = [
            Transducer.from_rule(rule, initial_state, len(Tag))
            for rule, initial_state in rules
        ]
        self._machine = reduce(Transducer.compose, transducers)
        # Prefilter with Aho-Corasick, since only clauses with an insult or violent verb can match.
        self._finder = ahocorasick.Automaton()
        for term in [*insults, *_CUE_WORDS[Tag.VIOLENCE].split()]:
            word = term.removesuffix("*")
            is_violence = CUE_TAGS.get(word) == Tag.VIOLENCE
            word_strength = insults.get(word, 0.0 if is_violence else None)
            self._finder.add_word(
                word, (len(word), word_strength, insults.get(word + "*"))
            )
        self._finder.make_automaton()

    def matched_clauses(self, text: str) -> list[tuple[float, str]]:
        """Return the weight and normalized text of each matched clause, in document order."""
        text = normalize(text)
        strengths = self._find_terms(text)
        if not strengths:
            return []
        boundaries = [
            -1,
            *[match.start() for match in _CLAUSE_END_PATTERN.finditer(text)],
            len(text),
        ]
        quote_offsets = [
            pos
            for match in _QUOTATION_PATTERN.finditer(text)
            for pos in (match.start(), match.end() - 1)
        ]
        clauses = []
        for clause_idx in sorted({bisect_left(boundaries, pos) for pos in strengths}):
            start, end = boundaries[clause_idx - 1] + 1, boundaries[clause_idx]
            tokens = [
                (word, strengths.get(pos))
                for word, pos in _iter_clause_tokens(text, start, end, quote_offsets)
            ]
            tags = [
                Tag.INSULT if strength else CUE_TAGS.get(word, 0)
                for word, strength in tokens
            ]
            weight = sum(
                arc_weight * (strength or 1.0)
                for (output_tag, arc_weight), (_, strength) in zip(
                    self._machine.run(tags), tokens
                )
                if output_tag == Tag.MATCH
            )
            if weight:
                clauses.append((weight, text[start:end].strip()))
        return clauses

    def _find_terms(self, text: str) -> dict[int, float]:
        """Map the start offset of each insult or violent verb to its insult strength."""
        strengths: dict[int, float] = {}
        for last_idx, (length, word_strength, stem_strength) in self._finder.iter(text):
            start = last_idx + 1 - length
            strength = (
                stem_strength
                if text[last_idx + 1 : last_idx + 2].isalnum()
                else word_strength
            )
            if strength is not None and not text[start - 1 : start].isalnum():
                strengths[start] = max(strength, strengths.get(start, 0.0))
        return strengths
