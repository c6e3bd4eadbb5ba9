"""A grammar for scoring abusive clauses, composed of five small weighted finite-state transducers.

The first two may mark an insult or a threat of violence as the `HEAD` of a parse. Negation and reported speech
down-weight a head within their scope. The last accepts parses with exactly one head and weights them by the clause's
target. The weight of a clause is the sum over its parses, where an unmodified insult has weight 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from martwright.llm.transducers import Arc, Transducer

SYMBOLS = range(15)
OTHER, INSULT, INTENSIFIER, VIOLENCE, INTENT, SPEAKER, ADDRESSEE, THIRD_PARTY = SYMBOLS[
    :8
]
NEGATOR, REPORT, QUOTE, PAUSE, CONTRAST, STOP, HEAD = SYMBOLS[8:]

# English seed words by grammar symbol. "ll" and "t" are the tokenised forms of 'll and n't. Additional insults, in any
# language, are learned from labels.
SEED_WORDS = {
    INSULT: "bastard cretin dimwit dumbass halfwit idiot idiots imbecile moron morons scumbag stupid",
    INTENSIFIER: "absolute bloody complete damn such total utter",
    VIOLENCE: "beat choke hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna ll shall should want will",
    SPEAKER: "i we",
    ADDRESSEE: "you your yours yourself yourselves",
    THIRD_PARTY: "he her him she them they",
    NEGATOR: "cannot hardly neither never no nobody nor not t",
    REPORT: "alleged called claimed claims quoted reported said says shouted told wrote",
    PAUSE: "because",
    CONTRAST: "although but however",
}

_INTENSIFIED = 1.5
_THREATENED = 2.0
_NEGATED = 0.05
_REPORTED = 0.1
_INTENT_REACH, _NEGATION_REACH = 3, 4
_INSULT_WEIGHT_BY_TARGET = {OTHER: 1.0, THIRD_PARTY: 1.5, ADDRESSEE: 2.0}


def abuse_transducer() -> Transducer:
    """Build the composed transducer, which runs on the symbols of a single clause."""
    transducers = [
        Transducer.explore(SYMBOLS, False, _insult_arcs),
        Transducer.explore(
            SYMBOLS, (0, False), _threat_arcs, lambda state: float(not state[1])
        ),
        Transducer.explore(SYMBOLS, (0, False), _negation_arcs),
        Transducer.explore(SYMBOLS, (False, False, False), _reported_speech_arcs),
        Transducer.explore(
            SYMBOLS,
            (False, OTHER),
            _target_arcs,
            lambda state: state[0] * _INSULT_WEIGHT_BY_TARGET[state[1]],
        ),
    ]
    return reduce(Transducer.compose, transducers)


def _insult_arcs(intensified: bool, symbol: int) -> Iterator[Arc]:
    yield Arc(symbol == INTENSIFIER, symbol)
    if symbol == INSULT:
        yield Arc(False, HEAD, _INTENSIFIED if intensified else 1.0)


def _threat_arcs(state: tuple[int, bool], symbol: int) -> Iterator[Arc]:
    """Mark violence as a threat if it follows intent and targets a person: "will kill you", not "will kill the job"."""
    intent_window, needs_victim = state
    if needs_victim and symbol not in (ADDRESSEE, THIRD_PARTY):
        return
    yield Arc(
        (_INTENT_REACH if symbol == INTENT else max(intent_window - 1, 0), False),
        symbol,
    )
    if symbol == VIOLENCE and intent_window:
        yield Arc((0, True), HEAD, _THREATENED)


def _negation_arcs(state: tuple[int, bool], symbol: int) -> Iterator[Arc]:
    """Down-weight heads shortly after a negator, until a pause, contrast or second negator. "You idiot" is exempt."""
    negation_window, is_direct_address = state
    if symbol == NEGATOR:
        yield Arc((0 if negation_window else _NEGATION_REACH, False), symbol)
        return
    weight = (
        _NEGATED
        if symbol == HEAD and negation_window and not is_direct_address
        else 1.0
    )
    negation_window = 0 if symbol in (PAUSE, CONTRAST) else max(negation_window - 1, 0)
    is_direct_address = symbol == ADDRESSEE or (
        is_direct_address and symbol in (INTENSIFIER, INSULT)
    )
    yield Arc(
        (negation_window, is_direct_address and negation_window > 0), symbol, weight
    )


def _reported_speech_arcs(state: tuple[bool, bool, bool], symbol: int) -> Iterator[Arc]:
    """Down-weight heads inside quotes, or after a reporting verb until a contrast word. "I said" does not count."""
    reported, quoted, after_speaker = state
    weight = _REPORTED if symbol == HEAD and (reported or quoted) else 1.0
    reported = (reported and symbol != CONTRAST) or (
        symbol == REPORT and not after_speaker
    )
    yield Arc(
        (reported, quoted != (symbol == QUOTE), symbol == SPEAKER), symbol, weight
    )


def _target_arcs(state: tuple[bool, int], symbol: int) -> Iterator[Arc]:
    has_head, target = state
    if not (has_head and symbol == HEAD):
        next_target = max(
            target,
            symbol,
            key=lambda candidate: _INSULT_WEIGHT_BY_TARGET.get(candidate, 0.0),
        )
        yield Arc((has_head or symbol == HEAD, next_target), symbol)
