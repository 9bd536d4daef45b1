"""A weighted finite-state grammar of abusive clauses.

Each transducer reads one symbol per token and emits an output symbol with a weight factor. Two of
them detect abuse, and three adjust its weight based on context. Their composition is compiled into
a single transition table, so scoring a line costs one lookup per token.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Token classes for words and punctuation. ``ABUSE`` and ``THREAT`` are output-only symbols."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    HARM = 4
    TARGET = 5
    NEGATOR = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    STOP = 10
    ABUSE = 11
    THREAT = 12


CLAUSE_END_SYMBOLS = (Symbol.QUOTE, Symbol.PAUSE, Symbol.STOP)
MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)

# English words and punctuation by token class. Insults are omitted: they are weighted and learned.
FUNCTION_WORDS = {
    Symbol.INTENSIFIER: "absolute complete completely damn really such total totally utter utterly",
    Symbol.INTENT: "deserve deserves going gonna i'll shall should wanna want we'll will",
    Symbol.HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.TARGET: "he's her him she's them they're u you you're your yourself yourselves",
    Symbol.NEGATOR: "ain't aren't don't isn't never no nobody not wasn't won't wouldn't",
    Symbol.REPORT: "alleged called claimed quoted reported said says shouted told wrote",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", ; : but",
    Symbol.STOP: ". ! ? \n",
}
SYMBOL_BY_WORD = {
    word: symbol
    for symbol, words in FUNCTION_WORDS.items()
    for word in words.split(" ")
}

# Multipliers applied to a match's weight in each context.
INTENSIFIED = 1.5
WITHOUT_INTENT = 0.3
AIMED = 3.0
NEGATED = 0.1
REPORTED = 0.2
# Window sizes in tokens: the maximum distance from a harm verb to its target, and the negation scope.
VICTIM_REACH, NEGATION_REACH = 3, 4


class Transducer(NamedTuple):
    """A deterministic transducer: ``step(state, symbol)`` returns ``(next_state, output, factor)``."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]


class Match(NamedTuple):
    """An abuse or threat match at ``position`` in the clause ``start:end``, with its context factor."""

    symbol: int
    position: int
    start: int
    end: int
    factor: float


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second`` and multiplies their factors."""

    def step(states, symbol):
        first_state, intermediate, first_factor = first.step(states[0], symbol)
        second_state, output, second_factor = second.step(states[1], intermediate)
        return (first_state, second_state), output, first_factor * second_factor

    return Transducer((first.start, second.start), step)


def build_transition_table(
    transducer: Transducer,
) -> list[list[tuple[int, int, float]]]:
    """Return all reachable transitions, indexed by state ID and input symbol. The start state is 0."""
    state_ids = {transducer.start: 0}
    states = [transducer.start]
    table = []
    for state in states:
        arcs = [
            transducer.step(state, symbol)
            for symbol in Symbol
            if symbol not in MATCH_SYMBOLS
        ]
        for next_state, _, _ in arcs:
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
        table.append(
            [
                (state_ids[next_state], int(output), factor)
                for next_state, output, factor in arcs
            ]
        )
    return table


def _insult_transition(intensified: bool, symbol: Symbol):
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, INTENSIFIED if intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[bool, int], symbol: Symbol):
    has_intent, reach = state
    if symbol in CLAUSE_END_SYMBOLS:
        return (False, 0), symbol, 1.0
    if symbol == Symbol.TARGET and reach:
        return (has_intent, 0), Symbol.THREAT, 1.0 if has_intent else WITHOUT_INTENT
    reach = VICTIM_REACH if symbol == Symbol.HARM else max(reach - 1, 0)
    return (has_intent or symbol == Symbol.INTENT, reach), symbol, 1.0


def _target_transition(has_target: bool, symbol: Symbol):
    if symbol in CLAUSE_END_SYMBOLS:
        return False, symbol, AIMED if has_target else 1.0
    return has_target or symbol in (Symbol.TARGET, Symbol.THREAT), symbol, 1.0


def _negation_transition(reach: int, symbol: Symbol):
    if symbol in CLAUSE_END_SYMBOLS:
        return 0, symbol, 1.0
    factor = NEGATED if reach and symbol in MATCH_SYMBOLS else 1.0
    return (
        NEGATION_REACH if symbol == Symbol.NEGATOR else max(reach - 1, 0),
        symbol,
        factor,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol):
    quoted, reported = state
    factor = REPORTED if (quoted or reported) and symbol in MATCH_SYMBOLS else 1.0
    reported = symbol == Symbol.REPORT or (reported and symbol != Symbol.STOP)
    return (quoted != (symbol == Symbol.QUOTE), reported), symbol, factor


class ClauseGrammar:
    """The insult, threat, target, negation and reported-speech transducers, composed in that order."""

    def __init__(self):
        cascade = [
            Transducer(False, _insult_transition),
            Transducer((False, 0), _threat_transition),
            Transducer(False, _target_transition),
            Transducer(0, _negation_transition),
            Transducer((False, False), _reported_speech_transition),
        ]
        self._arcs = build_transition_table(reduce(compose, cascade))

    def matches(self, symbols: Iterable[int]) -> Iterator[Match]:
        """Yield the matches in one line. A clause-ending arc's factor applies to all matches in the clause."""
        state, start, pending = 0, 0, []
        for position, symbol in enumerate([*symbols, Symbol.STOP]):
            state, output, factor = self._arcs[state][symbol]
            if output in MATCH_SYMBOLS:
                pending.append((output, position, factor))
            elif output in CLAUSE_END_SYMBOLS:
                yield from (
                    Match(kind, index, start, position, weight * factor)
                    for kind, index, weight in pending
                )
                start, pending = position + 1, []
