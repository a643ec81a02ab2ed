"""A pattern grammar for abusive clauses, composed of five weighted finite-state transducers.

Each transducer maps a token class to an output class and a weight; weights multiply along the cascade. The weight on a
token matched as abuse scales that token's score, and the weight on a clause boundary scales the whole clause's score.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import accumulate

import numpy as np

from quayside.llm.arrays import segment_sums


class Symbol(IntEnum):
    """Token classes for words and punctuation. The grammar emits ``ABUSE`` and ``MENACE`` to mark matches."""

    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORTING = 6
    QUOTE = 7
    PAUSE = 8
    STOP = 9
    ABUSE = 10
    MENACE = 11


CLAUSE_ENDS = (Symbol.PAUSE, Symbol.STOP)
MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.MENACE)

# Score multiplier for each pattern.
HEAPED = 1.25
INTENDED = 2.0
TARGETED = 2.0
NEGATED = 0.1
REPORTED = 0.15

# Maximum distance from a violent verb to its object, and the scope of a negation, both in words.
OBJECT_REACH, NEGATION_REACH = 2, 3

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer with initial state 0, stored as tables indexed by state and input symbol."""

    next_state: np.ndarray
    output: np.ndarray
    weight: np.ndarray

    @classmethod
    def explore(
        cls, initial_state: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> Transducer:
        """Build the transition tables for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        rows = []
        for state in states:
            arcs = [transition(state, symbol) for symbol in Symbol]
            for dest_state, _, _ in arcs:
                if dest_state not in state_ids:
                    state_ids[dest_state] = len(states)
                    states.append(dest_state)
            rows.append(
                [
                    (state_ids[dest_state], output, weight)
                    for dest_state, output, weight in arcs
                ]
            )
        next_state, output, weight = np.moveaxis(np.array(rows, float), 2, 0)
        return cls(next_state.astype(int), output.astype(np.uint8), weight)

    def compose(self, other: Transducer) -> Transducer:
        """Return the composed transducer that feeds this one's output into ``other``."""

        def transition(state: tuple[int, int], symbol: Symbol) -> Arc:
            self_index = state[0], symbol
            other_index = state[1], self.output[self_index]
            next_state = self.next_state[self_index], other.next_state[other_index]
            return (
                next_state,
                other.output[other_index],
                self.weight[self_index] * other.weight[other_index],
            )

        return Transducer.explore((0, 0), transition)

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight for each input symbol."""
        transitions = self.next_state.tolist()
        state_iter = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        states = np.fromiter(state_iter, int, len(symbols))
        return self.output[states, symbols], self.weight[states, symbols]


def _insult_transition(after_insult: bool, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for an insult, upweighted if it directly follows another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, HEAPED if after_insult else 1
    return False, symbol, 1


def _threat_transition(state: tuple[bool, int], symbol: Symbol) -> Arc:
    """Emit ``MENACE`` when a person is the object of a violent verb, upweighted if the clause has expressed intent."""
    has_intent, reach = state
    if symbol in CLAUSE_ENDS:
        return (False, 0), symbol, 1
    if symbol == Symbol.TARGET and reach:
        return (has_intent, 0), Symbol.MENACE, INTENDED if has_intent else 1
    reach = OBJECT_REACH if symbol == Symbol.VIOLENCE else max(reach - 1, 0)
    return (has_intent or symbol == Symbol.INTENT, reach), symbol, 1


def _target_transition(targeted: bool, symbol: Symbol) -> Arc:
    """Upweight a clause that refers to a person, whether before or after the abuse."""
    if symbol in CLAUSE_ENDS:
        return False, symbol, TARGETED if targeted else 1
    return targeted or symbol in (Symbol.TARGET, Symbol.MENACE), symbol, 1


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Downweight matches shortly after a negation in the same clause. Only ``WORD`` tokens decrement ``reach``."""
    if symbol in CLAUSE_ENDS:
        return 0, symbol, 1
    if symbol == Symbol.NEGATION:
        return NEGATION_REACH, symbol, 1
    return (
        max(reach - (symbol == Symbol.WORD), 0),
        symbol,
        NEGATED if reach and symbol in MATCH_SYMBOLS else 1,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Downweight matches in reported speech: inside quotes, or after a reporting verb in the same sentence."""
    reported, quoted = state
    if symbol == Symbol.STOP:
        return (False, False), symbol, 1
    next_state = reported or symbol == Symbol.REPORTING, quoted != (
        symbol == Symbol.QUOTE
    )
    return (
        next_state,
        symbol,
        REPORTED if (reported or quoted) and symbol in MATCH_SYMBOLS else 1,
    )


# Initial state and transition function of each transducer, in the order they are applied.
CASCADE = (
    (False, _insult_transition),
    ((False, 0), _threat_transition),
    (False, _target_transition),
    (0, _negation_transition),
    ((False, False), _reported_speech_transition),
)


def compile_grammar() -> Transducer:
    """Compose the five transducers into one. The end of a sentence always resets it to the initial state."""
    return reduce(
        Transducer.compose,
        (Transducer.explore(state, transition) for state, transition in CASCADE),
    )


def score_clauses(
    grammar: Transducer, symbols: np.ndarray, token_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each clause's end index and score, given complete sentences and each token's base weight."""
    output, arc_weights = grammar.run(symbols)
    clause_ends = np.flatnonzero(np.isin(output, CLAUSE_ENDS))
    match_scores = np.isin(output, MATCH_SYMBOLS) * arc_weights * token_weights
    return (
        clause_ends,
        segment_sums(match_scores, np.append(0, clause_ends + 1), float)
        * arc_weights[clause_ends],
    )
