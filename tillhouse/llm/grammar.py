"""A weighted finite-state grammar for scoring abusive clauses.

Five deterministic transducers process a text's word classes. Each rewrites symbols and assigns weights to its
arcs; composition feeds the output of one to the next and multiplies the weights (Mohri, "Finite-state
transducers in language and speech processing", 1997). A clause's score is the total weight of its
``ATTACK_SYMBOLS`` arcs multiplied by the weight of its terminating arc.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np

# Built-in English word classes. Additional insults, in any language, are learned from labelled data.
WORD_CLASSES = {
    "insult": "asshole assholes bastard bastards cretin dimwit dumbass halfwit idiot idiots imbecile imbeciles "
    "jackass lowlife moron morons nitwit scumbag scumbags stupid",
    "intensifier": "absolute bloody complete damn filthy fucking total utter",
    "intent": "better deserve deserves going gonna i'll shall should wanna want we'll will",
    "harm": "beat choke hurt kill murder punch shoot stab strangle torture",
    "doom": "bleed burn die rot suffer",
    "target": "u ya you you're your",
    "self": "yourself yourselves",
    "negation": "ain't aren't cannot can't didn't doesn't don't isn't neither never no nobody nor not shouldn't "
    "wasn't weren't won't wouldn't",
    "speaker": "i i'm i've we we're we've",
    "report": "alleged called calling calls claimed claims quoted reported said says shouted told wrote yelled",
    "quote": '" “ ” „ « »',
    "pause": ", : but",
    "stop": ". ! ? ;",
    "line_end": "¶",
}
LINE_END = "¶"
SYMBOLS = ("word", *WORD_CLASSES)
CLAUSE_TERMINATORS = ("stop", "line_end")
ATTACK_SYMBOLS = ("abuse", "threat")
NEUTRAL_SYMBOLS = ("word", "speaker")

INTENSIFIED = 1.5
THREAT = 2.0
TARGETED = 2.0
NEGATED = 0.1
REPORTED = 0.2
# Maximum number of neutral words allowed between the parts of a pattern.
MAX_GAP = 3

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``step(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(state: Hashable, symbol: str) -> Arc:
            first_state, intermediate_symbol, first_weight = self.step(state[0], symbol)
            second_state, output_symbol, second_weight = other.step(
                state[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer((self.start, other.start), step)


def _insult_transition(heated: bool, symbol: str) -> Arc:
    """Rewrite an insult as abuse, with a higher weight after an intensifier or another insult."""
    if symbol == "insult":
        return True, "abuse", INTENSIFIED if heated else 1.0
    return symbol == "intensifier", symbol, 1.0


_THREAT_PATTERNS = (
    ("intent", "harm", "target"),
    ("target", "intent", "doom"),
    ("harm", "self"),
)


def _threat_transition(state: tuple[tuple[str, ...], int], symbol: str) -> Arc:
    """Match "will hurt you", "you should die" and "kill yourself". The state is (matched prefix, gap length)."""
    prefix, gap = state
    if prefix and (
        symbol in (*NEUTRAL_SYMBOLS, "negation", "intensifier") or symbol == prefix[-1]
    ):
        return (
            (prefix, gap + 1) if gap < MAX_GAP and prefix[-1] != "harm" else ((), 0),
            symbol,
            1.0,
        )
    prefix = (*prefix, symbol)
    while not any(pattern[: len(prefix)] == prefix for pattern in _THREAT_PATTERNS):
        prefix = prefix[1:]
    return (
        (((), 0), "threat", THREAT)
        if prefix in _THREAT_PATTERNS
        else ((prefix, 0), symbol, 1.0)
    )


def _target_transition(addressed: bool, symbol: str) -> Arc:
    """Upweight a clause that addresses someone, either before or after the attack."""
    if symbol in CLAUSE_TERMINATORS:
        return False, symbol, TARGETED if addressed else 1.0
    return addressed or symbol in ("target", "self", "threat"), symbol, 1.0


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight attacks in the few words after a negation. A pause or clause terminator ends the scope."""
    if symbol == "negation":
        return MAX_GAP + 1, symbol, 1.0
    if symbol in ATTACK_SYMBOLS:
        return reach, symbol, NEGATED if reach else 1.0
    return (
        (
            0
            if symbol in ("pause", *CLAUSE_TERMINATORS)
            else max(reach - (symbol in NEUTRAL_SYMBOLS), 0)
        ),
        symbol,
        1.0,
    )


def _reported_speech_transition(state: tuple[str, bool], symbol: str) -> Arc:
    """Downweight attacks after a reporting verb or inside quotation marks opened on the same line.

    A reporting verb directly after a first-person pronoun ("I told you") is ignored, as it quotes no one else.
    """
    voice, quoted = state
    if symbol == "quote":
        return ("own", not quoted), symbol, 1.0
    if symbol in CLAUSE_TERMINATORS:
        return ("own", quoted and symbol != "line_end"), symbol, 1.0
    if voice == "reported" or symbol == "report" and voice != "speaker":
        voice = "reported"
    else:
        voice = "speaker" if symbol == "speaker" else "own"
    return (
        (voice, quoted),
        symbol,
        (
            REPORTED
            if symbol in ATTACK_SYMBOLS and (quoted or voice == "reported")
            else 1.0
        ),
    )


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(((), 0), _threat_transition),
    Transducer(False, _target_transition),
    Transducer(0, _negation_transition),
    Transducer(("own", False), _reported_speech_transition),
)


@dataclass(frozen=True)
class CompiledGrammar:
    """Transition tables for the composed grammar. An arc's index is its state's offset plus its symbol ID."""

    following: list[int]
    weights: np.ndarray
    attacks: np.ndarray
    closes: np.ndarray

    def arcs(self, symbol_ids: np.ndarray) -> np.ndarray:
        """Return the index of the arc taken for each symbol ID. A line end resets to the start state."""
        transitions = self.following
        states = accumulate(
            symbol_ids.tolist(),
            lambda state, symbol: transitions[state + symbol],
            initial=0,
        )
        return np.fromiter(states, np.int32, len(symbol_ids)) + symbol_ids


def compile_grammar() -> CompiledGrammar:
    """Compose the cascade and build transition tables for its reachable states."""
    composed = reduce(Transducer.then, CASCADE)
    states = [composed.start]
    state_ids = {composed.start: 0}
    arcs = []
    for state in states:
        for symbol in SYMBOLS:
            next_state, output, weight = composed.step(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs.append(
                (
                    state_ids[next_state] * len(SYMBOLS),
                    weight,
                    output in ATTACK_SYMBOLS,
                    output in CLAUSE_TERMINATORS,
                )
            )
    transitions, *columns = zip(*arcs)
    return CompiledGrammar(list(transitions), *map(np.array, columns))
