"""Deterministic weighted finite-state transducers with multiplicative weights."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

TransitionRule = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer with initial state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: Sequence[Sequence[tuple[int, int, float]]]

    @classmethod
    def from_rule(
        cls, rule: TransitionRule, initial_state: Hashable, n_symbols: int
    ) -> Transducer:
        """Tabulate ``rule(state, symbol)`` for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            transitions = [rule(state, symbol) for symbol in range(n_symbols)]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], int(output), weight)
                    for next_state, output, weight in transitions
                ]
            )
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies this one and then ``other`` in a single pass."""

        def composed_rule(
            states: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.from_rule(composed_rule, (0, 0), len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
