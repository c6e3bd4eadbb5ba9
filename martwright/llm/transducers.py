"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths (Mohri, Pereira and Riley, 2002).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """Arcs indexed by state and input symbol, plus each state's final weight. State 0 is the start state."""

    arcs: list[dict[int, list[Arc]]]
    finals: list[float]

    @classmethod
    def explore(
        cls,
        symbols: Iterable[int],
        start: Hashable,
        transition_fn: Callable[[Any, int], Iterable[Arc]],
        final_weight_fn: Callable[[Any], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from all states reachable from `start` via `transition_fn`."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({int(symbol): [] for symbol in symbols})
            for symbol, outgoing_arcs in arcs[-1].items():
                for target, output, weight in transition_fn(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    outgoing_arcs.append(Arc(state_ids[target], int(output), weight))
        return cls(arcs, [final_weight_fn(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def get_arcs(state: tuple[int, int], symbol: int) -> Iterator[Arc]:
            for left in self.arcs[state[0]][symbol]:
                for right in other.arcs[state[1]][left.output]:
                    yield Arc(
                        (left.target, right.target),
                        right.output,
                        left.weight * right.weight,
                    )

        return self.explore(
            self.arcs[0],
            (0, 0),
            get_arcs,
            lambda state: self.finals[state[0]] * other.finals[state[1]],
        )

    def total_weight(
        self, symbols: Iterable[int], factors: Iterable[float], weighted_output: int
    ) -> float:
        """Sum the weights of all paths for `symbols`, scaling arcs that emit `weighted_output` by their `factors`."""
        state_weights = {0: 1.0}
        for symbol, factor in zip(symbols, factors):
            next_weights: dict[int, float] = defaultdict(float)
            for state, path_weight in state_weights.items():
                for target, output, weight in self.arcs[state][symbol]:
                    next_weights[target] += (
                        path_weight
                        * weight
                        * (factor if output == weighted_output else 1.0)
                    )
            state_weights = next_weights
        return sum(
            path_weight * self.finals[state]
            for state, path_weight in state_weights.items()
        )
