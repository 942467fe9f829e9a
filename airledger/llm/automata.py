"""Probabilistic automata, inferred from example sequences by state merging (ALERGIA)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

_END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """An automaton whose states map each symbol to a next state and log2 probability. The initial state is 0."""

    states: tuple[dict[str, tuple[int, float]], ...]
    ending: tuple[str, ...]

    def log_likelihood(self, symbols: Iterable[str]) -> float:
        """Return the log2 probability of a sequence, or negative infinity if no path accepts it."""
        state, total = 0, 0.0
        for symbol in (*symbols, *self.ending):
            if symbol not in self.states[state]:
                return -math.inf
            state, log_prob = self.states[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    following: dict[str, _State] = field(default_factory=dict)


def learn_automaton(
    examples: Iterable[Sequence[str]],
    significance: float = 0.001,
    open_ended: bool = False,
) -> Automaton:
    """Learn an automaton from the prefix tree of the examples (Carrasco and Oncina, 1994).

    States are visited from the root, most frequent first. Each is merged into the most likely retained state that is
    compatible under the Hoeffding test, or retained if there is none. An ``open_ended`` automaton does not model
    the end of a sequence, so its probabilities assume a known sequence length.
    """
    end_symbols = () if open_ended else (_END_SYMBOL,)
    retained_states = [_build_prefix_tree(examples, end_symbols)]
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, *edge)
        for state in retained_states
        for edge in state.following.items()
        if edge[1] not in retained_states
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].counts.total())
        if compatible_states := [
            target
            for target in retained_states
            if _are_compatible(target, state, hoeffding_factor)
        ]:
            parent.following[symbol] = max(
                compatible_states, key=lambda target: _log_likelihood(target, state)
            )
            _merge_subtree(parent.following[symbol], state)
        else:
            retained_states.append(state)
    return Automaton(
        tuple(_build_transitions(state, retained_states) for state in retained_states),
        end_symbols,
    )


def _build_prefix_tree(
    examples: Iterable[Sequence[str]], end_symbols: tuple[str, ...]
) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.following.get(symbol) or state.following.setdefault(
                symbol, _State()
            )
        state.counts.update(end_symbols)
    return root


def _are_compatible(target: _State, subtree: _State, hoeffding_factor: float) -> bool:
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        if not (n and m):
            continue
        bound = hoeffding_factor * (n**-0.5 + m**-0.5)
        if any(
            abs(left.counts[symbol] / n - right.counts[symbol] / m) > bound
            for symbol in left.counts | right.counts
        ):
            return False
        # Below this count the bound exceeds 1, so no descendant can fail the test.
        if m > hoeffding_factor**2:
            stack += [
                (left.following[key], state)
                for key, state in right.following.items()
                if key in left.following
            ]
    return True


def _log_likelihood(target: _State, state: _State) -> float:
    """Return the log likelihood of the symbol counts of ``state`` under the distribution of ``target``."""
    return sum(
        count * math.log(target.counts[key] / target.counts.total() + 1e-6)
        for key, count in state.counts.items()
    )


def _merge_subtree(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        destination, source = stack.pop()
        destination.counts.update(source.counts)
        for symbol, child in source.following.items():
            if destination.following.setdefault(symbol, child) is not child:
                stack.append((destination.following[symbol], child))


def _build_transitions(
    state: _State, retained_states: list[_State]
) -> dict[str, tuple[int, float]]:
    return {
        symbol: (
            retained_states.index(state.following.get(symbol, state)),
            math.log2(count / state.counts.total()),
        )
        for symbol, count in state.counts.items()
    }
