"""Learns a probabilistic automaton from example strings (ALERGIA; Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence

END = ""

# Transition table: for each state, maps a symbol to (next state, log probability).
Automaton = list[dict[str, tuple[int, float]]]


class _State:
    """A prefix tree node with outgoing symbol counts and transitions."""

    def __init__(self) -> None:
        self.counts: Counter[str] = Counter()
        self.following: dict[str, _State] = {}


def infer(examples: Iterable[Sequence[str]], significance: float = 0.05) -> Automaton:
    """Build a prefix tree from the examples and merge statistically compatible states.

    Uses red-blue state merging: the most frequent blue (frontier) state is merged into the first
    compatible red (confirmed) state, or promoted to red if there is none. States with too few
    observations to ever fail the test are not merged, since there is no evidence for a merge.
    """
    margin = math.sqrt(math.log(2 / significance) / 2)
    root = _build_prefix_tree(examples)
    count_threshold = (2 * margin) ** 2
    red_states = {root: 0}
    blue_edges = dict.fromkeys((root, symbol) for symbol in root.following)
    while testable := [
        edge for edge in blue_edges if edge[0].counts[edge[1]] > count_threshold
    ]:
        parent, symbol = max(testable, key=lambda edge: edge[0].counts[edge[1]])
        del blue_edges[parent, symbol]
        child = parent.following[symbol]
        target = next(
            (state for state in red_states if _are_compatible(state, child, margin)),
            None,
        )
        if target is None:
            red_states[child] = len(red_states)
            new_edges = [(child, symbol) for symbol in child.following]
        else:
            parent.following[symbol] = target
            new_edges = [
                edge for edge in _merge_subtree(target, child) if edge[0] in red_states
            ]
        blue_edges |= dict.fromkeys(new_edges)
    return _build_transition_table(red_states)


def log_likelihood(automaton: Automaton, symbols: Sequence[str]) -> float:
    """Return the log probability that the automaton generates exactly this sequence."""
    state, total = 0, 0.0
    for symbol in (*symbols, END):
        if symbol not in automaton[state]:
            return -math.inf
        state, log_prob = automaton[state][symbol]
        total += log_prob
    return total


def _build_prefix_tree(examples: Iterable[Sequence[str]]) -> _State:
    root = _State()
    for symbols, count in sorted(Counter(map(tuple, examples)).items()):
        state = root
        for symbol in symbols:
            state.counts[symbol] += count
            state = state.following.setdefault(symbol, _State())
        state.counts[END] += count
    return root


def _are_compatible(red_state: _State, blue_state: _State, margin: float) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound, including in successors."""
    stack = [(red_state, blue_state)]
    while stack:
        first, second = stack.pop()
        totals = first.counts.total(), second.counts.total()
        bound = margin * sum(total**-0.5 for total in totals)
        for symbol in first.counts.keys() | second.counts.keys():
            if (
                abs(
                    first.counts[symbol] / totals[0] - second.counts[symbol] / totals[1]
                )
                > bound
            ):
                return False
        shared_symbols = first.following.keys() & second.following.keys()
        stack += [
            (first.following[symbol], second.following[symbol])
            for symbol in shared_symbols
        ]
    return True


def _merge_subtree(red_state: _State, blue_state: _State) -> list[tuple[_State, str]]:
    """Merge a subtree's counts and transitions into ``red_state`` and return the new edges."""
    stack, new_edges = [(red_state, blue_state)], []
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.following.items():
            if target.following.setdefault(symbol, child) is child:
                new_edges.append((target, symbol))
            else:
                stack.append((target.following[symbol], child))
    return new_edges


def _build_transition_table(red_states: dict[_State, int]) -> Automaton:
    state_ids = dict(red_states)
    states = list(red_states)
    table = []
    for state in states:
        for child in state.following.values():
            if child not in state_ids:
                state_ids[child] = len(states)
                states.append(child)
        total = state.counts.total()
        table.append(
            {
                symbol: (
                    state_ids.get(state.following.get(symbol), 0),
                    math.log(count / total),
                )
                for symbol, count in state.counts.items()
            }
        )
    return table
