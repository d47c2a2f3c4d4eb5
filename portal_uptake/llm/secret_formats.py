"""Probabilistic automata for string formats, inferred from examples by state merging (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# Characters in the same class transition to the same state. Any other character forms its own class.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_END = ""


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton. Each state maps its allowed characters and end marker to (log2 probability, next state)."""

    states: list[dict[str, tuple[float, int]]]

    def log2_probability(self, value: str) -> float:
        """Return the log2 probability of ``value``, or negative infinity if the automaton rejects it."""
        log_prob, state = 0.0, 0
        for char in (*value, _END):
            transition = self.states[state].get(char)
            if transition is None:
                return -math.inf
            log_prob = log_prob + transition[0]
            state = transition[1]
        return log_prob


@dataclass(eq=False)
class _State:
    """A state with counts of each next character or end marker, and a successor state per character class."""

    seen: Counter[str] = field(default_factory=Counter)
    following: dict[str, _State] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge states with statistically indistinguishable suffix distributions.

    The most frequent frontier state is processed first. It is merged into the first compatible retained state, or
    retained if there is none. A fixed prefix such as ``AKIA`` thus stays a chain, while a random suffix collapses into
    a loop. Retained states are tried in descending frequency, so a state with too few examples to be distinguished
    from any of them is merged into that loop.
    """
    root = _build_prefix_tree(sorted(examples))
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    while frontier := [
        (state, edge)
        for state in state_ids
        for edge, child in state.following.items()
        if child not in state_ids
    ]:
        parent, edge = max(
            frontier,
            key=lambda transition: transition[0].following[transition[1]].seen.total(),
        )
        state = parent.following[edge]
        states_by_frequency = sorted(state_ids, key=lambda other: -other.seen.total())
        if target := next(
            (
                other
                for other in states_by_frequency
                if _compatible(other, state, hoeffding_factor)
            ),
            None,
        ):
            parent.following[edge] = target
            _merge_subtree(target, state)
        else:
            state_ids[state] = len(state_ids)
    return Automaton([_build_transitions(state, state_ids) for state in state_ids])


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            state.seen[char] += 1
            edge = _CHAR_TO_CLASS.get(char, char)
            state = state.following.get(edge) or state.following.setdefault(
                edge, _State()
            )
        state.seen[_END] += 1
    return root


def _compatible(target: _State, subtree: _State, hoeffding_factor: float) -> bool:
    """Apply Hoeffding's test to the character and class frequencies of two states and their corresponding descendants."""
    stack = [(target, subtree)]
    while stack:
        a, b = stack.pop()
        a_total, b_total = a.seen.total(), b.seen.total()
        bound = hoeffding_factor * (a_total**-0.5 + b_total**-0.5)
        for a_counts, b_counts in (
            (a.seen, b.seen),
            (_count_by_class(a.seen), _count_by_class(b.seen)),
        ):
            if any(
                abs(a_counts[key] / a_total - b_counts[key] / b_total) > bound
                for key in a_counts | b_counts
            ):
                return False
        if b_total > hoeffding_factor**2:
            stack += [
                (a.following[edge], child)
                for edge, child in b.following.items()
                if edge in a.following
            ]
    return True


def _merge_subtree(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        destination, source = stack.pop()
        destination.seen.update(source.seen)
        for edge, child in source.following.items():
            if destination.following.setdefault(edge, child) is not child:
                stack.append((destination.following[edge], child))


def _count_by_class(char_counts: Counter[str]) -> Counter[str]:
    class_counts: Counter[str] = Counter()
    for char, count in char_counts.items():
        class_counts[_CHAR_TO_CLASS.get(char, char)] += count
    return class_counts


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    """Build a state's transition table from its observed class frequencies.

    Add-one smoothing within each class gives unseen characters a nonzero probability.
    """
    transitions = {}
    for edge, count in _count_by_class(state.seen).items():
        class_prob = count / state.seen.total()
        if edge == _END:
            transitions[_END] = (math.log2(class_prob), 0)
        for char in edge:
            conditional_prob = (state.seen[char] + 1) / (count + len(edge))
            transitions[char] = (
                math.log2(class_prob * conditional_prob),
                state_ids[state.following[edge]],
            )
    return transitions
