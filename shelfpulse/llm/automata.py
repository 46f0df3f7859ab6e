"""Probabilistic automata for credential formats, inferred from examples.

Implements the state-merging algorithm of Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State
Merging Method" (ICGI 1994). The prefix tree branches on character classes, since random keys share no literal path.
Each state also counts individual characters, so that a fixed prefix is not mistaken for random letters.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

END_SYMBOL = ""

# Characters that credential formats treat as interchangeable. Every other character is its own class.
CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
CHAR_TO_CLASS = {char: char_class for char_class in CHAR_CLASSES for char in char_class}


@dataclass(frozen=True)
class Automaton:
    """A transition table mapping each character or `END_SYMBOL` to (cost in bits, next state). State 0 is the start."""

    steps: list[dict[str, tuple[float, int]]]

    def bits(self, value: str) -> float:
        """Return the negative log2 probability of generating exactly `value`, or infinity if it is impossible."""
        total_cost, state = self.read(value, 0)
        return total_cost + self.ending(state)

    def read(self, chunk: str, state: int) -> tuple[float, int]:
        """Consume `chunk` from `state` and return the cost (infinite if it is rejected) and the resulting state."""
        total_cost = 0.0
        for char in chunk:
            if char not in self.steps[state]:
                return math.inf, state
            cost, state = self.steps[state][char]
            total_cost += cost
        return total_cost, state

    def ending(self, state: int) -> float:
        """Return the cost of terminating in `state`."""
        return self.steps[state].get(END_SYMBOL, (math.inf, 0))[0]


@dataclass(eq=False, slots=True)
class _State:
    seen: Counter = field(default_factory=Counter)
    after: dict[str, _State] = field(default_factory=dict)

    def shares(self) -> Counter:
        """Return the relative frequency of each next character, character class and the end symbol."""
        frequencies, total = Counter(), self.seen.total()
        for char, count in self.seen.items():
            for symbol in {char, _get_char_class(char)}:
                frequencies[symbol] += count / total
        return frequencies


def infer_automaton(examples: Sequence[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from one or more examples and merge statistically indistinguishable states.

    Uses red-blue merging: red states are final, and their non-red successors are blue. The blue state with the most
    observations is merged into the most similar compatible red state, or promoted to red if there is none.
    """
    red_states = [_build_prefix_tree(examples)]
    while blue_edges := [
        (state, label)
        for state in red_states
        for label in state.after
        if state.after[label] not in red_states
    ]:
        parent, label = max(
            blue_edges, key=lambda edge: edge[0].after[edge[1]].seen.total()
        )
        state = parent.after[label]
        if candidates := [
            red_state
            for red_state in red_states
            if _are_states_compatible(red_state, state, significance)
        ]:
            parent.after[label] = min(
                candidates,
                key=lambda candidate: sum(_frequency_differences(candidate, state)),
            )
            _merge_subtree(parent.after[label], state)
        else:
            red_states.append(state)
    return Automaton(
        [dict(_iter_transitions(state, red_states)) for state in red_states]
    )


def _get_char_class(char: str) -> str:
    return CHAR_TO_CLASS.get(char, char)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            state.seen[char] += 1
            state = state.after.setdefault(_get_char_class(char), _State())
        state.seen[END_SYMBOL] += 1
    return root


def _frequency_differences(left: _State, right: _State) -> list[float]:
    left_freqs = left.shares()
    right_freqs = right.shares()
    return [
        abs(left_freqs[symbol] - right_freqs[symbol])
        for symbol in sorted(left_freqs | right_freqs)
    ]


def _are_states_compatible(
    red_state: _State, blue_state: _State, significance: float
) -> bool:
    """Apply the Hoeffding test to the next-symbol frequencies of both states and all their common successors."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red_state, blue_state)]
    while stack:
        left, right = stack.pop()
        if right.seen.total() <= scale**2:
            continue
        if max(_frequency_differences(left, right)) > scale * (
            left.seen.total() ** -0.5 + right.seen.total() ** -0.5
        ):
            return False
        stack += [
            (left.after[label], child)
            for label, child in right.after.items()
            if label in left.after
        ]
    return True


def _merge_subtree(red_state: _State, subtree: _State) -> None:
    """Add the counts of `subtree` along the matching paths from `red_state`, keeping the automaton deterministic."""
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.seen.update(source.seen)
        for label, child in source.after.items():
            if label in target.after:
                stack.append((target.after[label], child))
            else:
                target.after[label] = child


def _iter_transitions(
    state: _State, red_states: list[_State]
) -> Iterator[tuple[str, tuple[float, int]]]:
    """Yield a state's transitions, smoothed with a pseudocount of 0.5 per character within each observed class."""
    total = state.seen.total()
    if state.seen[END_SYMBOL]:
        yield END_SYMBOL, (-math.log2(state.seen[END_SYMBOL] / total), 0)
    for char_class, successor in state.after.items():
        class_count = sum(state.seen[char] for char in char_class)
        for char in char_class:
            probability = (
                class_count
                / total
                * (state.seen[char] + 0.5)
                / (class_count + len(char_class) / 2)
            )
            yield char, (-math.log2(probability), red_states.index(successor))
