"""A double-array trie (Aoe, 1989) with vectorized prefix search from multiple positions in a text."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

# This sentinel byte never occurs in valid UTF-8, so it always terminates a search.
END_OF_TEXT = 0xFF


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Byte ``b`` transitions from state ``s`` to ``t = base[s] + b`` if ``check[t] == s``. The root is state 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, using first-fit slot allocation for each state's children."""
        capacity = 2 * sum(map(len, values)) + 256 * 256
        base, check, value = np.zeros(capacity, np.int32), *np.full(
            (2, capacity), -1, np.int32
        )
        occupied = bytearray(capacity)
        first_free = 256
        last_branch = 256
        stack = [(0, 0, sorted(values))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state], keys = values[keys[0]], keys[1:]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # Earlier gaps rarely fit multiple children, so branching states start searching near the last branch.
            first_free, min_label = occupied.find(0, first_free), min(children)
            slot = (
                occupied.find(0, max(first_free, last_branch - 64))
                if len(children) > 1
                else first_free
            )
            while any(occupied[slot - min_label + label] for label in children):
                slot = occupied.find(0, slot + 1)
            base[state], last_branch = slot - min_label, max(last_branch, slot)
            for label, group in children.items():
                child = slot - min_label + label
                occupied[child], check[child] = 1, state
                stack.append((child, depth + 1, group))
        size = int(base.max()) + 256
        return cls(base[:size].copy(), check[:size].copy(), value[:size].copy())

    def matches(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and value of every key matching at ``starts``. ``text`` must end in ``END_OF_TEXT``."""
        states = np.zeros(len(starts), np.int32)
        length = 0
        results = [(starts[:0], starts[:0], self.value[:0])]
        while len(starts):
            next_states = self.base[states] + text[starts + length]
            has_transition = self.check[next_states] == states
            starts = starts[has_transition]
            states = next_states[has_transition]
            length = length + 1
            values = self.value[states]
            key_starts = starts[values >= 0]
            results.append((key_starts, key_starts + length, values[values >= 0]))
        return tuple(map(np.concatenate, zip(*results)))
