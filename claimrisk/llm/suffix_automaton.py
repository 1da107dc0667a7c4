"""A suffix automaton over a reference text, laid out for vectorized cross-parsing of many text segments."""

import numpy as np

PADDING = 0

_UNKNOWN = 1


class SuffixAutomaton:
    """Recognises the substrings of a reference text, which must not contain the ``PADDING`` byte.

    When a match cannot be extended, the table transitions to a copy of the state that a new match would reach
    on that symbol. These copies have the lowest state ids, so entering one marks the start of a new phrase.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        self._width = width = len(alphabet) + 2
        self._symbols = np.full(256, _UNKNOWN, np.uint8)
        self._symbols[PADDING], self._symbols[alphabet] = PADDING, np.arange(2, width)

        transitions = _build_transitions(reference.translate(self._symbols.tobytes()))
        idle, root = width, width + 1
        table = np.tile(np.arange(width, dtype=np.int32), (root + len(transitions), 1))
        table[:, PADDING] = idle
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        states, symbols, targets = np.array(edges, np.int32).reshape(-1, 3).T
        table[root + states, symbols] = root + targets
        table[2:width] = table[table[root, 2:]]
        self._table = (table * width).ravel()
        self._idle = idle * width

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of a byte matrix. An unknown byte counts as one phrase."""
        states = np.full(segments.shape[1], self._idle, np.int32)
        phrase_counts = np.zeros_like(states)
        translated = np.frombuffer(
            segments.tobytes().translate(self._symbols.tobytes()), np.uint8
        )
        for symbols in translated.reshape(segments.shape):
            states = self._table.take(states + symbols)
            phrase_counts += states < self._width**2
        return phrase_counts


def _build_transitions(symbols: bytes) -> list[dict[int, int]]:
    """Build each state's transitions, root first, using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions
