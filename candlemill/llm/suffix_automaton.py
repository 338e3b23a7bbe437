"""Vectorized greedy parsing of texts into the longest phrases that occur in a reference text."""

import numpy as np

# This byte never occurs in valid UTF-8. It pads the ends of lanes and never starts a phrase.
PADDING = 0xFF


def build_automaton_edges(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` as (state, byte, next state) rows, with root state 0.

    Paths from the root spell exactly the substrings of the text. See Blumer et al., "The
    Smallest Automaton Recognizing the Subwords of a Text" (1985).
    """
    edges: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                edges[target].copy(), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def estimate_table_bytes(edges: np.ndarray) -> int:
    """Estimate the memory, in bytes, used by a ``CrossParser`` built from these edges."""
    return 4 * int(edges[:, 2].max(initial=0)) * (len(np.unique(edges[:, 1])) + 2)


class CrossParser:
    """A suffix automaton as a dense transition table, where a missing edge starts a new phrase.

    The table begins with one extra state per symbol, marking the start of a phrase with that
    symbol. Parsing takes one lookup per byte, and each visit to such a state counts as one phrase.
    """

    def __init__(self, edges: np.ndarray):
        sources, labels, targets = edges.T
        alphabet = np.unique(labels)
        # Bytes absent from the reference map to symbol 0, and padding maps to the last symbol.
        width = len(alphabet) + 2
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[[*alphabet, PADDING]] = np.arange(1, width)

        table = np.tile(
            np.arange(width, dtype=np.int32), (width + targets.max(initial=0) + 1, 1)
        )
        table[:, -1] = root = width
        table[root + sources, self._symbols[labels]] = root + targets
        table[1 : width - 1] = table[table[root, 1:-1]]
        table *= width
        self._next = table.ravel()
        self._first_ordinary = root * width

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each lane (a column of the byte matrix)."""
        states, phrase_counts = np.zeros((2, lanes.shape[1]), np.int32)
        for row in lanes:
            states = self._next.take(states + self._symbols.take(row))
            phrase_counts += states < self._first_ordinary
        return phrase_counts
