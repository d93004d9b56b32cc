"""Fuzzy-match words against a lexicon within a bounded edit distance.

Each word is represented as a bit-parallel Levenshtein automaton with one bitmask per edit count (Wu
and Manber, 1992). A batch of automata traverses the lexicon trie together, so work is shared across
terms with a common prefix. An automaton is pruned from a branch as soon as it has no active state.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from panelwise.llm.words import code_points

# Any word that can match needs one state per character, and the states must fit in a 64-bit mask.
MAX_TERM_LETTERS = 56
MAX_EDITS = 2


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: 0 for up to 3 characters, 1 for up to 7, else 2."""
    return min(len(term) // 4, MAX_EDITS)


@dataclass
class _Node:
    """Trie node with the maximum edit distance and word length accepted in its subtree."""

    children: dict[int, "_Node"] = field(default_factory=dict)
    term: int | None = None
    edits: int = 0
    longest: int = 0


class LexiconTrie:
    """Trie of distinct terms that supports fuzzy matching."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"Terms must have from 1 to {MAX_TERM_LETTERS} letters")
        self._edits = [allowed_edits(term) for term in terms]
        alphabet = sorted({ord(char) for term in terms for char in term})
        # Symbol 0 is reserved for characters that appear in no term.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._symbols[alphabet] = range(1, len(alphabet) + 1)
        self._root = _Node()
        for term_idx, term in enumerate(terms):
            path = [self._root]
            for char in term:
                path.append(
                    path[-1].children.setdefault(int(self._symbols[ord(char)]), _Node())
                )
            path[-1].term = term_idx
            for node in path:
                node.edits = max(node.edits, self._edits[term_idx])
                node.longest = max(node.longest, len(term) + self._edits[term_idx])

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return all matches within each term's allowed edit distance.

        The result has three rows: word index, term index and edit distance.
        """
        return np.concatenate(
            [np.empty((3, 0), np.int64), *self._intersect(words)], axis=1
        )

    def _intersect(self, words: pa.Array) -> Iterator[np.ndarray]:
        char_masks, lengths = self._letter_places(words)
        active_words = np.flatnonzero(lengths <= self._root.longest)
        # Bit j of row e is set if a word's first j characters are within e edits of the prefix.
        initial_states = np.array(
            [2 ** (edits + 1) - 1 for edits in range(MAX_EDITS + 1)], char_masks.dtype
        )
        stack = [
            (
                self._root,
                active_words,
                np.repeat(initial_states[:, None], len(active_words), axis=1),
            )
        ]
        while stack:
            node, active_words, states = stack.pop()
            if node.term is not None:
                final_states = states[: self._edits[node.term] + 1] >> lengths[
                    active_words
                ].astype(states.dtype)
                accepted = np.flatnonzero(final_states[-1] & 1)
                distances = (final_states[:, accepted] & 1).argmax(axis=0)
                yield np.stack(
                    [
                        active_words[accepted],
                        np.full(len(accepted), node.term),
                        distances,
                    ]
                )
            for symbol, child in node.children.items():
                next_states = _advance_automata(
                    states[: child.edits + 1], char_masks[symbol].take(active_words)
                )
                if len(active_idx := np.flatnonzero(next_states[-1] != 0)):
                    stack.append(
                        (
                            child,
                            active_words.take(active_idx),
                            next_states.take(active_idx, axis=1),
                        )
                    )

    def _letter_places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return position bitmasks indexed by (symbol, word), and the word lengths.

        Bit j + 1 is set if the symbol occurs at position j of the word.
        """
        char_codes, lengths = code_points(words)
        symbols = self._symbols.take(char_codes, mode="clip")
        starts = np.cumsum(lengths) - lengths
        mask_dtype = np.min_scalar_type(2 ** (self._root.longest + 1) - 1)
        char_masks = np.zeros((self._symbols.max() + 1, len(lengths)), mask_dtype)
        for pos in range(self._root.longest):
            word_idx = np.flatnonzero(lengths > pos)
            char_masks[symbols[starts[word_idx] + pos], word_idx] |= mask_dtype.type(
                2 << pos
            )
        return char_masks, lengths


def _advance_automata(states: np.ndarray, char_masks: np.ndarray) -> np.ndarray:
    """Advance all automata one character, allowing a match, deletion, substitution or insertion."""
    next_states = (states << 1) & char_masks
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states
