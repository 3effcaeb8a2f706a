"""Fuzzy matching of words against a lexicon.

A word's Levenshtein automaton accepts all strings within a given edit distance. It is intersected
with the lexicon trie by traversing both together and pruning a branch once the automaton has no
active states. The automata are bit-parallel (Wu and Manber, 1992) and vectorized across words.

Allowing edits near the root visits almost every branch of a trie. However, either the first half of
a word matches exactly, or the second half uses less than the full edit budget. Each word is therefore
searched forward and backward, with fewer edits allowed in the leading half (Mihov and Schulz, 2004).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import (
    code_points,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)

STEM_WILDCARD = "*"
MAX_TERM_LENGTH = 48
# Minimum word lengths that allow one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 7)
MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)
_NO_MATCH = (MAX_EDITS + 1) << 32
_BRANCHES_PER_BATCH = 2**17
_TRIGRAM_SLOTS = 2**20


def allowed_edits(lengths: np.ndarray | int) -> np.ndarray:
    """Return the maximum Levenshtein distance allowed for each word length."""
    return np.searchsorted(EDIT_LENGTH_THRESHOLDS, lengths, side="right")


class LexiconTrie:
    """An index of terms for fuzzy word lookup.

    A term ending in ``STEM_WILDCARD`` is a stem, which matches any word with that exact prefix.
    """

    def __init__(self, terms: Sequence[str]):
        if not all(
            0 < len(term.removesuffix(STEM_WILDCARD)) <= MAX_TERM_LENGTH
            for term in terms
        ):
            raise ValueError(f"a term must have from 1 to {MAX_TERM_LENGTH} characters")
        self.terms = list(terms)
        full_terms = {
            term: index for index, term in enumerate(terms) if term[-1] != STEM_WILDCARD
        }
        stems = {
            term[:-1]: index
            for index, term in enumerate(terms)
            if term[-1] == STEM_WILDCARD
        }
        self._forwards = _Trie(full_terms, stems)
        self._backwards = _Trie(
            {term[::-1]: index for term, index in full_terms.items()}, {}
        )
        self._is_foreign = np.ones(_TRIGRAM_SLOTS, bool)
        self._is_foreign[_trigram_slots(pa.array(list(full_terms), pa.string()))] = (
            False
        )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (-1 if none matches) and its edit distance.

        Ties are broken in favor of the term listed first.
        """
        # Truncation is safe: words this long match no full term, and stems only need the prefix.
        words = pc.utf8_slice_codeunits(words, 0, MAX_TERM_LENGTH + MAX_EDITS + 1)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        edit_budget = allowed_edits(lengths)
        half_lengths = lengths // 2
        best_matches = np.full(len(words), _NO_MATCH)

        def search_trie(
            trie: _Trie, queries: pa.Array, mask: np.ndarray, *prefix_args: np.ndarray
        ) -> None:
            indices = np.flatnonzero(mask)
            for batch in np.array_split(
                indices, 1 + len(indices) * trie.breadth // _BRANCHES_PER_BATCH
            ):
                matches = trie.walk(
                    queries.take(batch),
                    lengths[batch],
                    *(arg[batch] for arg in prefix_args),
                )
                best_matches[batch] = np.minimum(best_matches[batch], matches)

        search_trie(
            self._forwards, words, lengths > 0, half_lengths, np.zeros_like(edit_budget)
        )
        # Prefilter the costly backward search: each edit adds at most three trigrams not in any term.
        unknown_counts = segment_sums(
            self._is_foreign[_trigram_slots(words)], sizes_to_offsets(lengths + 2)
        )
        may_match = unknown_counts <= 3 * edit_budget
        search_trie(
            self._backwards,
            pc.utf8_reverse(words),
            may_match,
            lengths - half_lengths + 1,
            edit_budget - 1,
        )
        return (
            np.where(best_matches < _NO_MATCH, best_matches % 2**32, -1),
            best_matches >> 32,
        )


def _trigram_slots(words: pa.Array) -> np.ndarray:
    """Hash the trigrams of each word padded with two spaces per side, giving length + 2 hashes."""
    codes = code_points(pc.binary_replace_slice(words, 0, 0, "  "))
    return (
        (codes * 1021 + np.roll(codes, -1)) * 1021 + np.roll(codes, -2)
    ) % _TRIGRAM_SLOTS


class _Trie:
    """A trie with nodes numbered in breadth-first order, so siblings are contiguous."""

    def __init__(self, terms: dict[str, int], stems: dict[str, int]):
        prefixes = {""} | {
            term[:end] for term in terms | stems for end in range(len(term) + 1)
        }
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        node_by_path = {path: node for node, path in enumerate(paths)}
        parents = np.array([node_by_path[path[:-1]] for path in paths[1:]], int)
        self._children = np.bincount(parents, minlength=len(paths))
        self._first_child = sizes_to_offsets(self._children)[:-1] + 1
        self._term_at = np.array([terms.get(path, -1) for path in paths])
        self._stem_at = np.array([stems.get(path, -1) for path in paths])
        last_codes = [ord(path[-1]) if path else -1 for path in paths]
        self._alphabet, self._letter_at = np.unique(last_codes, return_inverse=True)
        # Estimated number of values held in memory per word during traversal.
        self.breadth = sum(len(path) <= MAX_EDITS for path in paths) + len(
            self._alphabet
        )

    def walk(
        self,
        words: pa.Array,
        lengths: np.ndarray,
        prefix_lengths: np.ndarray,
        prefix_edits: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum ``edits << 32 | term_index`` over each word's matching terms.

        Bit ``i`` of ``states[e]`` is set if the current path is within ``e`` edits of the word's
        first ``i`` characters. For ``i < prefix_lengths``, at most ``prefix_edits`` are allowed.
        """
        char_masks = self._letter_places(words, lengths)
        edit_budget = allowed_edits(lengths)
        state_masks = [
            np.select(
                [edits <= prefix_edits, edits <= edit_budget],
                [-1, -1 << prefix_lengths],
            )
            for edits in range(1, MAX_EDITS + 1)
        ]
        best_matches = np.full(len(words), _NO_MATCH)
        word_ids = np.arange(len(words))
        node_ids = np.zeros(len(words), int)
        states = [
            (2 << np.minimum(edits, edit_budget)) - 1 for edits in range(MAX_EDITS + 1)
        ]
        while len(word_ids):
            child_counts = self._children[node_ids]
            word_ids = np.repeat(word_ids, child_counts)
            node_ids = ranges(self._first_child[node_ids], child_counts)
            prev_states = [np.repeat(state, child_counts) for state in states]
            match_mask, accept_mask = (
                char_masks[word_ids, self._letter_at[node_ids]],
                1 << lengths[word_ids],
            )
            states = [(prev_states[0] & match_mask) << 1]
            for prev_fewer_edits, prev_same_edits, mask in zip(
                prev_states, prev_states[1:], state_masks
            ):
                next_state = (
                    prev_fewer_edits
                    | (prev_same_edits & match_mask | prev_fewer_edits | states[-1])
                    << 1
                )
                states.append(next_state & mask[word_ids] | states[-1])

            term_hits = np.flatnonzero(
                (states[-1] & accept_mask != 0) & (self._term_at[node_ids] >= 0)
            )
            edits = sum(
                state[term_hits] & accept_mask[term_hits] == 0 for state in states
            )
            np.minimum.at(
                best_matches,
                word_ids[term_hits],
                edits << 32 | self._term_at[node_ids[term_hits]],
            )
            stem_hits = np.flatnonzero(
                (states[0] != 0) & (self._stem_at[node_ids] >= 0)
            )
            np.minimum.at(
                best_matches, word_ids[stem_hits], self._stem_at[node_ids[stem_hits]]
            )
            active = np.flatnonzero(states[-1] & (2 * accept_mask - 1))
            word_ids, node_ids, states = (
                word_ids[active],
                node_ids[active],
                [state[active] for state in states],
            )
        return best_matches

    def _letter_places(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask of the positions of each alphabet character in each word."""
        codes = code_points(words)
        char_ids = self._alphabet.searchsorted(codes, side="right") - 1
        bits = np.where(self._alphabet[char_ids] == codes, 1 << ranges(0, lengths), 0)
        char_masks = np.zeros(len(words) * len(self._alphabet), np.int64)
        np.add.at(
            char_masks,
            offsets_to_segment_ids(sizes_to_offsets(lengths)) * len(self._alphabet)
            + char_ids,
            bits,
        )
        return char_masks.reshape(-1, len(self._alphabet))
