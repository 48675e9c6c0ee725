"""A deterministic finite automaton (DFA) accepting exactly the token sequences BPE can produce.

Construction starts from one state with a self-loop for every symbol. Each merge ``u v -> w`` then
adds a gadget: a transition ``w`` parallel to every path ``u v``, and a copy of the state after
``u`` with its ``v`` transition removed (Berglund et al., "Constructing a BPE Tokenization DFA",
2024). Every word matches exactly one path in the resulting DFA, and that path is its encoding.

Fully materialized, the DFA has billions of transitions. However, all transitions with the same
label lead to the same state, and tokens can be numbered so that each gadget removes one contiguous
label range. Each row of the transition table is therefore stored as a short list of ranges.
Traversal is vectorized across words.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from codeweft.llm.batches import lengths_to_offsets, concat_ranges

Merge = tuple[int, int, int]

_NONE = -1


class TokenAutomaton:
    """A BPE tokenization DFA compiled from the base tokens (``symbols``) and ranked ``merges``.

    Each merge is a (left, right, merged) tuple of token IDs. ``left`` and ``right`` must already
    be defined when the merge is applied, and ``merged`` must not be.
    """

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, merged in merges:
            if (
                left not in token_symbols
                or right not in token_symbols
                or merged in token_symbols
            ):
                raise ValueError(
                    f"the merge of {left} and {right} is out of order or repeated"
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        # Reserve an extra slot at the end of each lookup table for the _NONE sentinel.
        self._size = max(token_symbols, default=0) + 2
        labels, label_ends = _assign_preorder_labels(symbols, merges, self._size)
        states, reachable = _add_gadgets(symbols, merges, labels, label_ends)

        self._label = np.array(labels)
        row_indices = np.repeat(np.arange(self._size), list(map(len, states)))
        self._missing_arcs = row_indices * self._size + np.frombuffer(
            b"".join(states), np.int32
        )
        self._index_spellings(
            {token_symbols[token]: token for token in sorted(reachable)}
        )

    def _index_spellings(self, vocab: Mapping[tuple, int]) -> None:
        """Build a trie by level, and link each token to its longest proper prefix in ``vocab``."""
        self._length, self._shorter = np.zeros(self._size, int), np.full(
            self._size, _NONE
        )
        levels = [{} for _ in range(max(map(len, vocab), default=0))]
        for symbols, token in vocab.items():
            node, self._length[token] = 0, len(symbols)
            for depth, symbol in enumerate(symbols):
                level = levels[depth]
                prefix_token = vocab.get(symbols[: depth + 1], _NONE)
                node, _ = level.setdefault(
                    node * self._size + symbol, (len(level), prefix_token)
                )
                if prefix_token not in (_NONE, token):
                    self._shorter[token] = prefix_token
        self._trie = [
            (np.array([*edges]), np.array([*edges.values()])[:, 1]) for edges in levels
        ]

    def follows(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether the state after ``previous`` has a transition for ``token``."""
        flat_index = previous * self._size + self._label[token]
        return np.searchsorted(self._missing_arcs, flat_index, "right") % 2 == 0

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning the flattened token IDs and the token count of each word.

        ``symbols`` holds the concatenated words. The search tries the longest token first and
        backtracks on failure. Only one path leads to any position, so no dead end is visited twice
        and the running time is linear in the input length.
        """
        offsets = lengths_to_offsets(lengths)
        starts, ends = offsets[:-1], offsets[1:]
        longest = self._longest_tokens(symbols, np.repeat(ends, lengths))
        # Each word has its own token stack in `stacks`, with a leading _NONE for the start state.
        stacks = np.full(len(symbols) + len(lengths), _NONE)
        stack_bases = starts + np.arange(len(lengths))
        counts = np.zeros(len(lengths), int)
        active = np.flatnonzero(lengths)
        position = starts[active]
        top = stack_bases[active]
        token = longest[starts[active]]
        while len(active):
            previous, backtrack = stacks[top], token == _NONE
            accepted = self.follows(previous, token) & ~backtrack
            transition = np.where(backtrack, previous, token)
            step = accepted.astype(int) - backtrack
            top = top + step
            position = position + step * self._length[transition]
            stacks[top[accepted]] = token[accepted]
            token = np.where(accepted, longest[position], self._shorter[transition])
            done = position == ends[active]
            if done.any():
                counts[active[done]] = top[done] - stack_bases[active[done]]
                active, position, top, token = np.array([active, position, top, token])[
                    :, ~done
                ]
        return stacks[concat_ranges(stack_bases + 1, counts)], counts

    def _longest_tokens(self, symbols: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return the longest matching token at each position, without crossing word boundaries."""
        longest = np.full(len(symbols) + 1, _NONE)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), int)
        for depth, (edges, node_tokens) in enumerate(self._trie):
            edge_keys = nodes * self._size + symbols[starts + depth]
            nodes = (
                pc.index_in(edge_keys, pa.array(edges))
                .fill_null(_NONE)
                .to_numpy()
                .astype(int)
            )
            is_token = (nodes != _NONE) & (node_tokens[nodes] != _NONE)
            longest[starts[is_token]] = node_tokens[nodes[is_token]]
            can_extend = (nodes != _NONE) & (starts + depth + 1 < word_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        if np.any(longest[:-1] == _NONE):
            raise ValueError("a word holds a symbol that is no token")
        return longest


def _add_gadgets(
    symbols: Sequence[int],
    merges: Sequence[Merge],
    labels: list[int],
    label_ends: list[int],
) -> tuple[list[array], set[int]]:
    """Apply the merges in order, returning the state after each token and the reachable tokens.

    A state is stored as the sorted bounds of the label ranges for which it has no transition.
    """
    state_after = [array("i")] * len(labels)
    reachable = set(symbols)
    for left, right, merged in merges:
        has_path = bisect_right(state_after[left], labels[right]) % 2 == 0
        if has_path and left in reachable and right in reachable:
            reachable.add(merged)
            state_after[merged] = state_after[right]
            # The range covers `right` and tokens from later merges that would copy its transitions.
            state_after[left] = _exclude_label_range(
                state_after[left], labels[right], label_ends[right]
            )
        label_ends[left] = labels[merged]
    return state_after, reachable


def _assign_preorder_labels(
    symbols: Sequence[int], merges: Sequence[Merge], size: int
) -> tuple[list, list]:
    """Label tokens in preorder: each token precedes the tokens that extend it, latest merge first.

    Returns the labels and the exclusive end of each token's label range.
    """
    subtree_sizes = [1] * size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    labels = [0] * size
    free_ends = [0] * size
    position = 0
    for token in symbols:
        labels[token], position = position, position + subtree_sizes[token]
        free_ends[token] = position
    for left, _, merged in merges:
        free_ends[merged] = free_ends[left]
        labels[merged] = free_ends[left] = free_ends[left] - subtree_sizes[merged]
    return labels, [start + count for start, count in zip(labels, subtree_sizes)]


def _exclude_label_range(bounds: array, start: int, end: int) -> array:
    """Return a copy of a state with the transitions for labels in ``[start, end)`` removed."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [start] * (lo % 2 == 0) + [end] * (hi % 2 == 0)
    return bounds[:lo] + array("i", new_bounds) + bounds[hi:]
