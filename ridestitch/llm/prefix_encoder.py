"""Byte-pair encoding in linear time, by dynamic programming over the prefixes of a word.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding the pair's bytes yields the same pair (Berglund and van der Merwe, 2023). Each prefix
therefore has a unique last token: the suffix match that is compatible with the last token of the
preceding prefix.
"""

from collections.abc import Callable

import numpy as np

from ridestitch.llm.arrays import sizes_to_bounds
from ridestitch.llm.words import dictionary_encode

_NO_TOKEN = _UNMERGED = -1
_MAX_CACHE_SIZE = 1 << 19
_MIN_VECTORIZED_SIZE = 50


class SuffixAutomaton:
    """Aho-Corasick automaton that finds the tokens ending at each byte of the input.

    A state represents the longest input suffix that is a prefix of some token (Aho and Corasick,
    1975). The initial state is 0. To enumerate matches, start at `longest[state]` and follow
    `shorter[token]`.
    """

    def __init__(self, tokens: dict[bytes, int]) -> None:
        self._texts = sorted(
            {token[:size] for token in tokens for size in range(len(token) + 1)}
        )
        self._states = {text: state for state, text in enumerate(self._texts)}
        tokens = tokens | {b"": _NO_TOKEN}
        self.longest = np.array(
            [_lookup_longest_suffix(tokens, text) for text in self._texts]
        )
        self.shorter = np.empty(max(tokens.values()) + 2, int)
        self.shorter[list(tokens.values())] = [
            _lookup_longest_suffix(tokens, t[1:]) for t in tokens
        ]

    def step(self, state: int, byte: int) -> int:
        """Return the next state after consuming `byte`."""
        return _lookup_longest_suffix(self._states, self._texts[state] + bytes([byte]))


class _MemoizedFunction(dict):
    """Memoizes a function of two integers in a size-bounded cache."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function

    def __call__(self, left: int, right: int) -> int:
        return self[left << 32 | right]

    def __missing__(self, key: int) -> int:
        if len(self) == _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self._function(*divmod(key, 1 << 32)))

    def each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply the function element-wise, looking up each distinct pair only once."""
        indices, unique_keys = dictionary_encode(left.astype(np.int64) << 32 | right)
        return np.fromiter(map(self.__getitem__, unique_keys.to_numpy().tolist()), int)[
            indices
        ]


class PrefixEncoder:
    """BPE word encoder. The vocabulary must contain a token for every input byte."""

    def __init__(
        self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]
    ) -> None:
        self._ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._made_at = {
            token: _UNMERGED for text, token in vocabulary.items() if len(text) == 1
        }
        known_tokens = set(self._made_at)
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            if not known_tokens.issuperset(pair):
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            known_tokens.add(token)
            # A merge is unreachable if earlier merges always tokenize its bytes differently.
            if (
                pair[0] in self._made_at
                and pair[1] in self._made_at
                and self._compatible(*pair)
            ):
                self._ranks[pair], self._parts[token], self._made_at[token] = (
                    rank,
                    pair,
                    rank,
                )
        reachable = {
            text: token for text, token in vocabulary.items() if token in self._made_at
        }
        self._suffixes = SuffixAutomaton(reachable)
        self._sizes = np.zeros(max(reachable.values()) + 1, np.int32)
        self._sizes[list(reachable.values())] = list(map(len, reachable))
        self._step = _MemoizedFunction(self._suffixes.step)
        self._fits = _MemoizedFunction(self._compatible)

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the BPE token ids and each word's offsets into them. Words must be non-empty.

        Backtracks from the end of each word, using the last token's length as a backpointer.
        """
        last_tokens = self._last_tokens(data, bounds)
        is_token_end = np.zeros(len(data), dtype=bool)
        starts, positions = bounds[:-1], bounds[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return last_tokens[is_token_end], sizes_to_bounds(is_token_end)[bounds]

    def _last_tokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Build the DP table of each prefix's last token, vectorized across words by length."""
        table = np.empty(len(data), np.int32)
        positions = bounds[:-1]
        ends = bounds[1:]
        states = np.zeros(len(bounds) - 1, int)
        length = 1
        while len(positions) > _MIN_VECTORIZED_SIZE:
            states = self._step.each(states, data[positions])
            pending = positions
            matches = self._suffixes.longest[states]
            while len(pending):
                table[pending] = matches
                non_initial = np.flatnonzero(self._sizes[matches] < length)
                pending = pending[non_initial]
                matches = matches[non_initial]
                prev_tokens = table[pending - self._sizes[matches]]
                rejected = np.flatnonzero(self._fits.each(prev_tokens, matches) == 0)
                pending = pending[rejected]
                matches = self._suffixes.shorter[matches[rejected]]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            length += 1
        for pos, end, state in zip(positions, ends, states.tolist()):
            start = pos - length + 1
            table[start:end] = self._finish(
                table[start:pos].tolist(), state, data[pos:end]
            )
        return table

    def _finish(self, table: list[int], state: int, remaining: np.ndarray) -> list[int]:
        """Complete one word's DP table with a scalar loop, once too few remain to vectorize."""
        size = self._sizes.item
        for byte in remaining.tobytes():
            state = self._step(state, byte)
            match = self._suffixes.longest.item(state)
            while size(match) <= len(table) and not self._fits(
                table[-size(match)], match
            ):
                match = self._suffixes.shorter.item(match)
            table.append(match)
        return table

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same pair.

        Undoes the merges at the token boundary in reverse rank order, checking that no merge across
        the boundary would have applied first. For equal ranks, the leftmost merge takes priority.
        """
        token_ranks = self._made_at
        parts = self._parts
        merge_ranks = self._ranks
        rank_limit = float("inf")
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = parts[left][1]
            elif token_ranks[right] > _UNMERGED:
                rank_limit = token_ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


def _lookup_longest_suffix(mapping: dict[bytes, int], text: bytes) -> int:
    while text not in mapping:
        text = text[1:]
    return mapping[text]
