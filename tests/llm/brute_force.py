"""Brute-force reference implementations of the operators, for small inputs."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import groupby

import xxhash


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def mark_repeated_positions(sequences: list[Sequence], width: int) -> list[list[bool]]:
    """Return a mask per sequence of positions covered by a window repeated anywhere in the input."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [[False] * len(seq) for seq in sequences]
    for mask, seq_windows in zip(masks, windows):
        for i, window in enumerate(seq_windows):
            if counts[window] > 1:
                mask[i : i + width] = [True] * width
    return masks


def find_marked_spans(mask: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of marked positions."""
    runs = [
        list(run)
        for marked, run in groupby(range(len(mask)), mask.__getitem__)
        if marked
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def unmarked(sequence: Sequence, mask: list[bool]) -> list:
    """Return the elements that are not marked in `mask`."""
    return [element for element, marked in zip(sequence, mask) if not marked]


def compute_base_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words; flag failure."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated = sum(mark_repeated_positions([tuple(words)], 3)[0])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def fingerprint(text: str | None, width: int = 3) -> int:
    """Compute the unsigned SimHash of a text."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = [" ".join(words[i : i + width]) for i in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: set[int], radius: int
) -> set[frozenset[int]]:
    """Return connected components, linking fingerprints within Hamming distance `radius`."""
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other for other in unvisited if (member ^ other).bit_count() <= radius
            }
            unvisited -= neighbours
            component += neighbours
        components.add(frozenset(component))
    return components


def top_k_by_dot_product(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    """Return the top `k` (query id, rank, candidate id, score) per query, given (id, vector) rows."""
    results = []
    for query_id, query in queries:
        scores = [
            (-math.sumprod(query[: len(v)], v[: len(query)]), candidate_id)
            for candidate_id, v in candidates
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(top_k, 1)
        ]
    return results


class KneserNey:
    """Textbook recursive Kneser-Ney language model over word tuples."""

    def __init__(self, texts: list[str], order: int, min_count: int) -> None:
        self.known = {word for text in texts for word in self._words(text)}
        self.order, self._min_count = order, min_count
        top_order_ngrams = [ngram for text in texts for ngram in self._grams(text)]
        self._seen = Counter(
            ngram[start:] for ngram in top_order_ngrams for start in range(order)
        )
        counts = Counter(top_order_ngrams) + Counter(
            ngram[1:] for ngram in self._seen if len(ngram) > 1
        )
        self._followers = defaultdict(dict)
        for ngram, count in counts.items():
            self._followers[ngram[:-1]][ngram[-1]] = count
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        self.discounts = {
            n: self._discounts(*(counts_of_counts[n, count] for count in (1, 2, 3, 4)))
            for n in range(1, order + 1)
        }

    def probability(self, context: tuple, word: str) -> float:
        """Return P(word | context) for a context of any length."""
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 2)
        )
        counts = self._followers.get(context)
        discounts = self.discounts[len(context) + 1]
        if not counts:
            return backoff_prob
        discounted = {
            next_word: count - discounts[min(count, 3) - 1]
            for next_word, count in counts.items()
            if self._seen[(*context, next_word)] >= self._min_count
        }
        total = sum(counts.values())
        return (
            discounted.get(word, 0) + (total - sum(discounted.values())) * backoff_prob
        ) / total

    def perplexity(self, text: str | None) -> float | None:
        """Return per-word perplexity, counting the end-of-text token, or None without words."""
        ngrams = self._grams(text)
        log_probs = [
            math.log(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        ]
        return math.exp(-sum(log_probs) / len(ngrams)) if len(ngrams) > 1 else None

    def _grams(self, text: str | None) -> list[tuple]:
        words = self._words(text)
        padded = ("< start >",) * (self.order - 1) + (*words, "< end >")
        return [padded[i : i + self.order] for i in range(len(words) + 1)]

    @staticmethod
    def _words(text: str | None) -> list[str]:
        return [word.rstrip(",.;:").lower() for word in split_words(text)]

    @staticmethod
    def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple:
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            estimates = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
            if min(estimates) > 0:
                return estimates
        return 0.5, 1.0, 1.5
