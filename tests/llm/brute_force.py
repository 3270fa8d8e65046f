"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def remove_repeated_substrings(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove repeated ``window``-byte substrings and return the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window] for text in encoded for i in range(len(text) - window + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def find_components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold: float
) -> set[tuple]:
    """Cluster by all-pairs Jaccard similarity and return (doc ID, shingle count, component ID, keep flag) tuples."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def meets_threshold(left: set, right: set) -> bool:
        if (
            not left
            or min(len(left), len(right)) * denominator
            < max(len(left), len(right)) * numerator
        ):
            return False
        overlap = len(left & right)
        return overlap * denominator >= (len(left) + len(right) - overlap) * numerator

    roots = find_components(
        list(shingles),
        [
            pair
            for pair in combinations(shingles, 2)
            if meets_threshold(*map(shingles.get, pair))
        ],
    )
    return {
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def build_ngram_profile(text: str, size: int) -> list[str]:
    """Return the ``size`` most frequent character n-grams of the space-padded words."""
    words = (
        f" {''.join(chars)} "
        for is_word, chars in groupby(text.lower(), str.isalpha)
        if is_word
    )
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def compute_capped_targets(
    sizes: list[int], weights: list[float], budget: float, max_epochs: int
) -> list[float]:
    """Allocate the budget by weight, redistributing any excess over a source's epoch cap (water-filling)."""
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        level = (
            (budget - sum(max_epochs * sizes[source] for source in capped))
            / uncapped_weight
            if uncapped_weight
            else 0
        )
        newly_capped = {
            source
            for source, weight in enumerate(weights)
            if level * weight > max_epochs * sizes[source]
        } - capped
        if not newly_capped:
            return [
                max_epochs * size if i in capped else level * weights[i]
                for i, size in enumerate(sizes)
            ]
        capped |= newly_capped


def apportion_seats(
    targets: list[float], capacities: list[int], n_blocks: int
) -> list[int]:
    """Allocate blocks one at a time by Sainte-Lague apportionment and return the source index of each block."""
    allocated, assignments = [0] * len(targets), []
    for _ in range(n_blocks):
        candidates = (
            source
            for source in range(len(targets))
            if allocated[source] < capacities[source]
        )
        assignments.append(
            max(
                candidates,
                key=lambda source: (
                    targets[source] / (2 * allocated[source] + 1),
                    -source,
                ),
            )
        )
        allocated[assignments[-1]] += 1
    return assignments
