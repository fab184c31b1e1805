"""Unoptimized reference implementations of the text operators, used to compute expected results."""

import bisect
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def base_counts(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words),
    }


def compute_fingerprint(text, shingle_size=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority_bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(majority_bits) or "0", 2)


def find_hamming_pairs(values, max_distance):
    """Return all pairs of distinct 64-bit values that differ in at most ``max_distance`` bits."""
    distinct = sorted(set(values))
    unsigned = np.array([value % (1 << 64) for value in distinct], np.uint64)
    return {
        (distinct[j], distinct[i])
        for i in range(len(unsigned))
        for j in np.flatnonzero(
            np.bitwise_count(unsigned[:i] ^ unsigned[i]) <= max_distance
        )
    }


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_near_duplicates(texts):
    """Map each document ID to its fingerprint and cluster ID (the cluster's smallest document ID)."""
    fingerprints = {doc_id: compute_fingerprint(text) for doc_id, text in texts.items()}
    roots = connected_components(
        fingerprints.values(), find_hamming_pairs(fingerprints.values(), 2)
    )
    cluster_ids = {}
    for doc_id in sorted(fingerprints):
        cluster_ids.setdefault(roots[fingerprints[doc_id]], doc_id)
    return {doc_id: (fp, cluster_ids[roots[fp]]) for doc_id, fp in fingerprints.items()}


def _extract_digits(value):
    return [int(c) for c in value if c in "0123456789"]


def _is_valid_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def compute_token_targets(sizes, weights, epochs=3):
    """Allocate the total size by weight, redistributing until no source exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: Fraction(budget * w, sum(uncapped.values()))
            for source, w in uncapped.items()
        }
        newly_capped = {
            s: epochs * sizes[s]
            for s, target in targets.items()
            if target > epochs * sizes[s]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (capped | targets).items()
            }
        capped |= newly_capped


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def find_nearest_neighbours(vectors, query_id, k):
    """Return ``(distance, id)`` for the ``k`` nearest other vectors of the query's dimension."""
    query = np.array(vectors[query_id], np.float64)
    candidate_ids = [
        i
        for i, vector in vectors.items()
        if i != query_id and len(vector) == len(query)
    ]
    matrix = np.array([vectors[i] for i in candidate_ids], np.float64).reshape(
        -1, len(query)
    )
    return sorted(
        zip(np.sqrt(((matrix - query) ** 2).sum(axis=1)).tolist(), candidate_ids)
    )[:k]
