"""Brute-force reference implementations of the operators."""

import struct
import zlib
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from slatecraft.llm.tokenizing import resolve_vocabulary_path


@cache
def whole_text_encoder(name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids):
    return zlib.crc32(as_bytes(token_ids))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_groups(texts, threshold_percent):
    """Map each text's index to its near-duplicate component, using shingle Jaccard similarity."""
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]
    edges = [
        (i, j)
        for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    return components(range(len(texts)), edges)


def remove_duplicate_spans(texts, window):
    """Return each text's words, removing n-grams of length `window` seen in an earlier text."""
    seen_ngrams, deduplicated = set(), []
    for words in ((text or "").encode().split() for text in texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for j in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
        seen_ngrams.update(ngrams)
    return deduplicated


def best_fit_loads(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)
