"""Brute-force reference implementations for the deduplication tests."""

import re
from collections import defaultdict
from itertools import combinations


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def near_duplicate_clusters(rows, width, threshold_percent):
    """Cluster (ID, text) rows with unique IDs into (ID, shingle count, min ID in cluster, kept)."""
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }:
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b]):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(sets[i]), min(clusters[i]), i == min(clusters[i])) for i in sets
    )


def removed_spans(rows, window_size):
    """For each (ID, text) row, yield the byte spans covered by windows also in a lower-ID document."""
    rows = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_doc_ids = {}
    for doc_id, data in sorted(rows, reverse=True):
        min_doc_ids.update(
            (data[i : i + window_size], doc_id)
            for i in range(len(data) - window_size + 1)
        )
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if min_doc_ids[data[i : i + window_size]] < doc_id:
                mask[i : i + window_size] = b"x" * window_size
        yield [match.span() for match in re.finditer(b"x+", mask)]


def bytes_outside(text, spans):
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)
