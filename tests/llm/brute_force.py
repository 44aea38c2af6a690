"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import combinations


def removed_spans(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", removal_mask)]
    return spans


def without(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def shingle_sets(texts: dict[int, str | None], n_words: int) -> dict[int, set[bytes]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + n_words]) for start in starts
        }
    return shingles


def jaccard_links(
    texts: dict[int, str | None], n_words: int, percent: int
) -> list[tuple[int, int, int, int]]:
    """Return both IDs and the intersection and union sizes for each pair that meets the Jaccard threshold."""
    shingles = shingle_sets(texts, n_words)
    pairs = [
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(texts), 2)
    ]
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= percent * union
    ]


def jaccard_components(
    texts: dict[int, str | None], n_words: int = 5, percent: int = 80
) -> dict[int, tuple[int, int]]:
    """Return the shingle count and connected component ID of each document."""
    shingles = shingle_sets(texts, n_words)
    component_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        smaller, larger = sorted((shingles[left_id], shingles[right_id]), key=len)
        if not smaller or 100 * len(smaller) < percent * len(larger):
            continue
        overlap = len(smaller & larger)
        if 100 * overlap >= percent * (len(smaller) + len(larger) - overlap):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in component_ids.items()
            }
    return {doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts}


def benchmark_hits(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, list[int], list[str]]:
    """Return the word count, the byte offsets of matched words and the IDs of the matching benchmark items."""

    def tokenize(raw_text: str | None) -> list[re.Match]:
        return list(
            re.finditer(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())
        )

    matches = tokenize(text)
    words = [match[0] for match in matches]
    hit_indices = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in tokenize(item_text)]
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_indices.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        [matches[i].start() for i in sorted(hit_indices)],
        sorted(map(str, item_ids - {None})),
    )


def importance_ranks(
    docs: list[tuple],
    target: list[str | None],
    percent: int,
    min_words: int,
    seed: int,
    max_words: int,
    n_buckets: int,
) -> list[tuple]:
    """Return ``doc_id, n_words, n_features, weight, score, rank`` for each ``(doc_id, text)``."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = (
            words[i : i + size]
            for size in range(1, max_words + 1)
            for i in range(len(words) - size + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    ratios = [
        (target_counts[i] + 1) * corpus_total / ((corpus_counts[i] + 1) * target_total)
        for i in range(n_buckets)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]

    rows = []
    for doc_id, text in docs:
        features = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        id_hash = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}")[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append(
            [
                doc_id,
                len(tokenize(text)),
                len(features),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = [row for row in rows if row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is not None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[5] = rank
    return list(map(tuple, rows))


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def merkle_leaf(*values) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof (its left and right siblings at every level)."""
    nodes, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def merkle_proofs(rows: list[tuple], arity: int) -> list[tuple]:
    """Return ``source, doc_id, leaf, subroot, root, proof`` for each ``(source, doc_id, leaf)``, in leaf order."""
    groups = {}
    for row in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        groups.setdefault(row[0], []).append(row)
    subtrees = [
        merkle_tree([leaf for *_, leaf in group], arity) for group in groups.values()
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (*row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups.values(), subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
