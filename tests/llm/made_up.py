"""Synthetic text generators for tests."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ré", "sa", "tü", "vo", "zi", "an", "or"]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split()
    for word in words(seed, n_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def make_templated_page(seed: int) -> str:
    """Generate a page from a fixed 300-word template in which every tenth word takes one of two values."""
    rng = random.Random(seed)
    return " ".join(
        word if i % 10 != 5 else f"{word}{rng.randrange(2)}"
        for i, word in enumerate(words(0, 300))
    )
