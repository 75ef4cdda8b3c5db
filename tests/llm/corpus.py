"""Synthetic text generators for tests."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "ver", "o", "pli", "dun", "é", "th"]


def words(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(num_words, seed, syllables))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with new ones."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.getrandbits(40)}"
    return " ".join(tokens)
