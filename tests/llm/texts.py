"""Invented words and texts for the tests."""

from __future__ import annotations

import random


def words(n: int, seed: int, vocabulary: int = 2000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}x" for _ in range(n)]


def text(n: int, seed: int) -> str:
    return " ".join(words(n, seed))
