"""Made-up prose for tests of text operators."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))
