"""Made-up texts."""

from __future__ import annotations

import random

SYLLABLES = "an ber co da el fi go hu in jo ka lu me no ra so ti vu ça né ß".split()


def prose(seed: int, words: int) -> str:
    """Made-up words that repeat as little as those of real texts do."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))
