"""Small tables made up for the tests, with the odd rows every operator must
take: nulls, empty texts, repeated rows, ties and clashing columns."""

from __future__ import annotations

import random

WORDS = "ba bo bi ka ko ki ma mo mi ra ro ri ta to ti".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def documents(seed: int, n: int = 60, words: int = 60) -> list[tuple[int | None, str | None]]:
    """Made-up texts; some copy an earlier one, wholly or but for a word."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        if i > 5 and rng.random() < 0.35:
            text = rng.choice([t for _, t in rows if t])
            if rng.random() < 0.6:
                parts = text.split(" ")
                parts[rng.randrange(len(parts))] = "zu"
                text = " ".join(parts)
        else:
            text = "\n".join(sentence(rng, rng.randrange(3, 15)) for _ in range(rng.randrange(1, 1 + words // 8)))
        rows.append((i * 3 + 1, text))
    odd = [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "Ba"), (1004, "BA kO"), (1005, "é\0x É ü"),
           (1006, None), (None, "no key here at all")]
    return rows + odd
