"""Invented texts for the tests: random syllables, copies, near copies and odd rows."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "su", "vor", "ne", "pil", "dos", "é", "ßa"]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """Rows of DOCS: prose, exact copies, copies with a changed word, and odd texts."""
    rng = random.Random(seed)
    texts = ["\n".join(sentence(rng, rng.randint(5, 60)) for _ in range(rng.randint(1, 5)))
             for _ in range(n)]
    for i in range(0, n // 3, 3):
        texts.append(texts[i])
        words = texts[i + 1].split(" ")
        words[len(words) // 2] = "other"
        texts.append(" ".join(words))
    texts += ["", None, " \n\t", "one", "one two", "ONE two", "!!!", "x" * 5000, "a b " * 4000, "\x00 \x1f z"]
    sources = ["web", "books", "code", None]
    return [(10 * i + 3, t, rng.choice(["en", "de", None]), rng.choice(sources), None if t is None else len(t))
            for i, t in enumerate(texts)]
