"""Small corpora made up for these tests: random words with copies, edits and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, part string, version int, fp string"
SYLLABLES = ["ba", "ko", "ri", "tu", "len", "mos", "ya", "pel", "dro", "hin", "sa", "qu"]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def corpus(seed: int = 1, size: int = 60) -> list[tuple]:
    """Documents (with columns whose names operators also use): copies, shared passages, NULLs, a long text, a repeated row."""
    rng = random.Random(seed)
    passage, texts = words(rng, 30), []
    for i in range(size):
        text = words(rng, rng.choice([1, 3, 12, 60, 200]))
        if i % 5 == 1:
            text = texts[-1] or ""
        if i % 7 == 2:
            text = f"{text} {passage} {words(rng, 5)}"
        if i % 11 == 3:
            text = f"{texts[-1]} Más, año ÉTÉ."
        texts.append(text)
    texts += [None, "", " \n ", words(rng, 6000), "zz" * 400, "zz" * 300]
    rows = [(i * 3 % 101, t, "xx", [None, "a", "b", "c"][i % 4], 0, "s", "p", i, "f") for i, t in enumerate(texts)]
    return [*rows, rows[4]]
