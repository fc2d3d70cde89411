"""Small corpora that the tests build, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, size int"


def documents(spark, rows):
    """Documents from (doc_id, text, lang, source), with columns whose names could clash."""
    full = [(i, t, lang, s, None if t is None else len(t), "k", 1, 2) for i, t, lang, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(words))


ODD = [
    (900, None, None, None),
    (901, "", "en", "a"),
    (902, " \n\t\n", "en", None),
    (903, "word", None, "a"),
    (904, "çé 漢字 \U0001f600 ß", "xx", "b"),
    (905, prose(5, 30_000), "en", "a"),
    (906, prose(6, 80), "en", "b"),
    (906, prose(6, 80), "en", "b"),
    (906, prose(7, 80), "en", "b"),
]
