"""Small document rows invented for the tests, odd ones included."""

from __future__ import annotations

import random

WORDS = "ran mil tov pel dra sun kor vey lim tas bol nef gur hin zap wex".split()


def prose(seed: int, words: int) -> str:
    """Made-up words, broken into lines now and then."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice(WORDS) + ("\n" if rng.random() < 0.1 else " ") for _ in range(words)).strip()


def odd_documents() -> list[tuple]:
    """Copies, near copies, a shared passage, nulls, an empty and a very long text, repeated rows and ids."""
    base, shared = prose(1, 300), prose(2, 90)
    return [
        (1, base), (2, base), (3, base[:700] + " changed " + base[700:]), (4, prose(3, 50) + " " + shared + " " + prose(4, 60)),
        (5, shared + prose(5, 30)), (6, None), (7, ""), (8, "  \n "), (9, "Übermaß é\n!"), (10, prose(6, 9000)), (10, prose(7, 40)),
        (None, prose(8, 120)), (None, None), (11, "ab " * 400), (11, "ab " * 400), (12, prose(9, 200)),
    ]


def documents(spark, rows: list[tuple]):
    """A documents table with extra columns whose names the operators use themselves."""
    schema = "doc_id long, text string, row_key string, fingerprint int, shard string, size_class int, part int, _id int"
    return spark.createDataFrame([(*r, "x", 1, "y", 2, 3, None) for r in rows], schema)
