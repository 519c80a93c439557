"""Small made-up tables for the corpus operators, odd rows included."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: missing, empty, blank, control characters, other scripts, one very long.
ODD_TEXTS = [None, "", " \n\t ", "one", "a\x0bb\x0cc\rd", "naïve Größe 日本語 🙂 text", "x" * 50_000, "word " * 30_000]


def passages(seed: int, count: int, vocabulary: int = 40, length: int = 200) -> list[list[str]]:
    """Made-up word sequences to build texts from."""
    rng = random.Random(seed)
    return [[f"w{rng.randint(0, vocabulary)}" for _ in range(length)] for _ in range(count)]


def rows(seed: int, count: int) -> list[tuple[int | None, str | None]]:
    """Made-up documents that share passages, with odd texts, null ids and repeated rows."""
    rng, shared, made = random.Random(seed), passages(seed, 6), []
    for i in range(count):
        words: list[str] = []
        for _ in range(rng.randint(0, 3)):
            source, at = rng.choice(shared), rng.randint(0, 199)
            words += source[at:at + rng.randint(1, 90)] + [rng.choice("xyz") for _ in range(rng.randint(0, 30))]
        made.append((i if i % 13 else None, " ".join(words)))
    made += [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)]
    return made + made[:20]


def frame(spark, pairs, schema="doc_id long, text string"):
    """The pairs as a table with extra columns whose names the operators use themselves."""
    from pyspark.sql import functions as F

    clashing = ("row", "key", "spans", "part", "text_key", "row_key", "size", "words", "items", "score")
    return spark.createDataFrame(pairs, schema).select("*", *[F.lit(None).cast("string").alias(c) for c in clashing])


def as_sorted(found) -> list[tuple]:
    return sorted((tuple(r) for r in found), key=str)
