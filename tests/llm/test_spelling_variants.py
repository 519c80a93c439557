"""Near words, forms and roots against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from normcraft.llm import spelling_variants
from tests.llm.cases import as_sorted, frame


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(words, min_letters):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= min_letters and c >= 2}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 10 * n[w] else None
    result = []
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        result.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return result


def _words(seed, letters, lengths, count):
    """Made-up words over few letters, so that many are near, some much more frequent."""
    rng = random.Random(seed)
    distinct = ["".join(rng.choice(letters) for _ in range(rng.choice(lengths))) for _ in range(count)]
    return [w for w in distinct for _ in range(rng.choice([1, 2, 3, 25, 260]))] + [None, ""]


@pytest.mark.parametrize("block", [65_536, 5])
@pytest.mark.parametrize(("letters", "lengths", "min_letters"), [("ab", range(1, 7), 1), ("aé", range(7, 10), 7), ("abc", [7, 8], 7)])
def test_variants_match_all_pairs(spark, monkeypatch, block, letters, lengths, min_letters):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling_variants, "_ENTRIES", 50)
    words = _words(block, letters, lengths, 150) + ["x" * 3000] * 2 + ["x" * 3001] * 2 + ["日本語日本語日本"] * 2
    table = spark.createDataFrame([(w,) for w in words], "word string")
    found = spelling_variants.group_variants(table, min_letters=min_letters).collect()
    assert as_sorted(found) == as_sorted(_expected(words, min_letters))


def test_forms_are_followed_to_the_root(spark):
    counts = {"colourful": 2000, "colourfull": 200, "colorfull": 20, "colorfulls": 2}
    words = [w for w, n in counts.items() for _ in range(n)]
    found = spelling_variants.group_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {r.word: r.root for r in found.collect()} == dict.fromkeys(counts, "colourful")


def test_words_are_runs_of_latin_letters(spark):
    docs = frame(spark, [(1, "ABCÀé1x-日Ÿz"), (2, None), (3, "12")])
    assert as_sorted(spelling_variants.words_of(docs).collect()) == as_sorted([(1, "abcÀé"), (1, "x"), (1, "z")])
    assert spelling_variants.group_variants(spelling_variants.words_of(docs)).count() == 0
