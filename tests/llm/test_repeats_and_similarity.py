"""Repeated passages and similar texts against brute force."""

from collections import Counter

import numpy as np
import pytest

from normcraft.llm import repeated_passages, similarity_join
from normcraft.llm.words import split_words
from tests.llm.cases import WORD, as_sorted, frame, rows


def _without_repeats(made, size=repeated_passages.WINDOW):
    texts = [(i, WORD.findall(text or "")) for i, text in made]
    runs = Counter(tuple(w[k:k + size]) for _, w in texts for k in range(len(w) - size + 1))
    result = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - size + 1) if runs[tuple(words[k:k + size])] > 1 for j in range(size)}
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


@pytest.mark.parametrize("subtree", [5000, 2])
def test_repeats_are_removed_exactly(spark, monkeypatch, subtree):
    monkeypatch.setattr(repeated_passages, "SUBTREE_STRETCHES", subtree)
    made = [r for r in rows(2, 200) if r[1] is None or len(r[1]) < 60_000]
    found = repeated_passages.remove_repeats(frame(spark, made)).collect()
    assert as_sorted(found) == as_sorted(_without_repeats(made))


def test_maximal_repeats_match_all_pairs(monkeypatch):
    monkeypatch.setattr(repeated_passages, "WINDOW", 3)
    rng = np.random.default_rng(2)
    for _ in range(200):
        lists = [rng.integers(0, 3, rng.integers(0, 12)).tolist() for _ in range(rng.integers(1, 6))]
        starts = [(i, k) for i, words in enumerate(lists) for k in range(len(words))]

        def common(a, b):
            pairs = zip(lists[a[0]][a[1]:], lists[b[0]][b[1]:])
            return next((n for n, (x, y) in enumerate(pairs) if x != y), min(len(lists[i]) - k for i, k in (a, b)))

        length = {a: max((common(a, b) for b in starts if b != a), default=0) for a in starts}
        expected = {a: n for a, n in length.items() if n >= 3 and length.get((a[0], a[1] - 1), 0) <= n}
        bounds = np.cumsum([0, *map(len, lists)])
        at, found = repeated_passages.maximal_repeats(np.array(sum(lists, []), np.int64), bounds)
        owner = np.searchsorted(bounds, at, "right") - 1
        assert {(i, p - bounds[i]): n for i, p, n in zip(owner.tolist(), at.tolist(), found.tolist())} == expected


@pytest.mark.parametrize("subtree", [5000, 0])
def test_texts_with_a_running_number_are_not_repeats(spark, monkeypatch, subtree):
    monkeypatch.setattr(repeated_passages, "SUBTREE_STRETCHES", subtree)
    # Numbers whose fingerprints are alike in half of their bits, in an otherwise equal text.
    import pyarrow as pa

    numbers = [str(n) for n in range(400_000)]
    prints = split_words(pa.array([" ".join(numbers)])).prints
    made = []
    for half in (prints >> np.uint64(32), prints & np.uint64(2**32 - 1)):
        _, first, count = np.unique(half, return_index=True, return_counts=True)
        i = int(first[count > 1][0])
        j = int(np.flatnonzero(half == half[i])[1])
        shared = [f"w{len(made)}x{k}" for k in range(50)]
        made += [(len(made) + k, " ".join([*shared[:25], numbers[n], *shared[25:]])) for k, n in enumerate((i, j))]
    made += [(10 + k, " ".join([*(f"s{i}" for i in range(25)), number, *(f"t{i}" for i in range(25))])) for k, number in enumerate(("108686", "295969"))]
    assert all(r.n_removed == 0 for r in repeated_passages.remove_repeats(frame(spark, made)).collect())


def test_patterned_words_and_texts_differ():
    import pyarrow as pa

    for length in (8, 64, 1024, 2048, 4096):
        bits = [bin(i).count("1") % 2 for i in range(length)]  # sequences that cancel out in sums of powers
        one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
        assert len(set(split_words(pa.array([f"{one} {other}"])).prints.tolist())) == 2
        texts = split_words(pa.array([" ".join(one), " ".join(other)]))
        assert len(set(similarity_join._text_keys(texts).tolist())) == 2


def _similar(made, threshold=0.8):
    sets = []
    for _, text in made:
        words = WORD.findall(text or "")
        size = min(5, len(words))
        sets.append({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set())
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(made)))
    while (new := [min([label[i], *(label[j] for j in links[i])]) for i in range(len(made))]) != label:
        label = new
    ids: dict[int, list] = {}
    for i, group in enumerate(label):
        ids.setdefault(group, []).append(made[i][0])
    return [(made[i][0], min((x for x in ids[label[i]] if x is not None), default=None), len(links[i])) for i in range(len(made))]


def _near_copies():
    made = rows(3, 120)
    edited = [(2000 + i, (text or "").replace("x", "y", 1)) for i, (_, text) in enumerate(made[:100])]
    return made + edited


@pytest.mark.parametrize("block", [256, 7])
def test_similar_texts_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", block)
    made = _near_copies()
    found = similarity_join.find_similar(frame(spark, made)).select("doc_id", "class_id", "n_links").collect()
    assert as_sorted(found) == as_sorted(_similar(made))


def test_one_document_of_each_class_stays(spark):
    made = [(i, text) for i, (_, text) in enumerate(_near_copies())]
    made += made[:5]
    docs = frame(spark, made)
    kept = similarity_join.keep_one(docs)
    assert kept.columns == docs.columns
    blank = {i for i, text in made if not WORD.search(text or "")}
    classes = {c for i, c, _ in _similar(made) if i not in blank}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(classes | blank)


def test_depth_is_shortened_until_recall_is_met():
    depth = similarity_join.matched_depth(0.8, 0.999, trees=20, depth=8)
    assert 1 - (1 - 0.8**depth) ** 20 >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** 20


def test_empty_tables(spark):
    assert repeated_passages.remove_repeats(frame(spark, [])).count() == 0
    assert similarity_join.find_similar(frame(spark, [])).count() == 0
