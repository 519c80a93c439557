"""Quality rules and URL filter against plain Python."""

import random
import re
from collections import Counter

import pytest

from normcraft.llm import quality_rules, url_filter
from tests.llm.cases import WORD, as_sorted, frame, rows


def _measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_a_plain_count(spark):
    made = rows(1, 150) + [(1, "# a\nb b b\n\n# a\n"), (2, "a b c a b c d")]
    found = quality_rules.judge(frame(spark, made)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert as_sorted(found.collect()) == as_sorted([(i, *_measures(text)) for i, text in made])


def test_prose_stays_and_junk_goes(spark):
    prose = " ".join(f"the {w} of {w}ing was in a {w}er" for w in "stone river garden window market letter summer".split() * 2)
    junk = " ".join(f"BUY{i}$$$ NOW{i}###" for i in range(60))
    kept = {r.doc_id: (r.kept, r.broken_rules) for r in quality_rules.judge(frame(spark, [(1, prose), (2, junk)])).collect()}
    assert kept[1][0] or kept[1][1] == []
    assert not kept[2][0] and "symbols" in kept[2][1]


def test_url_rules_and_terms(spark):
    cases = [
        ("http://a.EXAMPLE.net/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://x.net/#f", "x.net", "/", "net/", "block"),
        ("http://x.net", "x.net", "", None, "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("https://example.com/de/adult", "example.com", "/de/adult", "example.com/de/", "block"),
        ("https://x.org/fr/casino", "x.org", "/fr/casino", "org/fr/", "allow"),
        ("https://my-casino.com/", "my-casino.com", "/", None, "block"),
        ("https://casinotown.com/", "casinotown.com", "/", None, "allow"),
        ("https://free-free.com/free", "free-free.com", "/free", None, "allow"),
        ("https://free-bets.com/", "free-bets.com", "/", None, "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "extra") for i, c in enumerate(cases)], "page_id long, url string, host string")
    found = url_filter.judge(pages).select("page_id", "host", "path", "rule", "verdict").collect()
    assert as_sorted(found) == as_sorted([(i, *c[1:]) for i, c in enumerate(cases)])


def test_vocabulary_table_agrees_with_a_search_term_by_term(spark):
    rng = random.Random(12)
    listed = [("Alpha", 2), ("alpha", 1), (" beta ", 1), ("be", 1), ("a-b", 1), ("gam", 1), ("größe", 2), (None, 2), ("", 2), ("x", None), ("y", 0)]
    vocabulary = url_filter.read_vocabulary(spark.createDataFrame(listed, "term string, weight int"))
    assert vocabulary == {"alpha": 2, "beta": 1, "be": 1, "a-b": 1, "gam": 1, "größe": 2}
    parts = ["alpha", "BETA", "be", "a", "b", "-", "/", ".", "gam", "ma", "1", "größe", "é", "?", "x", "y"]
    urls = ["https://h.com/" + "".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(600)] + ["gam be", "gam", None]

    def weight(url):
        return sum(w for t, w in vocabulary.items() if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", (url or "").lower()))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.term_weight, r.verdict) for r in url_filter.judge(pages, rules=(), vocabulary=vocabulary).collect()}
    assert found == {i: (weight(u), "block" if weight(u) >= 2 else "allow") for i, u in enumerate(urls)}
    assert {r.term_weight for r in url_filter.judge(pages, vocabulary={}).collect()} == {0}
    with pytest.raises(ValueError, match="more than 2 terms"):
        url_filter.read_vocabulary(spark.createDataFrame(listed, "term string, weight int"), most_terms=2)


def test_empty_tables(spark):
    assert quality_rules.judge(frame(spark, [])).count() == 0
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
