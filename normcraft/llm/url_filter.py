"""URL filter: domain rules first, then a weighted vocabulary.

Host rules settle the pages they fit. Every other URL is scanned once by an
Aho-Corasick automaton that holds the whole vocabulary; a term counts where no letter
or digit touches it. One strict term rejects a page, soft terms only when enough
different ones meet.

Defined cases: a null URL or one without ``://`` has an empty host and path and, with
no term in it, is allowed. Repeated rows are judged alike. In a vocabulary table a
repeated term counts with its largest weight, and terms or weights that are missing,
blank or not positive are left out. Only the id and the URL are
read from the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normcraft.llm.expressions import ascii_lower

# Terms of adult, gambling, advertising and scam addresses. A strict term weighs as
# much as the limit, a soft one half of it.
STRICT_TERMS = ("adult", "porn", "porno", "xxx", "hentai", "camgirls", "escorts", "casino", "malware", "phishing", "spam", "warez")
SOFT_TERMS = (
    "ads", "adserver", "bet", "bets", "betting", "bonus", "cheap", "crack", "dating", "deal", "free", "jackpot", "keygen",
    "loan", "loans", "lottery", "pills", "poker", "popup", "sex", "slots", "torrent", "track", "tracker", "viagra", "win",
)
VOCABULARY = {**dict.fromkeys(STRICT_TERMS, 2), **dict.fromkeys(SOFT_TERMS, 1)}
REJECT_AT = 2
MOST_TERMS = 500_000

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rule_fits(rule: str, host: Column, path: Column) -> Column:
    domain, slash, prefix = rule.partition("/")
    return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)


def match_rule(rules: tuple[tuple[str, str], ...], host: Column, path: Column) -> Column:
    """Struct of the longest fitting rule and its verdict, or null."""
    ordered = sorted(rules, key=lambda r: (len(r[0]), r[0]))  # the longest is asked first
    return reduce(
        lambda other, r: F.when(
            _rule_fits(r[0], host, path), F.struct(F.lit(r[0]).alias("rule"), F.lit(r[1]).alias("verdict"))
        ).otherwise(other),
        ordered,
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )


def read_vocabulary(terms: DataFrame, most_terms: int = MOST_TERMS) -> dict[str, int]:
    """Vocabulary from a table of ``term`` and ``weight``, in any letter case.

    Every task holds the whole vocabulary, so a table of more than ``most_terms`` distinct
    terms is refused.
    """
    term = F.lower(F.trim("term"))
    found = terms.select(term.alias("term"), F.col("weight").cast("int").alias("weight")).filter("term <> '' and weight > 0")
    rows = found.groupBy("term").agg(F.max("weight").alias("weight")).limit(most_terms + 1).collect()
    if len(rows) > most_terms:
        raise ValueError(f"the vocabulary has more than {most_terms} terms")
    return {r.term: r.weight for r in rows}


def term_weight(vocabulary: dict[str, int]):
    """Pandas UDF: summed weight of the distinct vocabulary terms in each URL."""

    @F.pandas_udf("int")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        terms = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            terms.add_word(term, (term, weight))
        terms.make_automaton()

        def weight_of(url: str | None) -> int:
            if not url or not vocabulary:
                return 0
            text, found = url.lower(), {}
            for end, (term, weight) in terms.iter(text):
                before, after = text[end - len(term):end - len(term) + 1], text[end + 1:end + 2]
                if end - len(term) < 0:
                    before = ""
                if not before.isalnum() and not after.isalnum():
                    found[term] = weight
            return sum(found.values())

        for urls in batches:
            yield urls.map(weight_of).astype("int32")

    return weigh


def judge(
    pages: DataFrame,
    rules: tuple[tuple[str, str], ...] = RULES,
    vocabulary: dict[str, int] = VOCABULARY,
    reject_at: int = REJECT_AT,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Host, path, fitting rule, vocabulary weight and verdict of every URL."""
    host, path = host_and_path(F.col(url_col))
    split = pages.select(
        F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"),
        term_weight(vocabulary)(F.col(url_col)).alias("term_weight"),
    )
    ruled = split.withColumn("r", match_rule(rules, F.col("host"), F.col("path")))
    by_terms = F.when(F.col("term_weight") >= reject_at, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce(F.col("r.verdict"), by_terms).alias("verdict"), "term_weight",
    )
