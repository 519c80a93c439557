"""Heuristic quality rules evaluated as one projection.

A table of thresholds over text measures (lengths, symbols, stop words, lines,
repetition) is compiled into ordinary column expressions, so a corpus is judged in a
single scan without a shuffle and without Python on the executors.

Defined cases: a null text counts as empty; an empty text has zero in every measure
and fails the base checks. Repeated rows are judged alike. Columns of the input other
than the id and the text are not read, so their names cannot clash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normcraft.llm.expressions import let

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of the corpus languages.
STOP_WORDS = {
    "en": "the of and to in is that it for was on are with as by be this have from or at not an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se il elle ou",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como o esta",
}


@dataclass(frozen=True)
class Rule:
    """A text passes when the measure lies between the two bounds, both included."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    Rule("word_length", "mean_word_length", at_least=2.5, at_most=12.0),
    Rule("symbols", "symbols_per_word", at_most=0.1),
    Rule("stop_words", "stop_word_share", at_least=0.05),
    Rule("repeated_lines", "dup_line_share", at_most=0.3),
    Rule("ellipsis_lines", "ellipsis_line_share", at_most=0.3),
    Rule("bullet_lines", "bullet_line_share", at_most=0.9),
)
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Window fingerprints are sorted with their positions, so equal ones are neighbours;
    the covered words follow from the gaps between the positions found.
    """
    count = F.size(words)
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(count - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")),
    )

    def twice(ordered: Column) -> Column:
        marked = F.transform(
            ordered,
            lambda x, i: F.when(
                (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]), x["at"]
            ),
        )
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    def covered(starts: Column) -> Column:
        spans = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(let(F.sort_array(windows), twice), covered)


def _counts(text: Column) -> Column:
    stop_words = sorted({w for words in STOP_WORDS.values() for w in words.split()})

    def measure(words: Column, lines: Column) -> Column:
        def share_of_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))).alias("n_stop_words"),
            F.size(lines).alias("n_lines"),
            share_of_lines(r"(\.\.\.|…)\s*$").alias("n_ellipsis_lines"),
            share_of_lines(r"^\s*[-*•]\s").alias("n_bullet_lines"),
        )

    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words, lambda w: let(lines, lambda li: measure(w, li)))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _broken(rule: Rule) -> Column:
    value, tests = F.col(rule.measure), []
    if rule.at_least is not None:
        tests.append(value < rule.at_least)
    if rule.at_most is not None:
        tests.append(value > rule.at_most)
    return F.when(tests[0] if len(tests) == 1 else tests[0] | tests[1], F.lit(rule.name))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, base verdict, broken rules and final verdict of every text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("doc_id"), _counts(text).alias("m")).select("doc_id", "m.*")
    measured = counted.select(
        "*",
        _share("word_chars", "n_words").alias("mean_word_length"),
        _share("n_symbols", "n_words").alias("symbols_per_word"),
        _share("n_stop_words", "n_words").alias("stop_word_share"),
        _share("n_dup_lines", "n_lines").alias("dup_line_share"),
        _share("n_ellipsis_lines", "n_lines").alias("ellipsis_line_share"),
        _share("n_bullet_lines", "n_lines").alias("bullet_line_share"),
        (
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
    )
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.array_compact(F.array(*[_broken(r) for r in rules])).alias("broken_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
