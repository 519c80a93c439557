"""Personal data found by expanding from anchors.

One Aho-Corasick automaton marks the places where personal data can be: at-signs, plus
signs, digits, address schemes and words that announce an identifier. A small parser
for each anchor then finds the exact boundaries and validates what it read, so text
without anchors costs one pass and long runs of letters or digits stay linear.

Kinds, in output order: ``email``, ``ip`` (parts up to 255), ``card`` (16 to 19 digits
with a valid Luhn sum), ``phone`` (international, 8 to 15 digits), ``account``
(passwords, tokens, access keys, IBANs) and ``address`` (web addresses that name a
person or carry a login).

Defined cases: a null or empty text has no spans and redacts to itself. Spans count code
points with an exclusive end. Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "address")
SPAN_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())
    ])
)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ASSIGNED = re.compile(r"[\"']?\s{0,3}(?:[=:]|\bis\b)\s{0,3}[\"']?([A-Za-z0-9_+/.-]{8,})")
ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
IBAN = re.compile(r"[\s:]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{1,4}){3,8})(?![A-Za-z0-9])")
WEB = re.compile(r"(?:[^\s/@\"'<>]+@)?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:/[^\s\"'<>]*)?")
PERSONAL_PATH = re.compile(r"/(?:~|@|u/|users?/|profiles?/|people/)[^/\s]")

SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey", "access_key", "account")


def luhn(digits: str) -> bool:
    """Whether a digit string carries a valid Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _anchors():
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for word, kind in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("AKIA", "key"), ("IBAN", "iban")):
        anchors.add_word(word, (kind, len(word)))
    for cue in SECRET_CUES:
        for spelling in (cue, cue.capitalize(), cue.upper()):
            anchors.add_word(spelling, ("secret", len(spelling)))
    anchors.make_automaton()
    return anchors


def _email(text: str, at: int, floor: int) -> tuple[int, int] | None:
    start = at
    while start > floor and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def _ips(text: str, numbers: re.Match) -> Iterator[tuple[int, int]]:
    """Groups of four dotted numbers, taken from the left."""
    start, parts = numbers.start(), numbers.group().split(".")
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        end = start + sum(map(len, four)) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
            yield start, end
        start = end + 1


def _valid_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def find_spans(anchors, text: str) -> list[tuple[str, int, int]]:
    """All spans of a text, by kind in the order of KINDS, then by start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_end = numbers_end = card_end = 0
    for last, (anchor, length) in anchors.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= numbers_end:
                numbers = NUMBERS.match(text, at)
                numbers_end = numbers.end()
                found["ip"].extend(_ips(text, numbers))
            if at >= card_end:
                run = CARD.match(text, at)
                card_end = run.end() if run else at + 1
                digits = run.group().replace(" ", "").replace("-", "") if run else ""
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(run.span())
        elif anchor == "at":
            if span := _email(text, at, email_end):
                email_end = span[1]
                found["email"].append(span)
        elif anchor == "plus":
            phone = PHONE.match(text, at)
            if phone and 8 <= sum(c.isdigit() for c in phone.group()) <= 15:
                found["phone"].append(phone.span())
        elif anchor == "secret":
            value = ASSIGNED.match(text, last + 1)
            if value and any(c.isdigit() for c in value[1]):
                found["account"].append(value.span(1))
        elif anchor == "key":
            key = ACCESS_KEY.match(text, last + 1)
            if key and not text[at - 1:at].isalnum():
                found["account"].append((at, key.end()))
        elif anchor == "iban":
            number = IBAN.match(text, last + 1)
            if number and _valid_iban(number[1]):
                found["account"].append(number.span(1))
        elif anchor == "scheme":
            web = WEB.match(text, last + 1)
            if web and ("@" in web.group().partition("/")[0] or PERSONAL_PATH.search(web.group())):
                start = at
                while start > 0 and text[start - 1].isalpha() and text[start - 1].isascii():
                    start -= 1
                found["address"].append((start, web.end()))
    return [(kind, *span) for kind in KINDS for span in sorted(set(found[kind]))]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    pieces, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            pieces += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


@F.pandas_udf(SPAN_TYPE)
def spans_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Personal data spans of each text."""
    anchors = _anchors()
    for texts in batches:
        yield pd.Series([
            [{"kind": k, "start": s, "end": e} for k, s, e in find_spans(anchors, text)] if text else []
            for text in texts
        ], dtype=object)


@F.pandas_udf(T.StringType())
def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text with its personal data replaced."""
    anchors = _anchors()
    for texts in batches:
        yield texts.map(lambda text: redact(text, find_spans(anchors, text)) if text else text)


def span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and personal data spans of every text."""
    return docs.select(F.col(id_col).alias("doc_id"), spans_of(F.col(text_col)).alias("spans"))


def scrub(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data replaced in the text."""
    return docs.withColumn(text_col, redacted(F.col(text_col)))
