"""Finding personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their score."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The kinds that patterns and checksums settle alone, in the order that breaks ties between equal starts.
BASE_KINDS = ["email", "ip", "card", "phone"]
#: Kinds that are kept only with a score of ``MIN_SCORE`` or more.
SCORED_KINDS = ["iban", "local_phone"]
KINDS = BASE_KINDS + SCORED_KINDS
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_IN_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![\w-])")
DIGIT, WORD = re.compile("[0-9]"), re.compile(r"[^\W\d_]+")

#: How many signs a bank account number has, by the country codes that it may start with.
IBAN_LENGTHS = {
    code: length
    for length, codes in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ KM MC MG SM TD GR IT MR",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for code in codes.split()
}
IBANS = {length: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for length in set(IBAN_LENGTHS.values())}

#: How sure a span is before its surroundings are read.
START_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.8, "iban": 0.8, "local_phone": 0.4}
#: Words near a span that make its kind likelier.
CONTEXT = {
    "email": {"email", "mail", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "login", "adresse"},
    "card": {"card", "credit", "visa", "mastercard", "payment", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"},
    "iban": {"iban", "account", "bank", "transfer", "konto", "compte", "cuenta"},
}
CONTEXT["local_phone"] = CONTEXT["phone"]
#: Words near a span that speak against personal data.
AGAINST = {"version", "isbn", "serial", "order", "invoice", "example", "section", "release"}
CONTEXT_CHARS, CONTEXT_STEP, MIN_SCORE = 60, 0.2, 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The checksum of international bank account numbers: letters count from A = 10, the first four signs come last."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(sign, 36)) for sign in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, from one step per ``@``, so that long unbroken texts take linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, step = at, 64
        while start > free:  # widen the view to the left until it holds a sign that no name has
            low = max(free, start - step)
            stops = [m.end() for m in NOT_IN_NAME.finditer(text, low, start)]
            start, step = stops[-1] if stops else low, 2 * step
            if stops:
                break
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            free = host.end()
        at = text.find("@", max(free, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers, each as long as its country prescribes, so that words or numbers may follow."""
    free = 0
    for m in IBAN_START.finditer(text):
        whole = IBANS[IBAN_LENGTHS[m[1]]].match(text, m.start()) if m.start() >= free and m[1] in IBAN_LENGTHS else None
        if whole and passes_mod97(whole[0]):
            free = whole.end()
            yield m.start(), free


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that a pattern proposes and the kind's own check confirms."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()


def score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's start score, raised by each of its own context words nearby and lowered by each word against."""
    near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    words = {word.lower() for word in WORD.findall(near)}
    moved = START_SCORES[kind] + CONTEXT_STEP * (len(words & CONTEXT[kind]) - len(words & AGAINST))
    return round(min(1.0, max(0.0, moved)), 3)


def find_spans(text: str | None) -> list[Span]:
    """All personal data in a text by start, then kind. A span of a scored kind never overlaps one of a base kind."""
    found = [Span(*p, score(text, *p)) for p in _proposals(text or "")]
    base = sorted((s for s in found if s.kind in BASE_KINDS), key=lambda s: s.start)
    starts, reach = [s.start for s in base], [0, *accumulate((s.end for s in base), max)]
    scored = [  # reach holds how far the base spans before a place extend
        s for s in found if s.kind in SCORED_KINDS and s.score >= MIN_SCORE and reach[bisect_left(starts, s.end)] <= s.start
    ]
    return sorted(base + scored, key=lambda s: (s.start, KINDS.index(s.kind)))


def with_personal_data(documents: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add each text's spans: kind, start and end in code points (end exclusive), and score.

    Every e-mail address, IP address, card number and international phone number that passes its check is listed, whatever
    its score, so callers can set a threshold. Bank account numbers and phone numbers in a local form need a score of 0.5.
    A NULL or empty text has an empty list. Rows and other columns stay as they are; a column named as ``into`` is replaced.
    """

    @F.pandas_udf(SPANS)
    def spans(texts):
        import pandas as pd

        return pd.Series([[s._asdict() for s in find_spans(t)] for t in texts])

    return documents.withColumn(into, spans(F.col(text).cast("string")))


def span_list(spans: str, kinds: list[str] | None = None) -> Column:
    """The spans of a column as text, ``kind:start:end`` joined by commas, optionally of some kinds only."""
    column = F.col(spans)
    if kinds:
        column = F.filter(column, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: str, kind: str) -> Column:
    """How many spans of one kind a column holds."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
