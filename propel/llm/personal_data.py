"""Personal data in text, found by expanding from cheap anchors.

An Aho-Corasick automaton runs once over each text and stops at at-signs,
plus signs, digits, URL schemes and words that announce an identifier.  From
there a local parser reads the value around the anchor and validates it, so
text without anchors costs one automaton step per character and nothing else.

Kinds: ``email``, ``ip``, ``card`` (13 to 19 digits with a valid Luhn sum),
``phone`` (international form), ``url`` (addresses with a scheme), ``account``
(numbers after cues such as IBAN or account) and ``secret`` (passwords and
access keys).
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "secret")
# A URL by itself names no person, so it is reported but not masked.
MASKED = tuple(k for k in KINDS if k != "url")
SPANS = "array<struct<kind: string, start: int, end: int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"[^\s<>\"'\\^`{|}]*[^\s<>\"'\\^`{|}.,;:!?)]")
ACCOUNT_CUES = ("IBAN", "iban", "Iban", "account", "Account", "ACCOUNT", "passport", "Passport", "SSN", "ssn")
ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?))?[ :#=]{1,3}([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){3,33})(?![A-Za-z0-9])")
SECRET_CUES = ("password", "Password", "passwd", "api_key", "secret_key")
SECRET = re.compile(r" ?[=:] ?([^\s,;\"']{6,})")
ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, cues in (("email", "@"), ("phone", "+"), ("number", "0123456789"), ("url", ["://"]),
                       ("account", ACCOUNT_CUES), ("secret", SECRET_CUES), ("key", ["AKIA"])):
        for cue in cues:
            found.add_word(cue, kind)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _only_digits(value: str) -> str:
    return "".join(DIGITS.findall(value))


def find(text: str) -> list[tuple[str, int, int]]:
    """Spans in code points, by kind and then start.  Within a kind, spans are leftmost and do not overlap."""
    spans = []
    past = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        past[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, cue in anchors().iter(text):
        if cue == "number":
            if last >= past["card"]:
                match = CARD.match(text, last)
                if match:
                    digits = _only_digits(match[0])
                    take("card", last, match.end(), 13 <= len(digits) <= 19 and luhn(digits))
            if last >= past["ip"]:
                match = IP.match(text, last)
                if match:
                    take("ip", last, match.end(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match[0].split(".")))
                else:
                    past["ip"] = DIGITS.match(text, last).end()
        elif cue == "email":
            start = last
            while start > past["email"] and text[start - 1] in LOCAL:
                start -= 1
            match = start < last and DOMAIN.match(text, last + 1)
            if match:
                take("email", start, match.end(), True)
        elif cue == "phone":
            match = last >= past["phone"] and PHONE.match(text, last)
            if match:
                take("phone", last, match.end(), 9 <= len(_only_digits(match[0])) <= 15)
        elif cue == "url":
            start = last - 2
            while start > past["url"] and text[start - 1] in SCHEME:
                start -= 1
            match = start < last - 2 and URL_REST.match(text, last + 1)
            if match:
                take("url", start, match.end(), True)
        elif cue == "account":
            match = last >= past["account"] and ACCOUNT.match(text, last + 1)
            if match and sum(c.isdigit() for c in match[1]) >= 6:
                take("account", match.start(1), match.end(1), True)
        elif cue == "secret":
            match = last >= past["secret"] and SECRET.match(text, last + 1)
            if match:
                take("secret", match.start(1), match.end(1), True)
        elif last >= past["secret"] and (match := ACCESS_KEY.match(text, last + 1)):
            take("secret", last - 3, match.end(), True)
    spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return spans


def spans_of(text: Column) -> Column:
    """All spans of each text; none for a null or empty one."""
    @F.arrow_udf(SPANS)
    def found(column: pa.Array) -> pa.Array:
        offsets, rows = [0], []
        for value in column:
            if value.is_valid:
                rows += find(value.as_py())
            offsets.append(len(rows))
        kinds, starts, ends = zip(*rows) if rows else ((), (), ())
        fields = [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))

    return found(text)


def mask(text: str) -> str:
    """Replace personal data by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted((s for s in find(text) if s[0] in MASKED), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked(text: Column) -> Column:
    """The text with personal data replaced; null stays null."""
    @F.arrow_udf("string")
    def replaced(column: pa.Array) -> pa.Array:
        return pa.array((mask(v.as_py()) if v.is_valid else None for v in column), pa.string(), size=len(column))

    return replaced(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base kinds' spans and all spans as text, one row per row of ``docs``."""
    found = docs.select("doc_id", spans_of(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def document_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return report(tables.read(spark, source_dir, "documents"))
