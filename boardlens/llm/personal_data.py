"""Personal data in texts, also when it is written to evade detection.

Plain identifiers are found as they stand.  A second look goes over a
normalised copy of the text, in which lookalike characters, spelled-out digits
and "at"/"dot" disguises are replaced by what they stand for.  Every piece of
that copy remembers where it came from, so what is found there is reported at
its place in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds as they are listed; a disguised one follows the plain ones.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, *(f"hidden_{kind}" for kind in PLAIN_KINDS))

Span = tuple[int, int]

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Letters of other scripts that look like the Latin ones below them.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧοⅼ․。＠",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXol..@",
)
#: Characters that show nothing.
INVISIBLE = "­​‌‍⁠﻿"
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}

_SPELLED = rf"(?:{'|'.join(DIGIT_WORDS)})"
_DIGIT = rf"(?:{_SPELLED}|[0-9])"
_DOT = r"(?:\.|\s+dot\s+|\s*[(\[{<]\s*dot\s*[)\]}>]\s*)"
#: What follows an "at" that stands as a plain word, if it is an address.
_HOST = re.compile(rf"[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)*{_DOT}(?P<ending>[a-z]{{2,}})\b(?P<path>[/(:]\S)?", re.IGNORECASE)
#: Words that don't begin a host name, and words before "at" that introduce a site rather than name a mailbox.
_ARTICLES = frozenset("a an the this that these those my your his her its our their".split())
_INTRODUCING = frozenset(
    "look looks looking looked me us him them it is are was be available found hosted located here online visit site website "
    "page pages download downloads documentation docs more details code source file line error exception only and or".split())
_DISGUISE = re.compile(
    r"(?P<at>[(\[{<]\s*at\s*[)\]}>]\s*)"
    r"|(?P<plain_at>(?<=[a-z0-9])\s+at\s+(?=[a-z0-9]))"
    r"|(?P<dot>[(\[{<]\s*dot\s*[)\]}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))"
    rf"|(?P<plus>(?<![0-9]\s)\bplus\s+(?={_SPELLED}\b|[0-9]))"
    rf"|(?P<digits>\b(?:(?:[0-9][\s-]+)*{_SPELLED}(?:[\s-]+{_DIGIT})*|[0-9](?:[\s-]+[0-9]){{8,}})\b)"
    rf"|(?P<hidden>[{INVISIBLE}]+)"
    rf"|(?P<like>[{''.join(map(chr, LOOKALIKES))}！-～٠-٩۰-۹])", re.IGNORECASE)


def emails(text: str) -> Iterator[Span]:
    """Each '@' with the longest run of address characters before it and a dotted name after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        values = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(value) <= 3 and int(value) <= 255 for value in values):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


DETECTORS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(PLAIN_KINDS, (emails, ips, cards, phones), strict=True))


def _plain(m: re.Match) -> str:
    match m.lastgroup:
        case "at" | "plain_at":
            return "@"
        case "plus":
            return "+"
        case "dot":
            return "."
        case "hidden":
            return ""
        case "like":
            return unicodedata.normalize("NFKC", m[0].translate(LOOKALIKES)) if m[0] < "٠" or m[0] > "۹" \
                else str(unicodedata.digit(m[0]))
    words = re.split(r"[\s-]+", m[0].lower())
    return "".join(DIGIT_WORDS.get(w, w) for w in words)


def _joins_address(text: str, m: re.Match) -> bool:
    """Whether a plain "at" stands between a mailbox and its host, judged by all that is around it."""
    host = _HOST.match(text, m.end())
    if not host or host["path"] or re.split(r"[\s.]", host[0], maxsplit=1)[0].lower() in _ARTICLES:
        return False
    if re.search(r"\bdot\b", host[0], re.IGNORECASE):
        return True
    name = _LOCAL_END.search(text, max(0, m.start() - 64), m.start())
    sentence = host["ending"].istitle() and not host[0].istitle()
    return not sentence and bool(name) and name[0].lower() not in _INTRODUCING


class Normalised:
    """A text without its disguises, and the way back to the original."""

    def __init__(self, text: str) -> None:
        self.starts, self.sources, parts, at, length = [0], [0], [], 0, 0
        for m in _DISGUISE.finditer(text):
            if m.lastgroup == "plain_at" and not _joins_address(text, m):
                continue
            start = m.start()
            while start > at and m[0][0] in "([{<" and text[start - 1].isspace():  # the space before a bracket belongs to it
                start -= 1
            parts += [text[at:start], _plain(m)]
            length += start - at
            self.starts += [length, length + len(parts[-1])]
            self.sources += [start, m.end()]
            length, at = length + len(parts[-1]), m.end()
        self.text = "".join([*parts, text[at:]])

    def original(self, start: int, end: int) -> tuple[int, int, bool]:
        """Where a span lies in the original, and whether any of it was replaced.  Pieces
        with odd numbers are replacements and count as a whole."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        begin = self.sources[first] + (0 if first % 2 else start - self.starts[first])
        stop = self.sources[last + 1] if last % 2 else self.sources[last] + end - self.starts[last]
        return begin, stop, first != last or first % 2 == 1


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind; a null text has none."""
    if not text:
        return []
    found = {kind: list(detect(text)) for kind, detect in DETECTORS.items()}
    spans = [(kind, *span) for kind, own in found.items() for span in own]
    if _DISGUISE.search(text):
        copy = Normalised(text)
        for kind, detect in DETECTORS.items():
            # A phone number and the digits of the words after it are no card.
            known = found[kind] + (found["phone"] if kind == "card" else [])
            for span in detect(copy.text):
                start, end, replaced = copy.original(*span)
                if replaced and not any(a < end and start < b for a, b in known):
                    spans.append((f"hidden_{kind}", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")))
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in personal_data(t)])


def personal_spans(text: str | Column) -> Column:
    """All personal data of a text column, as spans in code points."""
    return _spans(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
