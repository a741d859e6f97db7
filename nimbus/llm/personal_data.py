"""Personal data: e-mail and IP addresses, payment cards and phone numbers, also in disguise.

Plain identifiers are matched in the text as it is. Then small transducers undo disguises:
look-alike letters of other scripts, invisible characters, spelled digits, and "at" or "dot"
in words. They keep track of where each character came from, so what is found in the
normalised text is reported at its place in the original.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.text import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
#: The look-behind keeps a long run of digits from being tried at each of them.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of Cyrillic and Greek and the Latin letters that they look like.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁοανικτ", "aeopcyxijsdoavikt")
#: Full-width forms of the ASCII characters.
FULL_WIDTH = {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
SAME_LENGTH = LOOK_ALIKES | FULL_WIDTH
FOREIGN = re.compile("[%s！-～]" % "".join(map(chr, LOOK_ALIKES)))
INVISIBLE = re.compile("[­​-‍⁠﻿]")

DIGIT_WORDS = {
    word: str(value)
    for value, word in enumerate("zero one two three four five six seven eight nine".split())
}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_ONE = rf"(?:[0-9]|(?<![A-Za-z]){_WORD}(?![A-Za-z]))"
#: Numerals with a digit word after them, from the first numeral on, so that each is read once.
_NUMERALS = (
    r"(?<![0-9])(?<![0-9][ -])(?<![0-9][ -]{2})(?<![0-9][ -]{3})"
    rf"(?=[0-9]++(?:[ -]{{1,3}}[0-9]++)*+[ -]{{0,3}}{_WORD}(?![A-Za-z]))"
)
#: Seven or more digits, at least one of them a word.
SPELLED = re.compile(
    rf"(?:plus[ -]{{1,3}})?(?:(?={_WORD})|{_NUMERALS}){_ONE}(?:[ -]{{0,3}}{_ONE}){{6,}}", re.IGNORECASE
)
#: Quick to search for in lower case; a text without any has no spelled number or "at".
HINTS_OF_SPELLED = (
    re.compile(rf"[0-9][ -]{{0,3}}{_WORD}"),
    re.compile(rf"{_WORD}[ -]{{0,3}}(?:[0-9]|{_WORD})"),
)
HINT_OF_AT = re.compile(r"[\s\[({<]at[\s\])}>]")
_DOT = r"(?:\s*[\[({<]\s*dot\s*[\])}>]\s*|\s+dot\s+)"
AT = re.compile(
    r"(?<=[A-Za-z0-9])(?:\s*[\[({<]\s*at\s*[\])}>]\s*|\s+at\s+)(?=[A-Za-z0-9-]+(?:\.|" + _DOT + r")[A-Za-z])",
    re.IGNORECASE,
)
DOT = re.compile(r"(?<=[A-Za-z0-9])" + _DOT + r"(?=[A-Za-z0-9])", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Grown from each @, so that a long word without one costs nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield 0, start, done
        at = text.find("@", max(at + 1, done))


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers as written, by kind, then start."""
    found = list(_emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [
        (2, *m.span())
        for m in CARD.finditer(text)
        if len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits)
    ]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Normalised:
    """A text under rewriting that knows the source position of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.at, self.source = [0], [0]  # from `at` on, characters come from `source` on

    def origin(self, position: int) -> int:
        k = bisect_right(self.at, position) - 1
        return self.source[k] + position - self.at[k]

    def origin_of_end(self, position: int) -> int:
        """Where a span that ends here ends in the source: behind all that a rewritten piece
        stands for, but before characters removed next."""
        k = bisect_left(self.at, position)
        if k < len(self.at) and self.at[k] == position:
            return self.source[k]
        return self.source[k - 1] + position - self.at[k - 1]

    def rewrite(self, pattern: re.Pattern, replace) -> None:
        pieces, at, source, done, length = [], [], [], 0, 0
        for m in pattern.finditer(self.text):
            new = replace(m[0])
            pieces += [self.text[done : m.start()], new]
            for k in range(bisect_right(self.at, done - 1) if done else 0, bisect_right(self.at, m.start())):
                at.append(self.at[k] - done + length)
                source.append(self.source[k])
            length += m.start() - done
            at.append(length)
            source.append(self.origin(m.start()))
            length += len(new)
            at.append(length)
            source.append(self.origin_of_end(m.end()))
            done = m.end()
        if not pieces:
            return
        for k in range(bisect_right(self.at, done), len(self.at)):
            at.append(self.at[k] - done + length)
            source.append(self.source[k])
        self.text = "".join(pieces) + self.text[done:]
        self.at, self.source = at, source


def _spelled_digits(found: str) -> str:
    words = re.findall("[0-9]+|[a-z]+", found.lower())
    return "".join("+" if w == "plus" else DIGIT_WORDS.get(w, w) for w in words)


def disguised_identifiers(text: str) -> list[Span]:
    """Identifiers that show only after normalisation, at their source positions.

    A bare "at" before a domain counts as a disguise: "jane at example.com" cannot be told from
    "more at example.com", so both are reported.
    """
    foreign = not text.isascii() and (FOREIGN.search(text) or INVISIBLE.search(text))
    lowered = text.lower()
    dotted = "dot" in lowered and DOT.search(text)
    addressed = HINT_OF_AT.search(lowered) and AT.search(text)
    spelled = any(hint.search(lowered) for hint in HINTS_OF_SPELLED) and SPELLED.search(text)
    if not (foreign or dotted or addressed or spelled):
        return []
    plain = Normalised(text.translate(SAME_LENGTH) if foreign else text)
    plain.rewrite(INVISIBLE, lambda _: "")
    plain.rewrite(SPELLED, _spelled_digits)
    plain.rewrite(AT, lambda _: "@")
    plain.rewrite(DOT, lambda _: ".")
    return [
        (kind, plain.origin(start), plain.origin_of_end(end))
        for kind, start, end in plain_identifiers(plain.text)
    ]


def find_personal_data(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Personal data per document: the id, `plain` (identifiers as written) and `spans` (those
    and disguised ones that overlap none of them).

    A span is (kind, start, end) in code points, end exclusive, ordered by kind and start. A
    NULL or empty text has none; repeated rows are scanned alike; other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int>>"

    def named(found: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(found)]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain, every = [], []
            for text in batch[text_column]:
                base = plain_identifiers(text) if text else []
                more = disguised_identifiers(text) if text else []
                apart = [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
                plain.append(named(base))
                every.append(named(base + apart))
            yield pd.DataFrame({id_column: batch[id_column], "plain": plain, "spans": every})

    return documents.select(id_column, text_column).mapInPandas(
        scan, f"`{id_column}` {kind}, plain {spans}, spans {spans}"
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold personal data, and where, so that it can be masked."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed("plain"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
