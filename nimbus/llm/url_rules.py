"""URL filter: all globs of a kind run at once over each address, as bits of one automaton.

Every pattern becomes a row of states, one bit per literal character, packed one after another
into 64-bit words. Reading a character shifts all states by one, keeps those whose next
character it is, and keeps states before a star where they are. The work per character is the
same for one rule or hundreds, and numpy does it for all addresses of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from nimbus.llm.text import LOWER, UPPER, read_table


class HostRule(NamedTuple):
    """Verdict for a host, its subdomains and all paths that start with the rule's path."""

    verdict: str
    host: str
    path: str


HOST_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)

#: Without a host rule, an address that fits one of these is blocked, any other allowed.
SPAM_GLOBS = (
    "*casino*",
    "*cheap-pills*",
    "*viagra*",
    "*poker*",
    "*free-money*",
    "*payday-loan*",
    "*porn*",
    "*/wp-login*",
    "*/cgi-bin/*",
)

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)(?:\?[^#]*)?", re.DOTALL)
TO_LOWER = str.maketrans(UPPER, LOWER)


class GlobSet:
    """Glob patterns over bytes, `*` for any run. `host_star` patterns start with a star that
    stops at the first slash, so it covers subdomains but no path."""

    def __init__(self, globs: list[tuple[str, bool]]):
        size = sum(len(g.replace("*", "").encode()) + 1 for g, _ in globs)
        self.words = (size + 63) // 64
        self.start = np.zeros(self.words, np.uint64)
        self.next = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.accept: list[tuple[int, np.uint64]] = []
        at = 0
        for glob, host_star in globs:
            word, bit = self._bit(at)
            self.start[word] |= bit
            for k, byte in enumerate(glob.encode()):
                if byte == ord("*"):
                    word, bit = self._bit(at)
                    stays = [b for b in range(256) if not (host_star and k == 0 and b == ord("/"))]
                    self.stay[stays, word] |= bit
                else:
                    at += 1
                    word, bit = self._bit(at)
                    self.next[byte, word] |= bit
            self.accept.append(self._bit(at))
            at += 1

    @staticmethod
    def _bit(at: int) -> tuple[int, np.uint64]:
        return at // 64, np.uint64(1 << (at % 64))

    def matches(self, values: list[str]) -> np.ndarray:
        """A boolean for each value and glob: the glob fits the whole value."""
        coded = [v.encode() for v in values]
        lengths = np.array([len(c) for c in coded], np.int64)
        order = np.argsort(-lengths, kind="stable")
        text = np.frombuffer(b"".join(coded) or b"\0", np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self.start, (len(coded), 1))
        # Longest first: the addresses that still have a character form a prefix.
        alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for k, n in enumerate(alive):
            byte, old = text[starts[:n] + k], states[:n]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.next[byte]) | (old & self.stay[byte])
        found = np.empty((len(coded), len(self.accept)), bool)
        for g, (word, bit) in enumerate(self.accept):
            found[order, g] = (states[:, word] & bit) != 0
        return found


def address_parts(url: str | None) -> tuple[str, str, str]:
    """Host in lower case, path, and the whole address in lower case up to its fragment; all
    empty without a `://`."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(TO_LOWER), found[2], url[: found.end()].translate(TO_LOWER)) if found else ("", "", "")


def judge_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: tuple[HostRule, ...] = HOST_RULES,
    spam: tuple[str, ...] = SPAM_GLOBS,
) -> DataFrame:
    """Host, path, deciding rule and verdict (allow or block) per address.

    The longest fitting host rule decides; without one `rule` is NULL and the spam globs
    decide, over the whole address with its query string and without case. NULL and malformed addresses have an empty host and path and are allowed, for
    they name no site to object to. Repeated rows are judged alike; other columns are ignored.
    """
    ranked = sorted(rules, key=lambda r: len(r.host + r.path))
    # A leading dot makes a host its own subdomain, so one glob covers both.
    hosts = [(f"*.{r.host}{r.path}*", True) for r in ranked]
    unwanted = [(g.translate(TO_LOWER), False) for g in spam]
    kind = pages.schema[id_column].dataType.simpleString()

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        host_globs, spam_globs = GlobSet(hosts), GlobSet(unwanted)
        names = np.array([None, *(r.host + r.path for r in ranked)], object)
        verdicts = np.array(["", *(r.verdict for r in ranked)], object)
        for batch in batches:
            parts = [address_parts(u) for u in batch[url_column]]
            fits = host_globs.matches([f".{host}{path}" for host, path, _ in parts])
            best = np.where(fits.any(1), len(ranked) - np.argmax(fits[:, ::-1], 1), 0)
            other = np.full(len(parts), "allow", object)
            open_ones = np.flatnonzero(best == 0)
            other[open_ones[spam_globs.matches([parts[k][2] for k in open_ones]).any(1)]] = "block"
            yield pd.DataFrame(
                {
                    id_column: batch[id_column],
                    "host": [host for host, _, _ in parts],
                    "path": [path for _, path, _ in parts],
                    "rule": names[best],
                    "verdict": np.where(best > 0, verdicts[best], other),
                }
            )

    return pages.select(id_column, url_column).mapInPandas(
        judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string"
    )


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled addresses may enter the corpus, and the rule that says so."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
