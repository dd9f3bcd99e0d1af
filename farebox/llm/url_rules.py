"""URL filters by a bit-parallel automaton that follows all rules at once.

Each rule is a wildcard pattern over the canonical URL. All patterns' states are packed into a few
64-bit words; one shift, two masks and an OR move every state of every pattern past a character, for
all URLs of a batch together (Shift-And with self-loops for wildcards).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The first "://", the host, and the path.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``text`` is a host and the start of a path, such as ``example.com/en/``; it covers subdomains.

    In it, * stands for any characters but a slash, ** for any, and ? for one that isn't a slash.
    """

    text: str
    verdict: str


RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


#: Pages that no rule above fits are blocked if they are likely to hold no prose: bets, shops' baskets, accounts and lists.
FILTERS = tuple(
    Rule(text, "block")
    for text in (
        "*bets*/", "*casino*/", "*poker*/", "*slots*/", "*xxx*/", "*/cart", "*/**/cart", "*/checkout", "*/login", "*/**/login", "*/signup",
        "*/account/", "*/search", "*/tag/", "*/tags/", "*/**/page/??", "*/wp-admin/", "*/cgi-bin/", "*/**.pdf", "*/**.xml", "*/**.json",
    )
)


class Automaton:
    """Masks of all rules; the longest fitting rule wins, then the earlier one."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.order = sorted(range(len(rules)), key=lambda i: -len(rules[i].text))
        states: list[tuple[set[int], set[int]]] = []  # of each state: bytes that lead into it, and that keep it
        starts, ends = [], []
        anything, segment = set(range(256)), set(range(256)) - {ord("/")}
        for i in self.order:
            starts.append(len(states))
            states.append((set(), set()))
            for part in self.parts(f"*.{rules[i].text}**"):
                if part in ("*", "**"):
                    states[-1][1].update(anything if part == "**" else segment)
                else:
                    states.append((segment if part == "?" else {part}, set()))
            ends.append(len(states) - 1)
        self.words = (len(states) + 63) // 64
        self.into, self.stay = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        for at, sides in enumerate(states):
            for masks, codes in zip((self.into, self.stay), sides, strict=True):
                masks[sorted(codes), at // 64] |= np.uint64(1 << at % 64)
        self.start = np.zeros(self.words, np.uint64)
        for at in starts:
            self.start[at // 64] |= np.uint64(1 << at % 64)
        self.ends = [(at // 64, np.uint64(1 << at % 64)) for at in ends]

    @staticmethod
    def parts(pattern: str) -> Iterator[str | int]:
        """Wildcards, and the other characters' bytes."""
        rest = pattern
        while rest:
            wildcard = next((w for w in ("**", "*", "?") if rest.startswith(w)), "")
            yield from [wildcard] if wildcard else rest[0].encode()
            rest = rest[len(wildcard) or 1 :]

    def match(self, urls: list[bytes]) -> np.ndarray:
        """The number of the rule that wins for each canonical URL, or -1."""
        sizes = np.array([len(u) for u in urls], np.int64)
        longest = np.argsort(-sizes, kind="stable")
        flat, starts = np.frombuffer(b"".join(urls), np.uint8), np.cumsum(sizes) - sizes
        state = np.tile(self.start, (len(urls), 1))  # in order of length, so that those not yet read come first
        for i in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes[longest], -i))
            code = flat[starts[longest[:live]] + i]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.into[code]) | (now & self.stay[code])
        found = np.full(len(urls), -1, np.int32)
        for rule, (word, bit) in reversed(list(zip(self.order, self.ends, strict=True))):
            found[longest[(state[:, word] & bit) != 0]] = rule
        return found


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without "://"."""
    host, path = (F.coalesce(F.regexp_extract(url, URL, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict.

    URLs that no rule fits, null ones included, get the verdict ``otherwise``. Columns with these names
    are replaced.
    """

    def winner(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(rules)
        for batch in batches:
            yield pa.array(automaton.match([u.encode() for u in batch.to_pylist()]), pa.int32())

    host, path = host_and_path("url")
    judged = pages.withColumns({"host": host, "path": path})
    number = F.arrow_udf(winner, "int").asNondeterministic()(F.concat(F.lit("."), "host", "path"))
    judged = judged.withColumn("rule", number)
    texts, verdicts = (F.array(*[F.lit(getattr(r, name)) for r in rules]) for name in ("text", "verdict"))
    return judged.withColumns({
        "rule": F.when(F.col("rule") >= 0, F.get(texts, "rule")),
        "verdict": F.when(F.col("rule") >= 0, F.get(verdicts, "rule")).otherwise(otherwise),
    })


def run_judge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page; where no rule fits, ``filter`` is the pattern that blocks it, if any."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    filtered = judge(pages, FILTERS).withColumnsRenamed({"rule": "filter", "verdict": "otherwise"})
    judged = judge(filtered)
    by_rule = F.col("rule").isNotNull()
    verdict = F.when(by_rule, F.col("verdict")).otherwise(F.col("otherwise"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.when(~by_rule, F.col("filter")).alias("filter"))
