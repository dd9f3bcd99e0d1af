"""Personal data in texts, by labelers that vote and a classifier that learns from their votes.

Strict patterns always count. Looser candidates (spelt-out mail addresses, and phone or card numbers that a strict pattern misses
because more digits stand next to them) are judged by several weak labelers each: patterns look at
their form, gazetteers at known parts, context labelers at the words around. Expectation maximisation
over the counts of all vote combinations in the corpus estimates how reliable each labeler is, without
any labelled text; a logistic classifier then learns the span's probability from its votes and length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.texts import checkpointed

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a number only starts where no digit stands before it, and gives no digits back: same matches, linear time
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

LOOSE_EMAIL = re.compile(r"\b[A-Za-z0-9][A-Za-z0-9._-]{0,63} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(](?:dot|DOT)[\])]|\.) ?[A-Za-z0-9-]{1,63}){1,5}")
LOOSE_CARD = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])")
LOOSE_PHONE = re.compile(r"(?<![0-9+.(-])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
#: Known parts: common ends of mail hosts, first digits of card numbers, and how national numbers start.
HOST_ENDS = ("com", "org", "net", "edu", "gov", "de", "fr", "es", "uk", "eu", "io")
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
PHONE_STARTS = ("+1", "+3", "+4", "(0", "(2", "(3", "(4", "(5", "(6", "(7", "(8", "(9", "0")
#: Words shortly before a span that speak for it, and those that speak against it.
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write|reach|correo|courriel)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(phone|call|tel|telephone|mobile|fax|telefon|téléphone|teléfono|ruf)\b"),
}
AGAINST = re.compile(r"(?i)\b(order|invoice|isbn|issn|id|version|serial|article|page|no|nr)\b[ .:#]*$")
#: Labelers: form, gazetteer, words for, words against. Each votes 1, -1 or 0 (no opinion).
#: How reliable they are taken to be at first, as if seen in so many spans.
RELIABILITY, SEEN = np.array([0.9, 0.65, 0.85, 0.8]), 20
LABELERS = len(RELIABILITY)

SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
CANDIDATE = pa.struct([*SPAN, pa.field("votes", pa.list_(pa.int32()))])
FOUND = pa.struct([("base", pa.list_(SPAN)), ("loose", pa.list_(CANDIDATE))])
SPARK_SPAN = "start:long,kind:int,end:long"
SPARK_FOUND = f"base array<struct<{SPARK_SPAN}>>, loose array<struct<{SPARK_SPAN},votes:array<int>>>"


def luhn(digits: str) -> bool:
    doubled = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return doubled % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: all name characters before an @, if a host follows."""
    since, at = 0, text.find("@")
    while at >= 0:
        name = LOCAL.match(text[since:at][::-1]).end()
        host = DOMAIN.match(text, at + 1) if name else None
        if host:
            yield at - name, host.end()
        since = host.end() if host else at + 1
        at = text.find("@", since)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what always counts."""
    spans = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if len(m[0]) >= 12 and 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(spans)


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[int]]]:
    """Candidates that touch no strict span, with their labelers' votes."""
    found = []
    if "(at" in text or "[at" in text or "(AT" in text or "[AT" in text:
        for m in LOOSE_EMAIL.finditer(text):
            found.append((m.start(), 0, m.end(), m[0].count("(") + m[0].count("[") > 1, re.split(r"[^A-Za-z]+", m[0].rstrip(")]"))[-1].lower() in HOST_ENDS))
    if DIGIT.search(text):
        for m in LOOSE_CARD.finditer(text):
            found.append((m.start(), 2, m.end(), luhn(d := digits_of(m[0])), d.startswith(CARD_STARTS)))
        for m in LOOSE_PHONE.finditer(text):
            found.append((m.start(), 3, m.end(), m[0].startswith(("+", "(")), m[0].startswith(PHONE_STARTS)))
    free, i = [], 0
    for a, kind, b, form, known in sorted(found):
        while i < len(strict) and strict[i][2] <= a:
            i += 1
        if (i < len(strict) and strict[i][0] < b) or (free and free[-1][2] > a):
            continue
        before = text[max(0, a - 40) : a]
        near, against = CONTEXT[KINDS[kind]].search(before), AGAINST.search(before)
        free.append((a, kind, b, [1 if form else -1, int(known), int(near is not None), -int(against is not None)]))
    return free


def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names, more = [f.name for f in SPAN], [f.name for f in CANDIDATE]
    for batch in batches:
        rows = []
        for text in batch.to_pylist():
            strict = strict_spans(text or "")
            loose = loose_spans(text or "", strict)
            rows.append({"base": [dict(zip(names, s, strict=True)) for s in strict], "loose": [dict(zip(more, s, strict=True)) for s in loose]})
        yield pa.array(rows, FOUND)


@dataclass
class Classifier:
    """Weights of a span's votes for each kind, with a bias; reliability of each labeler as estimated."""

    weights: np.ndarray
    reliability: np.ndarray

    def probable(self, kind: Column, votes: Column) -> Column:
        """Whether a span is more likely than not personal data."""
        chosen = F.lit(False)
        for k, (bias, *weights) in enumerate(self.weights.tolist()):
            score = F.lit(bias)
            for i, w in enumerate(weights):
                score = score + w * F.get(votes, F.lit(i))
            chosen = F.when(kind == k, score > 0).otherwise(chosen)
        return chosen


def estimate(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(posterior of each vote combination, reliability of each labeler) by expectation maximisation.

    Labelers start at RELIABILITY and are pulled there as if by SEEN further votes, so that they can't all
    swap sides, and a few spans don't decide much.
    """
    reliability, share = RELIABILITY, 0.5
    for _ in range(steps):
        odds = np.log(share / (1 - share)) + votes @ np.log(reliability / (1 - reliability))
        posterior = 1 / (1 + np.exp(-odds))
        right = np.where(votes > 0, posterior[:, None], 1 - posterior[:, None]) * (votes != 0) * counts[:, None]
        reliability = np.clip((right.sum(0) + SEEN * RELIABILITY) / (((votes != 0) * counts[:, None]).sum(0) + SEEN), 0.55, 0.99)
        share = (posterior @ counts + 2) / (counts.sum() + 4)
    return posterior, reliability


def fit(votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray, steps: int = 200) -> np.ndarray:
    """Bias and weights of a logistic classifier of the votes, by gradient steps on the expected labels."""
    inputs, weight = np.c_[np.ones(len(votes)), votes], np.zeros(votes.shape[1] + 1)
    part = counts / max(1, counts.sum())
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-inputs @ weight)) - posterior
        weight -= 2 * (inputs.T @ (wrong * part) + 0.001 * weight)
    return weight


def train(found: DataFrame) -> Classifier:
    """A classifier from all candidates of the corpus; the driver sees one row for each combination of votes."""
    spans = found.select(F.explode("found.loose").alias("s")).groupBy("s.kind", "s.votes").agg(F.count("*").alias("n")).collect()
    weights, reliability = np.zeros((len(KINDS), LABELERS + 1)), np.full((len(KINDS), LABELERS), np.nan)
    weights[:, 0] = -1  # kinds without candidates
    for k in {r.kind for r in spans}:
        votes, counts = np.array([r.votes for r in spans if r.kind == k], float), np.array([r.n for r in spans if r.kind == k], float)
        posterior, reliability[k] = estimate(votes, counts)
        weights[k] = fit(votes, counts, posterior)
    return Classifier(weights, reliability)


def detect(docs: DataFrame) -> DataFrame:
    """doc_id, base and spans: arrays of (start, kind, end) in order; kind is a place in KINDS.

    Positions count characters, the end is exclusive. ``spans`` has all of ``base``. Null and empty texts
    have none; rows that repeat an id are judged one by one.
    """
    found = checkpointed(docs.select("doc_id", F.arrow_udf(find_spans, SPARK_FOUND).asNondeterministic()("text").alias("found")))
    model = train(found)
    likely = F.filter("found.loose", lambda s: model.probable(s["kind"], s["votes"]))
    added = F.transform(likely, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", F.col("found.base").alias("base"), F.array_sort(F.concat("found.base", added)).alias("spans"))


def count_of(kind: int) -> Column:
    """Strict spans of a kind."""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def listed(spans: str) -> Column:
    """Spans as text, such as ``email:10:25,ip:40:48``."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def run_detect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of strict spans by kind, their digest, and all spans of every document."""
    found = detect(spark.read.parquet(f"{source_dir}/documents.parquet"))
    counts = [count_of(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
