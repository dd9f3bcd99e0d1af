"""Shards of nearly equal bytes that keep equal texts together.

Groups of equal texts are ordered by a digest of the text. The smallest capacity at which contiguous
runs of groups fill the given number of shards is found by binary search, each trial filling shards
greedily. Trials run on sums over stretches of the order; only the stretches in which a cut can fall
are looked into, until those are single groups, so the result is exact and the summary stays small.
A group larger than an equal share gets a shard of its own first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.running import before, shuffled
from farebox.llm.texts import checkpointed

SHARDS = 24
#: Bytes that each document takes besides its text.
OVERHEAD = 8
#: Bits of a group's place in the order, of the first summary, and of each closer look.
PLACE, FIRST, CLOSER = 60, 16, 8


@dataclass
class Stretch:
    """Groups with a place from ``start`` up to ``start`` + 2^``bits``."""

    start: int
    bits: int
    size: int
    whole: bool  # a single group, or several at one place, which stay together


def fill(ends: list[int], stretches: list[Stretch], capacity: int, shards: int, divisible: bool) -> list[int] | None:
    """Where greedily filled shards end, in bytes; None if they don't suffice. divisible: cut stretches that aren't whole anywhere."""
    at, cuts = 0, []
    for _ in range(shards):
        i = bisect_right(ends, at + capacity)
        reach = ends[i - 1] if i else 0
        if divisible and i < len(ends) and not stretches[i].whole:
            reach = at + capacity
        at = max(at, reach)
        cuts.append(at)
    return cuts if at >= ends[-1] else None


def smallest(ends: list[int], stretches: list[Stretch], shards: int, divisible: bool) -> int:
    """The smallest capacity that suffices."""
    low, high = 0, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(ends, stretches, middle, shards, divisible) is None:
            low = middle + 1
        else:
            high = middle
    return low


def open_stretches(stretches: list[Stretch], shards: int) -> list[Stretch]:
    """Stretches to look into: not whole, and crossed by a cut at some capacity that may be the smallest."""
    ends = list(accumulate(s.size for s in stretches))
    least, most = (smallest(ends, stretches, shards, d) for d in (True, False))
    reached = []
    for i, s in enumerate(stretches):
        if not s.whole:
            reached.append((ends[i] - s.size, ends[i], s))
    # cuts move to the right as the capacity grows, so each lies between these two
    first, last = fill_atomic(ends, least, shards, stretches), fill(ends, stretches, most, shards, True)
    return [s for since, upto, s in reached if any(a < upto and since < b for a, b in zip(first, last, strict=True))] if least < most else []


def fill_atomic(ends: list[int], capacity: int, shards: int, stretches: list[Stretch]) -> list[int]:
    """Where shards end at the earliest: each stretch that isn't whole is left to the next shard."""
    at, cuts = 0, []
    for _ in range(shards):
        i = bisect_right(ends, at + capacity)
        at = max(at, ends[i - 1] if i else 0)
        cuts.append(at)
    return cuts


def even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Cuts as near to equal shares as the capacity allows, as numbers of stretches before them."""
    earliest, at = [len(ends)], ends[-1]
    for _ in range(shards - 1):  # from the right: where a shard must start at the latest fill
        at = min((e for e in [0, *ends[bisect_left(ends, at - capacity) :][:1]] if e >= at - capacity), default=at)
        earliest.append(at)
    earliest = earliest[1:][::-1]
    at, cuts = 0, []
    for j, least in enumerate(earliest, 1):
        most, ideal = at + capacity, ends[-1] * j // shards
        i = bisect_left(ends, max(ideal, least))
        near = [e for e in ends[max(0, i - 1) : i + 1] if max(at, least) <= e <= most]
        at = min(near, key=lambda e: abs(e - ideal)) if near else max(at, ends[k - 1] if (k := bisect_right(ends, most)) else 0)
        cuts.append(bisect_right(ends, at) if at else 0)
    return cuts


def summary(groups: DataFrame, within: list[Stretch] | None = None) -> list[Stretch]:
    """Sums over stretches of the order, or over the parts of the given ones."""
    bits = max(0, within[0].bits - CLOSER) if within else PLACE - FIRST
    if within:
        groups = groups.where(F.shiftright("place", within[0].bits).isin([s.start >> s.bits for s in within]))
    found = groups.groupBy(F.shiftright("place", bits).alias("part")).agg(F.sum("size").alias("size"), (F.min("place") == F.max("place")).alias("whole"))
    return [Stretch(r.part << bits, bits, r.size, r.whole) for r in found.collect()]


def shard_column(groups: DataFrame, shards: int) -> Column:
    """The shard as a function of column ``place``, for groups (place, size)."""
    total, own = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], []
    for r in groups.orderBy(F.desc("size"), "place").limit(shards - 1).collect():
        if r.size * (shards - len(own)) <= total:
            break
        own.append(r.place)
        total -= r.size
    groups, left = groups.where(~F.col("place").isin(own)), shards - len(own)
    stretches = sorted(summary(groups), key=lambda s: s.start)
    shard = F.lit(len(own))
    if stretches:
        while inside := open_stretches(stretches, left):
            widest = max(s.bits for s in inside)
            inside = [s for s in inside if s.bits == widest]
            known = {s.start for s in inside}
            stretches = sorted([s for s in stretches if s.start not in known] + summary(groups, inside), key=lambda s: s.start)
        ends = list(accumulate(s.size for s in stretches))
        cuts = even_cuts(ends, smallest(ends, stretches, left, False), left)
        for cut in cuts:
            if cut < len(stretches):
                shard = shard + (F.col("place") >= stretches[cut].start).cast("int")
    for i, place in enumerate(own):
        shard = F.when(F.col("place") == place, i).otherwise(shard)
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0, 1, 2... in each shard, in shuffled order).

    Size is the text's bytes and OVERHEAD. Null counts as an empty text. Rows that repeat an id keep
    their own slots. With fewer groups than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.conv(F.substring(F.md5(text), 1, PLACE // 4), 16, 10).cast("long")
    rows = checkpointed(docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), place.alias("place")))
    groups = checkpointed(rows.groupBy("place").agg(F.sum("size").alias("size")))
    rows = rows.withColumn("shard", shard_column(groups, shards))
    return before(rows, "shard", shuffled(rows.count(), "doc_id"), [F.col("doc_id"), F.col("place")], None, "slot").drop("place")


def run_shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, by the law of nearly equal bytes."""
    rows = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
