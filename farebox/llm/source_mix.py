"""Mixing sources to target weights with an even schedule.

The mix is a sequence of slots of equally many words. Slot i has the point frac(i * golden ratio),
and cumulative weights turn it into a source. These points fill the interval evenly, so any stretch
of the mix holds the sources in nearly their weights, and reruns give the same schedule. The k-th
slot of a source takes the k-th block of that source's shuffled documents, laid end to end; a source
that needs more than it has starts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.running import BUCKET, before, shuffled
from farebox.llm.texts import checkpointed, word_count

GOLDEN = 0.6180339887498949
#: Words in a slot.
BLOCK = 1024
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Times that a source is used at most.
REPEATS = 3
#: Cells of the unit interval that bring a point and its source together.
CELLS = 4096


@dataclass
class Mix:
    """documents: doc_id, source, size and position; sources: with size and target; schedule: what each slot takes."""

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """One row for each source: its number in code-point order (null last), size, weight and target.

    Targets share all words by weight. None exceeds ``repeats`` times its source's size; what is over
    goes to the others by weight, until none is above.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(named))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1)
    most = (repeats * F.col("source_size")).cast("double")
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("most", most)
    # sources that fill up first come first; each finds the level at which the rest would be shared
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    earlier, rest, everything = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    sources = sources.withColumn("level", level)
    shared = F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(shared * F.col("weight"), F.col("most")))
    return sources.select("source", "number", "source_size", "weight", target.alias("target"))


def schedule(sources: DataFrame, slots: int, block: int) -> DataFrame:
    """slot, number (of the source) and rank (among the source's slots) until every target is met."""
    by_number = Window.orderBy("number")
    share = F.sum("target").over(by_number) / F.greatest(F.sum("target").over(Window.partitionBy()), F.lit(1.0))
    bounds = sources.withColumn("upto", F.when(F.lead("number").over(by_number).isNull(), 1.0).otherwise(share))
    bounds = bounds.withColumn("since", F.coalesce(F.lag("upto").over(by_number), F.lit(0.0))).withColumn("needed", F.ceil(F.floor("target") / block))
    cells = bounds.withColumn("cell", F.explode(F.sequence(F.floor(F.col("since") * CELLS), F.floor(F.col("upto") * CELLS))))
    points = F.col("slot") * GOLDEN
    drawn = sources.sparkSession.range(slots).select(F.col("id").alias("slot")).withColumn("point", points - F.floor(points))
    drawn = drawn.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells.select("cell", "number", "since", "upto"), "cell")
    drawn = drawn.where("point >= since and point < upto").select("slot", "number")
    ranked = before(drawn, "number", F.floor(F.col("slot") / (BUCKET * 8)), [F.col("slot")], None, "rank")
    # points are even, but not perfectly: what a source still lacks follows at the end
    drawn_slots = drawn.groupBy("number").agg(F.count("*").alias("drawn"))
    short = bounds.join(drawn_slots, "number", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < needed")
    late = short.select((slots + F.col("number")).alias("slot"), "number", F.explode(F.sequence("drawn", F.col("needed") - 1)).alias("rank"))
    return ranked.select("slot", "number", "rank").unionByName(late)


def mix(docs: DataFrame, block: int = BLOCK, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> Mix:
    """Mix all documents. The schedule has slot, doc_id, the first word taken, n_words and pass (0 at first).

    Each source gives as many words as its target, rounded down. Texts without words are never taken.
    """
    sizes = checkpointed(docs.select("doc_id", "source", word_count("text").alias("size")))
    sources = checkpointed(source_targets(sizes, weights, repeats))
    rows, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    placed = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).select(sizes["*"], "number", "source_size", "target")
    placed = before(placed, "number", shuffled(rows, "doc_id"), [F.xxhash64("doc_id", F.lit(1)), F.col("doc_id")], "size", "position")
    since = F.col("pass") * F.col("source_size") + F.col("position")
    spans = placed.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("since", since)
    spans = spans.withColumn("upto", F.least(F.col("since") + F.col("size"), F.floor("target"))).where("since < upto")
    pieces = spans.withColumn("rank", F.explode(F.sequence(F.floor(F.col("since") / block), F.floor((F.col("upto") - 1) / block))))
    first, end = F.greatest("since", F.col("rank") * block), F.least("upto", (F.col("rank") + 1) * block)
    pieces = pieces.select("number", "rank", "doc_id", "pass", (first - F.col("since")).alias("first_word"), (end - first).alias("n_words"))
    slots = schedule(sources, words // block + 1, block)
    return Mix(placed.drop("number"), sources, slots.join(pieces, ["number", "rank"]).drop("number", "rank"))


def taken(mixed: Mix) -> DataFrame:
    """Each document with the words that the mix takes of it, repeats counted, and the first slot that takes any."""
    used = mixed.schedule.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    docs = mixed.documents.join(used, "doc_id", "left")
    return docs.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents in the order of the schedule, so that any stretch of it holds the sources in their weights.

    Each time that the mix comes to a document, it is in if at least half of its words are. Ids must be unique.
    """
    mixed = mix(docs)
    times = mixed.schedule.groupBy("doc_id", "pass").agg(F.sum("n_words").alias("words"), F.min("slot").alias("_slot"))
    whole = times.join(mixed.documents.select("doc_id", "size"), "doc_id").where("2 * words >= size").select("doc_id", "_slot")
    placed = docs.join(whole, "doc_id")
    return placed.repartitionByRange("_slot", "doc_id").sortWithinPartitions("_slot", "doc_id").select(*[placed[c] for c in docs.columns])


def run_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, source target, words taken and place in the schedule for every document."""
    return taken(mix(spark.read.parquet(f"{source_dir}/documents.parquet")))
