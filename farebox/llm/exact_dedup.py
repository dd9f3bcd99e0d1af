"""Exact deduplication against a perfect-hash index of the digests seen so far.

Texts are equal if they are identical without white space. The history of a corpus is one row for each distinct
digest, with the winner of its group. Digests are dealt into small cells. Each bucket of cells becomes a minimal
perfect hash: every cell gets a seed under which its digests fall into slots of their own, as many slots as
digests. A slot holds the full digest and the winner.

To look a document up, its cell gives the seed, the seed gives the slot, and the slot's digest is compared in
all bytes. These are two joins on small rows, which Spark splits where very many documents share a text.
Documents whose digest isn't in the index form groups of their own.

Of equal texts, the one with the most characters stays (white space included), then the smallest id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import perfect_hash
from farebox.llm.texts import SPACES, checkpointed, written

#: Digests in a cell, and cells in a bucket, on average; they bound the search for seeds and the memory of a task.
CELL, BUCKET = 2, 1024


@dataclass(frozen=True)
class Index:
    """seeds: cell, bucket, seed and n (slots of the bucket); slots: bucket, slot, member (a digest), keep_id and group_size."""

    seeds: DataFrame
    slots: DataFrame
    cells: int


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, digest and characters of each text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(F.translate(text, SPACES, ""), 256)).alias("digest"), F.char_length(text).cast("long").alias("chars"))


def winners(rows: DataFrame) -> DataFrame:
    """One row for each digest: who stays, its characters, and the size of the group."""
    best = F.min(F.struct((-F.col("chars")).alias("less"), "doc_id"))
    grouped = rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    return grouped.select("digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.less")).alias("chars"), "group_size")


def _matrix(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, perfect_hash.WIDTH)


def _cell(cells: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(cells))


def build_index(history: DataFrame) -> Index:
    """The index of a history, which has distinct digests (see :func:`winners`)."""
    cells = history.count() // CELL + 1

    def build(part: pd.DataFrame) -> pd.DataFrame:
        local = part["cell"].to_numpy() % BUCKET
        seeds, slot = perfect_hash.build(_matrix(part["digest"]), local)
        return part.assign(seed=seeds[local], slot=slot, n=len(part), first=~part["cell"].duplicated())

    dealt = history.select("digest", "keep_id", "group_size", _cell(cells).alias("cell")).withColumn("bucket", F.floor(F.col("cell") / BUCKET))
    kinds = "digest binary, keep_id long, group_size long, cell long, bucket long, seed long, slot long, n long, first boolean"
    placed = written(dealt.groupBy("bucket").applyInPandas(build, kinds))
    slots = placed.select("bucket", "slot", F.col("digest").alias("member"), "keep_id", "group_size")
    return Index(placed.where("first").select("cell", "bucket", "seed", "n"), slots, cells)


def _slots(digests: pa.Array, seeds: pa.Array, sizes: pa.Array) -> pa.Array:
    """The slot of each digest, -1 if its cell has no seed."""
    held = np.flatnonzero(seeds.is_valid().to_numpy(zero_copy_only=False))
    found = np.full(len(digests), -1, np.int64)
    if len(held):
        digests, seeds, sizes = (c.take(pa.array(held)) for c in (digests, seeds, sizes))
        found[held] = perfect_hash.slots_by_seed(_matrix(digests.to_pylist()), seeds.to_numpy(), sizes.to_numpy())
    return pa.array(found)


def look_up(rows: DataFrame, index: Index) -> DataFrame:
    """``rows`` (with a digest) and what the digest's slot says: keep_id and group_size, null if it isn't a member."""
    seeded = rows.withColumn("cell", _cell(index.cells)).join(index.seeds, "cell", "left").withColumn("slot", F.arrow_udf(_slots, "long")("digest", "seed", "n"))
    found = seeded.drop("cell", "seed", "n").join(index.slots, ["bucket", "slot"], "left")
    same = F.col("member") == F.col("digest")
    return found.select(*rows.columns, *[F.when(same, F.col(c)).alias(c) for c in ("keep_id", "group_size")])


def _decided(found: DataFrame) -> DataFrame:
    return found.select("doc_id", "digest", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"))


def against_history(docs: DataFrame, history: DataFrame) -> DataFrame:
    """What happens to each document given the winners of earlier ones: doc_id, digest, keep_id, group_size, kept.

    A document whose text is in the history goes, unless it is itself the winner there. Others stay if
    they win their own group. Rows that share a doc_id stand or fall together.
    """
    found = checkpointed(look_up(fingerprints(docs), build_index(history)))
    new = found.where("keep_id is null").drop("keep_id", "group_size")
    grouped = new.join(winners(new).drop("chars"), "digest")
    return _decided(found.where("keep_id is not null").unionByName(grouped))


def deduplicate(docs: DataFrame) -> DataFrame:
    """What happens to each document of one table, whose own distinct digests are the history.

    One row for each row of ``docs``: doc_id, digest, keep_id, group_size, kept. No row is lost: null
    texts count as empty and form one group with the empty and blank ones.
    """
    rows = checkpointed(fingerprints(docs))
    return _decided(look_up(rows, build_index(checkpointed(winners(rows)))))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    gone = deduplicate(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def run_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the document that stays for its text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return deduplicate(docs).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
