"""Removal of every passage that stands more than once in a corpus, byte by byte.

A byte goes if it lies in a string of 200 bytes that also starts anywhere else. To bring equal strings
together, each is keyed by the smallest hash of the 32-byte runs inside it. Neighbouring strings mostly
share their key and travel as one stretch of text. A stretch whose key is found nowhere else is settled,
unless it holds the key's run twice. So is one whose key is only found in equal stretches: all of it is
repeated. What is left is dealt into buckets by key, equal stretches once, with their number, and each
bucket merges the Burrows-Wheeler transforms of its shards to find the repeated strings.

Where very many documents share a line, its key has as many different surroundings and would outgrow
any bucket. The strings of such keys are dealt one by one, by digests of their own, and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shard_merge import LENGTH, gram_hashes, repeats
from farebox.llm.texts import as_bytes, written

#: Bytes of the runs whose hashes are keys.
RUN = 32
#: Bytes of text in a bucket on average, and of one key in a bucket at most; bounds the memory of a task.
BUCKET = 1_000_000

#: Strings in a batch of those dealt one by one.
STRINGS = 1 << 16

STRETCH = pa.struct([("key", pa.int64()), ("digest", pa.int64()), ("since", pa.int32()), ("size", pa.int32()), ("twice", pa.bool_())])


def keys(runs: np.ndarray) -> np.ndarray:
    """The key of every string of LENGTH bytes: the smallest of the hashes of the runs inside it."""
    least, width, needed = runs, 1, LENGTH - RUN + 1
    while width < needed:
        more = min(width, needed - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    return least


def stretches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stretches of strings with one key: key, digest of the bytes, start, size, and whether the key's run is in it twice."""
    import xxhash

    for batch in batches:
        found, offsets = [], [0]
        for text in as_bytes(batch):
            if len(text) >= LENGTH:
                runs = gram_hashes(np.frombuffer(text, np.uint8), RUN)
                own = keys(runs)
                since = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                size = np.diff(np.r_[since, len(own)]) + LENGTH - 1
                digest = np.array([xxhash.xxh3_64_intdigest(text[a : a + n]) for a, n in zip(since.tolist(), size.tolist(), strict=True)], np.uint64)
                twice = [np.count_nonzero(runs[a : a + n - RUN + 1] == own[a]) > 1 for a, n in zip(since.tolist(), size.tolist(), strict=True)]
                found.append((own[since].view(np.int64), digest.view(np.int64), since.astype(np.int32), size.astype(np.int32), np.array(twice)))
                offsets.append(offsets[-1] + len(since))
            else:
                offsets.append(offsets[-1])
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * len(STRETCH)
        yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STRETCH, strict=True)], fields=list(STRETCH)))


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every string of LENGTH bytes in stretches (key, digest, times, bytes): its own digest, and where it starts."""
    import xxhash

    for batch in batches:
        texts = as_bytes(batch.column("bytes"))
        ends = np.cumsum([len(t) - LENGTH + 1 for t in texts], dtype=np.int64)
        for since in range(0, int(ends[-1]) if len(ends) else 0, STRINGS):
            number = np.arange(since, min(since + STRINGS, ends[-1]))
            row = np.searchsorted(ends, number, "right")
            at = number - np.r_[0, ends][row]
            strings = [xxhash.xxh3_128_digest(texts[i][a : a + LENGTH]) for i, a in zip(row.tolist(), at.tolist(), strict=True)]
            own = [batch.column(c).take(pa.array(row)) for c in ("key", "digest", "times")]
            yield pa.RecordBatch.from_arrays([pa.array(strings, pa.binary()), *own, pa.array(at, pa.int32())], ["string", "key", "digest", "times", "at"])


def joined_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The runs (first, last) that each list of starts forms."""
    for batch in batches:
        found = []
        for starts in batch.to_pylist():
            starts = np.sort(np.array(starts, np.int64))
            gaps = np.flatnonzero(np.diff(starts) > 1)
            found.append([{"first": a, "last": b} for a, b in zip(starts[np.r_[0, gaps + 1]].tolist(), starts[np.r_[gaps, -1]].tolist(), strict=True)])
        yield pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))


def crowded_runs(kinds: DataFrame) -> DataFrame:
    """Like :func:`repeated_starts` for stretches whose keys outgrow a bucket; no task gathers a key."""
    strings = kinds.select("key", "digest", "times", "bytes").mapInArrow(single_strings, "string binary, key long, digest long, times long, at int")
    # equal strings have one key; joined by both, they are dealt anew, which lets Spark split a string that very many stretches hold
    again = strings.groupBy("string").agg(F.sum("times").alias("n"), F.min("key").alias("key")).where("n > 1").select("string", "key")
    starts = strings.join(again, ["string", "key"], "left_semi").groupBy("key", "digest").agg(F.collect_list("at").alias("starts"))
    return starts.select("key", "digest", F.arrow_udf(joined_starts, "array<struct<first:int,last:int>>")("starts").alias("runs"))


def repeated_starts(part: pd.DataFrame) -> pd.DataFrame:
    """key, digest and the runs (first, last) of repeated strings' starts in each stretch of a bucket."""
    found = []
    for own in repeats([bytes(t) for t in part["bytes"]], part["times"].to_numpy()):
        edges = np.flatnonzero(np.diff(np.r_[0, own.astype(np.int8), 0]))
        found.append([{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)])
    part = part[["key", "digest"]].assign(runs=found)
    return part[part["runs"].str.len() > 0]


def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """What is left of each text without the given spans (start, end), and the number of runs removed."""
    for texts, spans in batches:
        kept, runs = [], []
        for text, own in zip(as_bytes(texts), spans.to_pylist(), strict=True):
            edges = np.zeros(len(text) + 1, np.int32)
            for s in own or ():
                edges[s["start"]] += 1
                edges[s["end"]] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            runs.append(int(np.count_nonzero(np.diff(np.r_[0, gone.astype(np.int8)]) > 0)))
        yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], names=["kept", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, kept (the bytes left, which may cut a character) and n_spans (maximal runs removed).

    Matches never cross documents but may lie in one. All copies go, the first one too. Texts under
    LENGTH bytes, null and empty ones lose nothing. Ids must be unique.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    places = texts.select("doc_id", F.explode(F.arrow_udf(stretches, "array<struct<key:long,digest:long,since:int,size:int,twice:boolean>>").asNondeterministic()("text")).alias("s")).select("doc_id", "s.*")
    shared = places.groupBy("key").agg(
        (F.count("*") + F.max(F.col("twice").cast("int"))).alias("n"), (F.sum("size") > BUCKET).alias("crowded"),
        ((F.count("*") > 1) & (F.min("digest") == F.max("digest"))).alias("alike"),
    )
    found = written(places.join(shared.where("n > 1").drop("n"), "key").drop("twice"))
    whole = found.where("alike").select("doc_id", F.struct(F.col("since").alias("start"), (F.col("since") + F.col("size")).alias("end")).alias("span"))
    held = found.where("not alike")
    kinds = held.groupBy("key", "digest", "crowded").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "since", "size")).alias("at"))
    total = held.agg(F.sum("size")).first()[0] or 0
    kinds = kinds.select("key", "digest", "crowded", "times", "at.*").join(texts, "doc_id")
    piece = F.substring(F.col("text").cast("binary"), F.col("since") + 1, F.col("size"))
    kinds = kinds.select("key", "digest", "crowded", "times", piece.alias("bytes"), F.pmod(F.xxhash64("key"), F.lit(total // BUCKET + 1)).alias("bucket"))
    runs = kinds.where("not crowded").groupBy("bucket").applyInPandas(repeated_starts, "key long, digest long, runs array<struct<first:int,last:int>>")
    runs = runs.unionByName(crowded_runs(kinds.where("crowded")))
    spans = held.join(runs, ["key", "digest"]).select("doc_id", "since", F.explode("runs").alias("r"))
    span = F.struct((F.col("since") + F.col("r.first")).alias("start"), (F.col("since") + F.col("r.last") + LENGTH).alias("end"))
    spans = spans.select("doc_id", span.alias("span")).unionByName(whole).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    removed = F.arrow_udf(cut, "kept binary, n_spans long").asNondeterministic()("text", "spans")
    result = texts.join(spans, "doc_id", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("r"))
    return result.select("doc_id", "n_bytes", "r.kept", "r.n_spans")


def run_remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is removed, and the digest of what is left."""
    left = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed")
    return left.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
