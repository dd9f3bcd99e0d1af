"""Stupid-backoff language-model scores of documents from the corpus's own n-gram counts.

Documents are dealt into buckets. Each bucket sends its distinct n-grams' hashes, with their counts, to
the tasks that hold these ranges of the hash; there they are added up over all buckets, and the totals
go back in the same order. So an n-gram crosses the network once for each bucket, not for each use.

A document is scored by the others: its own counts are taken off. The score of a word after its context
is their joint count over the context's count; if the other documents don't have them together, a
shorter context is used, at a discount.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.texts import WordHashes, as_bytes, dealt, windows, word_count

#: Bytes of text in a bucket, and words whose n-grams meet in one task, on average; both bound memory.
BUCKET, RANGE = 8_000_000, 4_000_000
ORDER, DISCOUNT = 2, 0.4


def _packed(counts: np.ndarray) -> bytes:
    """Counts, most of them small, in little space."""
    return zlib.compress(counts.astype(np.int64).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.int64)


def _grams(flat: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams inside the texts, and the position of each one's last word."""
    found = windows(flat, n)
    last = np.arange(len(found)) + n - 1
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole = text[last] == text[last - n + 1] if len(last) else np.zeros(0, bool)
    return found[whole], last[whole]


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, their counts, and for each value its place among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]] if len(values) else np.zeros(0, bool)
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], np.diff(np.r_[np.flatnonzero(new), len(values)]), place


def count_grams(buckets: DataFrame, order: int, ranges: int) -> DataFrame:
    """_bucket, n, range and totals: corpus-wide counts of a bucket's distinct n-grams, in order of their hashes."""
    half = np.uint64(32)

    def send(part: pa.Table) -> pa.Table:
        flat, starts = WordHashes().of(as_bytes(part.column("text").combine_chunks()))
        rows = []
        for n in range(1, order + 1):
            values, counts, _ = _numbered(_grams(flat, starts, n)[0])
            edges = np.searchsorted((values >> half) * np.uint64(ranges) >> half, np.arange(ranges + 1, dtype=np.uint64))
            rows += [(part.column("_bucket")[0].as_py(), n, r, values[a:b].tobytes(), _packed(counts[a:b])) for r, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
        kinds = {"_bucket": pa.int64(), "n": pa.int32(), "range": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()}
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds.values(), strict=True)], names=list(kinds))

    def add(part: pa.Table) -> pa.Table:
        hashes, counts = (part.column(c).to_pylist() for c in ("hashes", "counts"))
        _, _, place = _numbered(np.frombuffer(b"".join(hashes), np.uint64))
        totals = np.bincount(place, np.concatenate([_unpacked(c) for c in counts])).astype(np.int64)[place]
        ends = np.cumsum([len(h) // 8 for h in hashes])
        own = pa.array([_packed(t) for t in np.split(totals, ends[:-1])], pa.binary())
        return part.select(["_bucket", "n", "range"]).append_column("totals", own)

    sent = buckets.groupBy("_bucket").applyInArrow(send, "_bucket long, n int, range long, hashes binary, counts binary")
    return sent.groupBy("n", "range").applyInArrow(add, "_bucket long, n int, range long, totals binary")


def score(docs: DataFrame, order: int = ORDER, discount: float = DISCOUNT) -> DataFrame:
    """doc_id, n_words, n_known (words whose longest context is known from other documents) and log_score.

    log_score is the sum of the words' natural logarithms; a word that no other document has counts as if
    seen once. Texts without words score 0. Equal ids are scored as separate documents.
    """
    sizes = docs.agg(F.coalesce(F.sum(word_count("text")), F.lit(0))).first()[0]
    buckets = dealt(docs.select("doc_id", "text"), BUCKET)
    totals = count_grams(buckets, order, sizes // RANGE + 1)

    def judge(part: pa.Table, counted: pa.Table) -> pa.Table:
        flat, starts = WordHashes().of(as_bytes(part.column("text").combine_chunks()))
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        counted = counted.sort_by([("n", "ascending"), ("range", "ascending")])
        orders = counted.column("n").to_numpy()
        result, context = np.zeros(len(flat)), None
        known = np.zeros(len(flat), bool)
        for n in range(1, order + 1):
            found, last = _grams(flat, starts, n)
            _, _, place = _numbered(found)
            held = counted.filter(pa.array(orders == n)).column("totals").to_pylist()
            # the same n-gram in the same text: its own count is taken off
            _, own, mine = _numbered(place * len(starts) + text[last])
            others = np.concatenate([np.zeros(0, np.int64), *map(_unpacked, held)])[place] - own[mine]
            if n == 1:
                result[last] = np.log(np.maximum(others, 1) / max(1, sizes))
            else:
                before = np.maximum(context[last - 1], 1)
                known = np.zeros(len(flat), bool)
                known[last] = others > 0
                result[last] = np.where(others > 0, np.log(np.maximum(others, 1) / np.maximum(before, others)), result[last] + np.log(discount))
            context = np.zeros(len(flat), np.int64)
            context[last] = others
        add = lambda values: np.bincount(text, values, len(starts) - 1)
        return pa.table({"doc_id": part.column("doc_id"), "n_words": np.diff(starts), "n_known": add(known).astype(np.int64), "log_score": add(result)})

    return buckets.groupBy("_bucket").cogroup(totals.groupBy("_bucket")).applyInArrow(judge, "doc_id long, n_words long, n_known long, log_score double")


def run_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The score of every document, in total and for each word."""
    scored = score(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
