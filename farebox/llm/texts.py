"""Helpers for whole texts inside Arrow batches: words, word hashes and shingle sets.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. ``bytes.split()`` cuts at exactly these six, and UTF-8 never uses their bytes
inside another character, so texts stay bytes and are never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import run_dir, shared_dir

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

#: Odd multipliers that mix a window of word hashes into one 64-bit hash.
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
#: Distinct words a task remembers before it starts afresh; bounds its memory, not its results.
MEMORY = 300_000


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives none."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def in_parts(texts: list[bytes], size: int = 2_000_000) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``size`` bytes, so that what is made of them stays small."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    yield part


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps don't repeat its work."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but as Parquet: packed more tightly, and read column by column."""
    folder = run_dir(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def dealt(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` with a column _bucket; a bucket holds about ``size`` bytes of text, and no document is cut."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(total // size + 1)))


class WordHashes(dict):
    """64-bit hash of each word, computed once for each distinct word of a task."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' hashes in one array, and where each text starts in it (and the end)."""
        hashes = [np.zeros(0, np.uint64)]
        for text in texts:
            if len(self) > MEMORY:
                self.clear()
            hashes.append(np.fromiter(map(self.__getitem__, text.split()), np.uint64))
        return np.concatenate(hashes), np.cumsum([len(h) for h in hashes])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n < 1:
        return words[:0]
    mixed = words[:n].copy()
    for i in range(1, size):
        mixed ^= mixed >> np.uint64(29)
        mixed *= MIX[i % len(MIX)]
        mixed += words[i : i + n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[0]
    return mixed


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashed shingles of ``size`` words; a shorter text is one shingle, an empty one none."""
    return distinct(windows(words, min(size, len(words)))) if len(words) else words
