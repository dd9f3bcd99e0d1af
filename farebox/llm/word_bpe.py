"""Encoding and decoding with a word-level BPE vocabulary, each distinct word encoded once.

Documents travel in compressed blocks. Each block is split into its distinct words, and all blocks' words
meet in one table, dealt by a checksum, where the tokeniser encodes each distinct word once. The ids go
back to the blocks in the order of the words, and every document looks up its words' ids by position.
Decoding joins the ids to the vocabulary's pieces.

This is exact because no token of such a vocabulary spans white space. Only the usual Latin letters
and ASCII are split further, at the boundaries that the vocabulary's own splitter uses.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.texts import MEMORY

VOCABULARY = "word_bpe_49k.json"
#: Bytes of text in a block, unless one text is longer; bounds the memory of a task.
BLOCK = 4_000_000
#: Bytes of text for each range of words, and ranges at most, so that what the blocks send grows no faster than the text.
RANGE, RANGES = 12_000_000, 4096

#: Latin letters that keep their form when normalised.
LETTERS = "a-zß-öø-ÿ"
PLAIN = re.compile(rf"[^\t-\r -~{LETTERS}À-ÖØ-Þ]|<\|")
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\s0-9{LETTERS}]+")


def pieces(text: str) -> list[str]:
    """Parts of a text whose encodings, one after another, are the text's encoding."""
    if PLAIN.search(text):
        return [w.decode() for w in text.encode().split()]
    return PIECES.findall(text.lower())


@lru_cache(maxsize=1)
def load(path: str):
    """The tokeniser in the file, without truncation or padding; a worker process keeps the last one."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads of its own cost memory
    from tokenizers import Tokenizer

    tokeniser = Tokenizer.from_file(path)
    tokeniser.no_truncation()
    tokeniser.no_padding()
    return tokeniser


@lru_cache(maxsize=1)
def vocabulary_pieces(path: str) -> np.ndarray:
    """The piece of every token id."""
    tokeniser = load(path)
    return np.array([tokeniser.id_to_token(i) for i in range(tokeniser.get_vocab_size())], object)


def numbered(texts: list[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """Distinct pieces in the order they first come, and each text as places among them."""
    places = defaultdict(int)
    places.default_factory = places.__len__
    texts = [np.fromiter(map(places.__getitem__, pieces(t or "")), np.int32) for t in texts]
    return list(places), texts


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` in compressed blocks of about BLOCK bytes of text: block (an id) and rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)) // BLOCK
            edges = np.r_[np.flatnonzero(np.r_[True, ends[1:] != ends[:-1]]), len(ends)] if len(ends) else [0]
            for since, upto in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(batch.slice(since, upto - since))
                rows = sink.getvalue().to_pybytes()
                yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_64_intdigest(rows) >> 1]), pa.array([rows], pa.binary())], ["block", "rows"])

    return docs.mapInArrow(pack, "block long, rows binary")


def unpacked(part: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(rows.as_py()).read_all() for rows in part.column("rows"))


def _row(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(kinds.items())})


def word_table(blocks: DataFrame, path: str, ranges: int) -> DataFrame:
    """block, range and ids: the token ids of a block's distinct words of one range, in their order.

    Words are dealt into ranges by a checksum. All uses of a word meet in its range, where it is encoded once.
    The rows of a range stream past the words that are encoded already, so a range may hold any number of them.
    """

    def send(part: pa.Table) -> pa.Table:
        own, _ = numbered(unpacked(part).column("text").to_pylist())
        lists = defaultdict(list)
        for word in own:
            lists[range_of(word, ranges)].append(word)
        block = part.column("block")[0].as_py()
        rows = [(block, r, zlib.compress("\n".join(words).encode(), 1)) for r, words in lists.items()]
        return _row(rows, {"block": pa.int64(), "range": pa.int32(), "words": pa.binary()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokeniser, ids = load(path), {}
        for batch in batches:
            for block, number, sent in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(ids) > MEMORY:
                    ids.clear()
                words = zlib.decompress(sent).decode().split("\n")
                new = [w for w in words if w not in ids]
                for i in range(0, len(new), 4096):
                    found = tokeniser.encode_batch_fast(new[i : i + 4096], add_special_tokens=False)
                    ids.update((w, np.array(e.ids, np.int32).tobytes()) for w, e in zip(new[i : i + 4096], found, strict=True))
                sizes = np.array([len(ids[w]) // 4 for w in words], np.int32).tobytes()
                row = (block, number, zlib.compress(sizes + b"".join(ids[w] for w in words), 1), len(words))
                kinds = {"block": pa.int64(), "range": pa.int32(), "ids": pa.binary(), "n": pa.int32()}
                yield from _row([row], kinds).to_batches()

    sent = blocks.groupBy("block").applyInArrow(send, "block long, range int, words binary")
    return sent.repartition("range").sortWithinPartitions("range").mapInArrow(encode, "block long, range int, ids binary, n int")


def range_of(word: str, ranges: int) -> int:
    return zlib.crc32(word.encode()) % ranges


def ids_by_position(own: list[str], words: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block's distinct words, and where each word's begin (and the end), from its rows of the table."""
    sizes, ids = [], []
    words = words.sort_by("range")
    for held, n in zip(words.column("ids").to_pylist(), words.column("n").to_pylist(), strict=True):
        both = np.frombuffer(zlib.decompress(held), np.int32)
        sizes.append(both[:n])
        ids.append(both[n:])
    order = np.argsort(np.array([range_of(w, ranges) for w in own], np.int64), kind="stable")
    sizes, ids = np.concatenate([np.zeros(0, np.int32), *sizes]), np.concatenate([np.zeros(0, np.int32), *ids])
    starts = np.zeros((len(own), 2), np.int64)
    starts[order, 1] = np.cumsum(sizes)
    starts[order, 0] = starts[order, 1] - sizes
    return ids, starts


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with token_ids, and with decoded, the text that these ids give back.

    Null and blank texts have no tokens and decode to an empty text. Special tokens' strings in a text
    count as these tokens. Columns named token_ids or decoded are replaced.
    """
    docs = docs.drop("token_ids", "decoded")
    ranges = min((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE + 1, RANGES)
    blocks = packed(docs)
    table = word_table(blocks, path, ranges)
    schema = docs.withColumns({"token_ids": F.array().cast("array<int>"), "decoded": F.lit("")}).schema

    def assemble(part: pa.Table, words: pa.Table) -> pa.Table:
        rows = unpacked(part)
        own, texts = numbered(rows.column("text").to_pylist())
        tokens, places = ids_by_position(own, words, ranges)
        piece = vocabulary_pieces(path)
        ids, decoded = [], []
        for at in texts:
            since, sizes = places[at, 0], places[at, 1] - places[at, 0]
            upto = np.cumsum(sizes)
            ids.append(tokens[np.arange(upto[-1] if len(upto) else 0) + np.repeat(since - upto + sizes, sizes)])
            decoded.append(" ".join(piece[ids[-1]].tolist()))
        offsets = pa.array(np.r_[0, np.cumsum([len(i) for i in ids])], pa.int32())
        encoded = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
        return rows.append_column("token_ids", encoded).append_column("decoded", pa.array(decoded, pa.string()))

    return blocks.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(assemble, schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    docs = encode(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"), default_vocabulary())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
