"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with the same set of shingles collapse first. The others are sorted once for each tree of
the forest, each time by another stretch of their signatures, so that similar documents lie close
together. A document's candidates are its neighbours with a long common prefix. The prefix must be
longer the further away the neighbour is: sparse regions are searched at a shallow depth, dense ones
at a deeper one, and no region is ever paired up as a whole.

Links are decided on full sets, in cells of bounded size. Candidates that hang together and fit one
cell meet there. Larger clusters are cut into cells along a few trees first, which joins copies of the
same text. Then only candidates that are still apart meet, so a document is sent as often as it has
such candidates, not as often as its cluster has cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components, local_roots
from farebox.llm.texts import WordHashes, as_bytes, checkpointed, shingle_set

#: Values in a signature, of a byte each. A sketch holds half a byte of each.
SIGNATURE = 128
#: Trees of the forest, the values that neighbours share at least, and those that a tree sorts by.
TREES, SHARED, DEPTH = 32, 4, 8
#: Neighbours this near need SHARED values in common; one more each time the distance doubles.
NEAR = 64
#: Part of the sketch that must agree to compare full sets. Similar sets (0.8) fall below it about twice in 100,000 pairs.
LIKELY = 0.67
#: Documents, and bytes of text, that one cell holds. A longer text has a cell of its own.
CELL, CELL_BYTES = 1024, 16_000_000
#: Trees along which large clusters are cut into cells.
CUTS = (0, 11, 22)

FINGERPRINT = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("signature", pa.binary()), ("sketch", pa.binary())])
_FACTORS = np.random.default_rng(20).integers(1, 2**63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the smallest hash under each of SIGNATURE functions."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, i : i + 4096]).min(axis=1), out=least)
    return (least ^ (least >> np.uint64(29))).astype(np.uint8).tobytes()


def sketch(values: bytes) -> bytes:
    """The lower half of each byte of a signature, two to a byte."""
    low = np.frombuffer(values, np.uint8) & 15
    return (low[::2] << 4 | low[1::2]).tobytes()


def sets_of(texts: list[bytes], size: int, hashes: WordHashes) -> list[np.ndarray]:
    """The shingle set of each text, A-Z in lower case."""
    flat, starts = hashes.of([t.lower() for t in texts])
    return [shingle_set(flat[starts[i] : starts[i + 1]], size) for i in range(len(texts))]


def fingerprint(size: int):
    """A function column: number of shingles, an id of the set, its signature and its sketch."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import xxhash

        hashes = WordHashes()
        for batch in batches:
            sets = sets_of(as_bytes(batch), size, hashes)
            signatures = [signature(s) for s in sets]
            columns = [len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], signatures, [sketch(s) for s in signatures]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FINGERPRINT, strict=True)], fields=list(FINGERPRINT))

    return F.arrow_udf(of, "n_shingles long, set_id binary, signature binary, sketch binary").asNondeterministic()


def neighbours(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Columns ``names`` of sorted rows (see :func:`in_trees`), and the positions of each two likely neighbours."""
    furthest = NEAR << (DEPTH - SHARED)
    kept: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in (*names, "tree")]
        rows += [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("prefix", "sketch")]
        if kept is not None:
            rows = [np.concatenate(x) for x in zip(kept, rows, strict=True)]
        *columns, tree, prefix, sketches = rows
        found = []
        for away in range(1, min(furthest, len(tree) - 1) + 1):
            depth = SHARED + max(0, (away - 1).bit_length() - NEAR.bit_length() + 1)
            near = np.flatnonzero((tree[away:] == tree[:-away]) & (prefix[away:, :depth] == prefix[:-away, :depth]).all(axis=1))
            if not len(near):
                if depth == SHARED:
                    break
                continue
            unlike = sketches[near] ^ sketches[near + away]
            agree = ((unlike < 16).sum(axis=1) + (unlike & 15 == 0).sum(axis=1)) / SIGNATURE
            near = near[agree >= LIKELY]
            found.append(np.stack([near, near + away]))
        kept = [x[-furthest:] for x in rows]
        if found:
            yield columns, *np.concatenate(found, axis=1)


def stars(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the pairs of positions (a, b) join: from each document to the smallest id it reaches.

    Trees and cells that hold the same group then make the same links, which count once.
    """
    root = local_roots(len(ids), a, b)
    smallest = ids.copy()
    np.minimum.at(smallest, root, ids)
    smallest = smallest[root]
    linked = ids != smallest
    return ids[linked], smallest[linked]


def rough_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join likely neighbours."""
    for (ids,), a, b in neighbours(batches, "doc_id"):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(ids, a, b)], ["a", "b"])


def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with a likely neighbour that no link has reached and no cell has compared, with both cells (one, two)."""
    for (ids, roots, cells), a, b in neighbours(batches, "doc_id", "root", "cell"):
        left = (roots[a] != roots[b]) & (cells[a] != cells[b])
        a, b = a[left], b[left]
        one, two = np.minimum(cells[a], cells[b]), np.maximum(cells[a], cells[b])
        rows = np.unique(np.stack([np.r_[ids[a], ids[b]], np.r_[one, one], np.r_[two, two]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["doc_id", "one", "two"])


def in_trees(sets: DataFrame, trees: range | tuple[int, ...], *first: str) -> DataFrame:
    """``sets`` (doc_id, signature, sketch and more) once for each tree, in its order, within ``first`` if given."""
    rows = sets.withColumn("tree", F.explode(F.array(*map(F.lit, trees))))
    start = F.col("tree") * (SIGNATURE // TREES) + 1
    rows = rows.withColumn("prefix", F.concat("signature", "signature").substr(start, F.lit(DEPTH))).drop("signature")
    order = ["tree", *first, "prefix", "sketch", "doc_id"]
    # a range of the order for each task splits even a region that holds much of the corpus
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    number = np.cumsum(np.r_[True, values[1:] != values[:-1]]) - 1
    common = np.bincount(number)[number] > 1
    owner, number = owner[common], number[common]
    shared = np.zeros((len(sets), len(sets)))
    edges = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else -1) + 4097, 4096))
    for since, upto in zip(edges[:-1], edges[1:], strict=True):
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[since:upto], number[since:upto] % 4096] = 1
        shared += part @ part.T
    union = sizes[:, None] + sizes[None, :] - shared
    a, b = np.nonzero(100 * shared >= percent * union)
    return a[a < b], b[a < b]


def compared(members: DataFrame, cells: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join similar documents of each cell (one, two), decided on full sets."""

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        pairs = similar_pairs(sets_of([t.encode() for t in cell["text"]], size, WordHashes()), percent)
        return pd.DataFrame(dict(zip("ab", stars(cell["doc_id"].to_numpy(), *pairs), strict=True)))

    texts = members.select("doc_id", "text").join(cells, "doc_id")
    return texts.groupBy("one", "two").applyInPandas(links, "a long, b long")


def cut(most: int, most_bytes: int):
    """A function of sorted rows that deals them into cells (doc_id, cell, home).

    The document that opens a cell also ends the one before, so that links run on from cell to cell.
    ``home`` marks one cell for each document.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, last, held, held_bytes = TaskContext.get().partitionId() << 33, None, 0, 0
        for batch in batches:
            rows = []
            for doc_id, tree, root, size in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tree", "root", "size")), strict=True):
                full = held == most or held_bytes + size > most_bytes
                if full and last == (tree, root) and size <= most_bytes:
                    rows.append((doc_id, number, False))
                if full or last != (tree, root):
                    number, last, held, held_bytes = number + 1, (tree, root), 0, 0
                rows.append((doc_id, number, tree == CUTS[0]))
                held, held_bytes = held + 1, held_bytes + size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "cell", "home"])

    return cells


def confirmed(members: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between similar documents among ``members`` (doc_id, text, and root, the cluster of likely candidates)."""
    sized = members.select("doc_id", "root", F.octet_length("text").alias("size"))
    fits = (F.count("*") <= CELL) & (F.sum("size") <= CELL_BYTES)
    sized = checkpointed(sized.join(sized.groupBy("root").agg(fits.alias("fits")), "root"))
    cells = sized.where("fits").select("doc_id", F.col("root").alias("one"), F.lit(None).cast("long").alias("two"))
    large = sized.where("not fits").drop("fits").join(sets.select("doc_id", "signature", "sketch"), "doc_id")
    if sized.where("not fits").isEmpty():
        return compared(members, cells, size, percent)
    runs = checkpointed(in_trees(large, CUTS, "root").mapInArrow(cut(CELL, CELL_BYTES), "doc_id long, cell long, home boolean"))
    cells = cells.unionByName(runs.select("doc_id", F.col("cell").alias("one"), F.col("cell").alias("two")))
    links = checkpointed(compared(members, cells, size, percent))
    joined = components(links).withColumnRenamed("node", "doc_id")
    placed = large.drop("root", "size").join(runs.where("home").drop("home"), "doc_id").join(joined, "doc_id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "doc_id"))
    left = in_trees(placed, range(TREES)).mapInArrow(apart, "doc_id long, one long, two long").distinct()
    return links.unionByName(compared(members, left, size, percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each document.

    Documents are linked if their shingle sets overlap by ``percent`` of the union; component_id is the
    smallest id that links reach, and that document is kept. A text of fewer than ``size`` words is one
    shingle. Null and blank texts have none, link with nothing and are kept. Ids must be unique; rows
    that repeat an id are taken as one document by their smallest fingerprint.
    """
    rows = docs.select("doc_id", fingerprint(size)("text").alias("f")).select("doc_id", "f.*")
    rows = checkpointed(rows)
    own = F.when(F.col("n_shingles") > 0, F.col("set_id")).otherwise(F.col("doc_id").cast("string").cast("binary"))
    rows = rows.withColumn("set_id", own)
    sets = rows.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "signature", "sketch")).alias("s"))
    sets = checkpointed(sets.select("set_id", "s.*"))
    filled = sets.where("n_shingles > 0").select("doc_id", "signature", "sketch")
    clusters = components(in_trees(filled, range(TREES)).mapInArrow(rough_links, "a long, b long"))
    members = checkpointed(docs.select("doc_id", "text").join(clusters.withColumnRenamed("node", "doc_id"), "doc_id"))
    similar = components(confirmed(members, filled, size, percent))
    found = sets.join(similar, F.col("doc_id") == F.col("node"), "left").select("set_id", F.coalesce("root", "doc_id").alias("component_id"))
    return rows.join(found, "set_id").select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    gone = near_duplicates(docs, size, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), size=4)
