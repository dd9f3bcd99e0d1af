"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text blocks, each named by the elements around it. Repeated runs of names
are folded into a group. Then the distinct streams of a host are aligned one after the other: what only some
of them have becomes optional. The result is the host's wrapper, a regular expression without unions, whose
parts are slots for text. In writing, ``?`` says that the slot before it is optional, and ``+3`` that the last
three slots may repeat: ``/h2 /p +1 /ul/li +1 ? +3``.

What fills a slot over all pages of the host tells what it is for: one with the same few texts everywhere, or
mostly links, belongs to the template. Slots in an article outrank others, and menus, footers, adverts and the like
are known by their elements and classes. A page's main text is what stands in its best slots.

Null or empty pages have an empty text. Pages without a host share one wrapper. Repeated rows are treated one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.markup import INSIDE, OUTSIDE, blocks
from farebox.llm.texts import checkpointed
from farebox.llm.url_rules import host_and_path
from farebox.session import run_dir

#: Longest run of blocks that is recognised when it repeats.
RUN = 8
#: Streams that one task aligns.
STREAMS = 500
#: What a slot is for, from worst to best.
AROUND, TEMPLATE, TEXT, ARTICLE = range(4)
#: A slot belongs to the template if it has fewer distinct texts than this share of the distinct pages,
#: at least PAGES of them. Inside an article, where titles and standard lines recur, it takes less variety.
VARIETY, ARTICLE_VARIETY, PAGES = 0.2, 0.02, 20


def fold(names: list[str]) -> tuple[list[str], list[int], set[tuple[int, int]]]:
    """The names without repeated runs, each name's place in them, and the runs (start, end) that repeat."""
    slots, places, repeats, i = [], [], set(), 0
    while i < len(names):
        for size in range(1, min(RUN, len(slots)) + 1):
            if slots[-size:] == names[i : i + size]:
                places += range(len(slots) - size, len(slots))
                repeats.add((len(slots) - size, len(slots)))
                i += size
                break
        else:
            slots.append(names[i])
            places.append(len(slots) - 1)
            i += 1
    return slots, places, repeats


def written(slots: list[str], optional: set[int], repeats: set[tuple[int, int]]) -> str:
    """A wrapper as text."""
    out = []
    for i, name in enumerate(slots):
        out += [name] + ["?"] * (i in optional)
        out += sorted(f"+{end - start}" for start, end in repeats if end == i + 1)
    return " ".join(out)


@lru_cache(maxsize=10_000)
def read(wrapper: str) -> tuple[list[str], set[int], set[tuple[int, int]]]:
    """Slots, optional slots and repeated runs of a wrapper."""
    slots, optional, repeats = [], set(), set()
    for part in wrapper.split():
        if part == "?":
            optional.add(len(slots) - 1)
        elif part[0] == "+":
            repeats.add((len(slots) - int(part[1:]), len(slots)))
        else:
            slots.append(part)
    return slots, optional, repeats


def align(first: str, second: str) -> str:
    """The wrapper of everything that either wrapper fits."""
    sides = [read(first), read(second)]
    slots, optional, places = [], set(), [{}, {}]
    for same, a, b, c, d in SequenceMatcher(None, sides[0][0], sides[1][0], autojunk=False).get_opcodes():
        if same == "equal":
            for i, j in zip(range(a, b), range(c, d)):
                places[0][i] = places[1][j] = len(slots)
                if i in sides[0][1] or j in sides[1][1]:
                    optional.add(len(slots))
                slots.append(sides[0][0][i])
            continue
        for side, places_of, part in ((0, places[0], range(a, b)), (1, places[1], range(c, d))):
            for i in part:
                places_of[i] = len(slots)
                optional.add(len(slots))
                slots.append(sides[side][0][i])
    repeats = {(places[s][start], places[s][end - 1] + 1) for s in (0, 1) for start, end in sides[s][2]}
    return written(slots, optional, repeats)


@lru_cache(maxsize=10_000)
def match(stream: str, wrapper: str) -> list[int]:
    """The slot of the wrapper for each slot of a page's stream, -1 for those that it lacks.

    Of all ways to fit them, one that fills most of the slots that aren't optional.
    """
    names, (slots, optional, _) = read(stream)[0], read(wrapper)
    best = [[0] * (len(slots) + 1) for _ in range(len(names) + 1)]
    gain = [1 if j in optional else 2 for j in range(len(slots))]
    lack = -3 * len(names)
    for i in range(len(names), -1, -1):
        for j in range(len(slots), -1, -1):
            if i == len(names):
                continue
            best[i][j] = best[i + 1][j] + lack
            if j < len(slots):
                best[i][j] = max(best[i][j], best[i][j + 1], best[i + 1][j + 1] + gain[j] if names[i] == slots[j] else best[i][j])
    found, j = [], 0
    for i, name in enumerate(names):
        while j < len(slots) and best[i][j] == best[i][j + 1]:
            j += 1
        if j < len(slots) and name == slots[j] and best[i][j] == best[i + 1][j + 1] + gain[j]:
            found.append(j)
            j += 1
        else:
            found.append(-1)
    return found


OUTLINE = pa.struct([
    ("stream", pa.string()), ("page", pa.int64()),
    ("slots", pa.list_(pa.struct([("digest", pa.int64()), ("size", pa.int64()), ("linked", pa.int64())]))),
])
SPARK_OUTLINE = "stream string, page bigint, slots array<struct<digest: bigint, size: bigint, linked: bigint>>"


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def outline(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each page's stream, and what its slots hold."""
    for batch in batches:
        found = []
        for html in batch.to_pylist():
            parts = list(blocks(html or ""))
            slots, places, repeats = fold([p[0] for p in parts])
            held = [[[], 0] for _ in slots]
            for place, (_, text, linked) in zip(places, parts):
                held[place][0].append(text)
                held[place][1] += linked
            texts = ["\n".join(t) for t, _ in held]
            filled = [{"digest": _hash(t), "size": len(t), "linked": h[1]} for t, h in zip(texts, held)]
            found.append({"stream": written(slots, set(), repeats), "page": _hash("\n".join(texts)), "slots": filled})
        yield pa.array(found, OUTLINE)


def infer(streams: DataFrame) -> DataFrame:
    """(host, wrapper) from the distinct streams (host, wrapper) of each host.

    Hosts with very many streams are aligned in parts first, then the parts' wrappers.
    """

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        wrapper, *others = sorted(group["wrapper"], key=lambda w: (-len(w), w))
        for other in others:
            wrapper = align(wrapper, other)
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [wrapper]})

    parts = (streams.groupBy("host").count().agg(F.max("count")).first()[0] or 0) // STREAMS + 1
    part = F.pmod(F.xxhash64("wrapper"), F.lit(parts)).alias("part")
    wrappers = streams.groupBy("host", part).applyInPandas(merged, "host string, wrapper string")
    return wrappers if parts == 1 else infer(checkpointed(wrappers.distinct()))


def purpose() -> Column:
    """What a slot is for, from its path and what fills it on all pages."""
    path, texts, pages = F.col("path"), F.col("texts"), F.col("pages")
    title = F.regexp_extract(path, r"/(h[1-6])[^/]*$", 1) != ""
    standard, repeated = (((pages >= PAGES) & (texts < pages * share)) for share in (ARTICLE_VARIETY, VARIETY))
    return (
        F.when(path.contains(OUTSIDE), AROUND)
        .when(path.contains(INSIDE), F.when(standard & ~title, TEMPLATE).otherwise(ARTICLE))
        .when(repeated | (F.col("linked") * 2 > F.col("size")), TEMPLATE)
        .otherwise(TEXT)
    )


def learn(pages: DataFrame) -> DataFrame:
    """host, wrapper and purposes (one for each slot) from the columns url and html of ``pages``."""
    seen = pages.select(host_and_path("url")[0].alias("host"), F.arrow_udf(outline, SPARK_OUTLINE)("html").alias("o"))
    slots = seen.select("host", "o.stream", "o.page", F.posexplode("o.slots").alias("place", "slot"))
    filled = checkpointed(slots.groupBy("host", "stream", "place").agg(
        F.hll_sketch_agg("slot.digest").alias("texts"), F.hll_sketch_agg("page").alias("pages"),
        F.sum("slot.size").alias("size"), F.sum("slot.linked").alias("linked"),
    ))
    wrappers = infer(filled.select("host", F.col("stream").alias("wrapper")).distinct())

    @F.arrow_udf("array<struct<slot: int, path: string>>")
    def placed(streams: pa.Array, wrappers: pa.Array) -> pa.Array:
        pairs = zip(streams.to_pylist(), wrappers.to_pylist())
        found = [[{"slot": j, "path": read(w)[0][j]} for j in match(s, w)] for s, w in pairs]
        return pa.array(found, pa.list_(pa.struct([("slot", pa.int32()), ("path", pa.string())])))

    matched = filled.join(wrappers, "host").withColumn("at", F.get(placed("stream", "wrapper"), "place"))
    whole = matched.groupBy("host", "wrapper", "at").agg(
        F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("texts"), F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("pages"),
        F.sum("size").alias("size"), F.sum("linked").alias("linked"),
    )
    slot = F.struct("at.slot", purpose().alias("purpose")).alias("s")
    in_order = whole.withColumn("path", F.col("at.path")).select("host", "wrapper", slot).groupBy("host", "wrapper")
    return in_order.agg(F.array_sort(F.collect_list("s")).alias("s")).select("host", "wrapper", F.col("s.purpose").alias("purposes"))


def main_text(html: str, wrapper: str, purposes: list[int]) -> str:
    """The texts in the page's best slots, with an empty line between blocks."""
    parts = list(blocks(html))
    slots, places, repeats = fold([p[0] for p in parts])
    found = match(written(slots, set(), repeats), wrapper)
    ranks = [purposes[found[place]] if found[place] >= 0 else AROUND for place in places]
    best = max(ranks, default=AROUND)
    return "\n\n".join(text for rank, (_, text, _) in zip(ranks, parts) if rank == best) if best >= TEXT else ""


def extract(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``pages`` with the column ``text``, replacing any they have; a page of an unknown host gets an empty text."""

    @F.arrow_udf("string")
    def texts(html: pa.Array, wrapper: pa.Array, purposes: pa.Array) -> pa.Array:
        rows = zip(html.to_pylist(), wrapper.to_pylist(), purposes.to_pylist())
        return pa.array([main_text(h or "", w or "", p or []) for h, w, p in rows], pa.string())

    known = wrappers.select(F.col("host").alias("_host"), F.struct("wrapper", "purposes").alias("_known"))
    joined = pages.withColumn("_host", host_and_path("url")[0]).join(known, "_host", "left")
    return joined.withColumn("text", texts("html", "_known.wrapper", "_known.purposes")).drop("_host", "_known")


def run_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page. The wrappers are written first, so that Spark knows their size when it joins them."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    folder = run_dir(spark, "wrappers")
    learn(pages).write.parquet(folder)
    found = extract(pages.select("page_id", "url", "html"), spark.read.parquet(folder))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
