"""Exact, near and passage-level deduplication against brute force over every pair or position."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from farebox.llm import exact_dedup, near_dedup, perfect_hash, repeated_passages


def test_exact_groups(docs, texts, no_docs):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[ \t-\r]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(docs).collect()} == expected
    left = exact_dedup.keep_one(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({k for k, _, _ in expected.values()})
    assert exact_dedup.keep_one(no_docs).count() == 0


def test_history_wins_over_new_documents(spark):
    old = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    new = spark.createDataFrame([(7, "ab"), (8, "new"), (9, "n ew")], "doc_id long, text string")
    found = exact_dedup.against_history(new, exact_dedup.winners(exact_dedup.fingerprints(old)))
    assert {r.doc_id: (r.keep_id, r.kept) for r in found.collect()} == {7: (1, False), 8: (9, False), 9: (9, True)}


def test_perfect_hash_fills_every_slot():
    numbers = np.random.default_rng(3)
    for n in (1, 2, 3, 10, 500):
        digests = numbers.integers(0, 256, (n, perfect_hash.WIDTH), np.uint8)
        seeds, slot = perfect_hash.build(digests)
        assert sorted(slot) == list(range(n))
        assert (perfect_hash.slots(digests, seeds, n) == slot).all()


def test_near_duplicates(docs, texts, no_docs):
    def shingles(text, size=4):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, size=4).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert near_dedup.keep_one(no_docs).count() == 0


def test_dense_group_is_one_component(spark):
    # copies of one text, each with a word of its own: every pair is similar
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[: i % 150], f"own{i}", *base[i % 150 :]])) for i in range(700)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_template_pages(spark, monkeypatch):
    # made-up pages that are about half alike; every tenth has a near copy, the first has more copies than
    # a cell holds, and two texts are longer than a cell
    monkeypatch.setattr(near_dedup, "CELL", 40)
    monkeypatch.setattr(near_dedup, "CELL_BYTES", 60_000)
    frame, texts = prose(1, 140).split(), {}
    for i in range(0, 1200, 2):
        own = prose(100 + i, 60).split()
        texts[i] = frame[:70] + own + frame[70:]
        if i % 20 == 0:
            texts[i + 1] = [*texts[i][:100], "changed", *texts[i][101:]]
    for i in range(1200, 1400):
        texts[i] = [*texts[0][: i - 1200], f"copy{i}", *texts[0][i - 1200 :]]
    texts[1400] = prose(7, 15_000).split()
    texts[1401] = [*texts[1400][:9000], "changed", *texts[1400][9000:]]
    sets = {i: {tuple(t[j : j + 5]) for j in range(len(t) - 4)} for i, t in texts.items()}
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, two = sorted((top(a), top(b)))
                root[two] = one
    expected = {i: top(i) for i in texts}
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows).collect()}
    assert len({*expected.values()}) < len(texts) - 250
    assert found == expected


def prose(seed, words):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=5)) for _ in range(words))


def without_repeats(texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(t[q : q + 200] for t in data.values() for q in range(len(t) - 199))
    expected = {}
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for q in range(len(t) - 199):
            if times[t[q : q + 200]] > 1:
                gone[q : q + 200] = True
        runs = int((np.diff(np.r_[0, gone.astype(int)]) > 0).sum())
        expected[i] = (len(t), bytes(b for b, g in zip(t, gone, strict=True) if not g), runs)
    return expected


def test_repeated_passages(docs, texts, no_docs):
    found = repeated_passages.remove_repeats(docs)
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in found.collect()} == without_repeats(texts)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_common_line_fits_the_buckets(spark, monkeypatch):
    # made-up texts around one line that all share; every tenth also shares what stands before it with the next
    line = prose(1, 40)[:120]
    texts = {i: f"{prose(1000 + i, 40)}\n{prose(2000 + i - (i % 10 == 1), 20)}\n{line}\n{prose(3000 + i, 40)}" for i in range(1000)}
    size, merged = 10_000, repeated_passages.repeated_starts

    def bounded(part):
        assert part["bytes"].str.len().sum() <= 5 * size
        return merged(part)

    monkeypatch.setattr(repeated_passages, "BUCKET", size)
    monkeypatch.setattr(repeated_passages, "repeated_starts", bounded)
    found = repeated_passages.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    expected = without_repeats(texts)
    assert sum(n for _, _, n in expected.values()) >= 60
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in found.collect()} == expected
