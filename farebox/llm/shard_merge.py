"""Repeated strings by merging the Burrows-Wheeler transforms of shards.

Letters are blocks of BLOCK bytes, so a string of LENGTH bytes has STEPS letters and every suffix is
preceded by one. A shard is sorted by itself; its transform lists the letters before its suffixes in
their order. To merge shards, only the interleave of their orders is refined: sorted by their first h
letters, all suffixes' preceding letters, stably sorted, give the interleave by h + 1 letters. Where
letters or earlier intervals differ, a new interval begins; after STEPS rounds an interval holds the
suffixes that share LENGTH bytes. No suffix is compared with another one.

Letters are numbered through a 64-bit hash; their order only has to be the same for all shards.
"""

from __future__ import annotations

import numpy as np

from farebox.llm.texts import MIX

LENGTH, BLOCK = 200, 40
STEPS = LENGTH // BLOCK
#: Bytes in a shard at most, unless one text is longer; small ones sort within a processor's cache.
SHARD = 1 << 17

_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes."""
    hashes, done, width, held = _BYTES[text], 0, 1, None
    while True:
        if size & width:  # put together from runs of 1, 2, 4... bytes
            held = hashes.copy() if held is None else _joined(held, hashes, done)
            done += width
        if width * 2 > size:
            return held
        hashes = _joined(hashes, hashes, width)
        width *= 2


def _joined(left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
    n = max(0, min(len(left), len(right) - apart))
    mixed = left[:n] ^ (left[:n] >> np.uint64(31))
    mixed *= MIX[0]
    mixed += right[apart : apart + n]
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX[1]
    return mixed


def numbered(values: np.ndarray) -> np.ndarray:
    """Each value's place among the distinct values."""
    order = np.argsort(values)
    ordered = values[order]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    return place


def sort_shard(letters: np.ndarray) -> np.ndarray:
    """Positions of a shard in the order of their first STEPS letters; the text is taken as a circle."""
    n, rank, depth = len(letters), letters, 1
    while depth < STEPS:
        more = min(depth, STEPS - depth)  # overlapping letters do no harm
        ahead = np.roll(rank, -more * BLOCK)
        rank = numbered(rank * (int(ahead.max()) + 1) + ahead)
        depth += more
    return np.argsort(rank * n + np.arange(n))


def merge(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For the letters of each shard: the interval of every position, the same for equal strings of LENGTH bytes."""
    orders = [sort_shard(s) for s in shards]
    before = np.concatenate([s[o - BLOCK] for s, o in zip(shards, orders, strict=True)])
    n = len(before)
    shard = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s) for s in shards])
    interval, letter = np.zeros(n, np.int64), np.empty(n, np.int64)
    for _ in range(STEPS):
        letter[np.argsort(shard, kind="stable")] = before
        order = np.argsort(letter * n + np.arange(n))
        shard, now, then = shard[order], letter[order], interval[order]
        interval = np.cumsum(np.r_[False, (now[1:] != now[:-1]) | (then[1:] != then[:-1])])
    merged = np.split(interval[np.argsort(shard, kind="stable")], np.cumsum([len(s) for s in shards])[:-1])
    for own, order in zip(merged, orders, strict=True):
        own[order] = own.copy()
    return merged


def repeats(texts: list[bytes], times: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its strings of LENGTH bytes occur twice or more in all texts; ``times`` says how often each text counts."""
    groups, filled = [[]], 0
    for i, text in enumerate(texts):
        if filled and filled + len(text) > SHARD:
            groups.append([])
            filled = 0
        groups[-1].append(i)
        filled += len(text)
    joined = [np.frombuffer(b"".join(texts[i] for i in g), np.uint8) for g in groups]
    hashes = [gram_hashes(np.r_[t, np.resize(t, BLOCK - 1)], BLOCK) for t in joined]
    intervals = np.concatenate(merge(np.split(numbered(np.concatenate(hashes)), np.cumsum([len(h) for h in hashes])[:-1])))
    sizes = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    whole = np.arange(ends[-1]) + LENGTH <= ends[text]  # strings that end inside their text
    found = np.bincount(intervals[whole], times[text[whole]], intervals.max() + 1) > 1
    return np.split(found[intervals] & whole, ends[:-1])
