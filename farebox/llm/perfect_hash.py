"""A minimal perfect hash for buckets of digests: n keys, n slots, and a number for each small cell of keys.

Keys are dealt into cells of about two. The cells, fullest first, each look for a seed that hashes all
their keys into free slots; cells of one key take what is left and note the slot itself.
"""

from __future__ import annotations

import numpy as np

from farebox.llm.texts import MIX

WIDTH = 32  # bytes of a digest
TRIES = 64  # seeds tried at a time


def _words(digests: np.ndarray) -> np.ndarray:
    """Digests (rows of ``WIDTH`` bytes) as rows of four numbers."""
    return np.ascontiguousarray(digests).view("<u8")


def _slot(words: np.ndarray, seed: np.ndarray, slots: int | np.ndarray) -> np.ndarray:
    """The slot of each digest under a seed; two digests part under most seeds."""
    mixed = words[..., 1] + seed.astype(np.uint64) * MIX[0]
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX[1]
    mixed ^= words[..., 2]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[2]
    mixed ^= mixed >> np.uint64(29)
    return (mixed % np.asarray(slots, np.uint64)).astype(np.int64)


def build(digests: np.ndarray, cell: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(seeds by cell, slot of each digest) for distinct digests. A seed of -1 - s stands for slot s.

    ``cell`` deals the digests into small cells, numbered from 0; by default their first bytes do.
    """
    n, words = len(digests), _words(digests)
    cells = n // 2 + 1 if cell is None else int(cell.max()) + 1
    if cell is None:
        cell = (words[:, 0] % np.uint64(cells)).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    members = np.split(order, np.cumsum(np.bincount(cell, minlength=cells))[:-1])
    seeds, slot_of, taken = np.zeros(cells, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
    left: list[int] = []
    for c in sorted(range(cells), key=lambda c: -len(members[c])):
        own = members[c]
        if len(own) == 1:
            left.append(c)
        elif len(own):
            since, fits = 0, np.zeros(0, np.int64)
            while not len(fits):
                at = np.sort(_slot(words[own][None], np.arange(since, since + TRIES)[:, None], n), axis=1)
                fits = np.flatnonzero(~taken[at].any(axis=1) & (at[:, 1:] != at[:, :-1]).all(axis=1))
                since += TRIES
            seeds[c] = since - TRIES + fits[0]
            slot_of[own] = _slot(words[own], seeds[c : c + 1], n)
            taken[slot_of[own]] = True
    for c, free in zip(left, np.flatnonzero(~taken).tolist(), strict=True):
        seeds[c], slot_of[members[c][0]] = -1 - free, free
    return seeds, slot_of


def slots(digests: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot where each digest lies if it is a member; any slot if it isn't."""
    return slots_by_seed(digests, seeds[(_words(digests)[:, 0] % np.uint64(len(seeds))).astype(np.int64)], n)


def slots_by_seed(digests: np.ndarray, seed: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Like :func:`slots`, given the seed of each digest's cell."""
    return np.where(seed < 0, -1 - seed, _slot(_words(digests), seed, n))
