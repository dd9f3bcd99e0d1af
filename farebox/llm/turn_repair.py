"""Repair of conversations with missing, repeated, empty or cut-off turns, or turns in the wrong role.

A sound conversation may start with a system turn; then user and assistant take turns, and the assistant
has the last word. For each conversation the cheapest edits that make it sound are deduced: an item says
that the first i turns are settled and whose turn was the last one, and each edit leads from one item to
another. Items are taken off an agenda, lightest first, until the goal comes up (Knuth's algorithm). Weights
are costs, and for equal costs the edits' initials: K keep, R other role, D delete, I insert. Longer
derivations never weigh less, and of two derivations of one item the lighter one stays lighter whatever
follows, so the first to reach the goal is the best.

Turns are put in order by number, those without one first, then by role and text. Rows that have no conversation
are left out; a missing role fits nowhere, and a missing text is an empty one. Only a few bytes of each turn are
held in memory; texts stream past in order, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
#: Who may speak next: after nobody, system, user and assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"s": "system", "u": "user", "a": "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = " bdt"
#: What edits cost; keeping or re-roling a turn that is cut off costs CUT_OFF on top.
DELETE, REROLE, INSERT, CUT_OFF = 3, 2, 2, 1
#: Turns that one agenda covers. Longer conversations are settled block by block, with the same result.
BLOCK = 1000

ORDER = ("turn", "role", "digest")
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def options(state: str, role: str, fault: str) -> Iterator[tuple[int, str, str]]:
    """Cost, initial and next state of every edit of a turn, given who spoke last."""
    yield DELETE, "D", state
    if fault in (BLANK, DUPLICATE):
        return
    extra = CUT_OFF if fault == TRUNCATED else 0
    for after in NEXT[state]:
        if after == role:
            yield extra, "K", after
        elif after != "s":
            yield REROLE + extra, "R", after


def settle(starts: dict[str, tuple[int, str]], roles: str, faults: str, last: bool) -> dict[str, tuple[int, str]]:
    """Lightest (cost, edits) for every state after these turns, given those before them.

    After the ``last`` turns only the lightest complete state is deduced.
    """
    agenda, heads = [], []
    for edits, cost, state in sorted((edits, cost, state) for state, (cost, edits) in starts.items()):
        # long edits so far are compared once: by their place in order, or by what they add to the one before
        if not heads or not edits.startswith(heads[-1]):
            heads.append(edits)
        heappush(agenda, (cost, len(heads) - 1, edits[len(heads[-1]) :], 0, state))
    settled, ends = set(), {}
    while agenda:
        cost, head, edits, i, state = heappop(agenda)
        if (i, state) in settled:
            continue
        settled.add((i, state))
        if i == len(roles) and (not last or state in COMPLETE):
            ends[state] = cost, heads[head] + edits
            if last or len(ends) == len(NEXT):
                break
        for after in NEXT[state]:
            if after != "s":
                heappush(agenda, (cost + INSERT, head, edits + "I", i, after))
        if i < len(roles):
            for more, edit, after in options(state, roles[i], faults[i]):
                heappush(agenda, (cost + more, head, edits + edit, i + 1, after))
    return ends


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; one character for each turn's role and fault."""
    states = {"": (0, "")}
    for i in range(0, max(len(roles), 1), BLOCK):
        states = settle(states, roles[i : i + BLOCK], faults[i : i + BLOCK], i + BLOCK >= len(roles))
    return min(states.values())


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows whose last field is text, in batches of about ``size`` bytes."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 200 + len(row[-1])
        if weight > size:
            yield batch()
            held, weight = [], 0
    if held:
        yield batch()


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def plans():
        for conversation, rows in groupby(rows_of(batches), itemgetter(0)):
            roles, faults, turns, first, latest = [], [], 0, None, None
            for _, turn, role, fault in rows:
                roles.append(role)
                faults.append(fault)
                if turn is not None and turn != latest:
                    first, latest, turns = turn if first is None else first, turn, turns + 1
            cost, audit = cheapest_edits("".join(roles), "".join(faults))
            gaps = latest - first + 1 - turns if turns else 0
            illegal = sum(b not in NEXT.get(a, "") for a, b in zip(roles, roles[1:]))
            yield conversation, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit

    names = [f.split()[0] for f in PLAN.split(", ")]
    schema = pa.schema([("conv_id", pa.int64())] + [(n, pa.string() if n == "audit" else pa.int64()) for n in names])
    return in_batches(plans(), schema)


def numbered(turns: DataFrame) -> DataFrame:
    """The turns that have a conversation, with a digest of the text that puts them in a fixed order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    found = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    return found.withColumn("digest", F.unhex(F.sha2("text", 256)))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and cost and initials of the cheapest edits.

    A turn is blank without a visible character, else duplicate if role and text occurred before, else
    truncated if it doesn't end in a full stop, exclamation or question mark. ``gaps`` counts the numbers
    missing between the first and last turn, ``illegal`` the neighbours whose roles can't follow each other.
    """
    visible = F.rtrim("text", F.lit(SPACES))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    marks = numbered(turns).select(
        "conv_id", *ORDER, (visible == "").alias("empty"), F.right(visible, F.lit(1)).isin(*".!?").alias("ended")
    )
    fault = F.when(F.col("empty"), BLANK).when(again, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    initial = F.when(F.col("role") == "", "?").otherwise(F.left("role", F.lit(1)))
    ordered = marks.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", *ORDER)
    return ordered.select("conv_id", "turn", initial.alias("role"), "fault").mapInArrow(_plans, f"conv_id long, {PLAN}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edited():
        for conversation, rows in groupby(rows_of(batches), itemgetter(0)):
            audit, place, state = next(rows)[1], 0, ""
            rest = iter(rows)
            for edit in audit:
                _, _, role, text = (None, None, "", "") if edit == "I" else next(rest)
                if edit == "D":
                    continue
                state = role[0] if edit == "K" else "a" if state == "u" else "u"
                yield conversation, place, role if edit == "K" else ROLES[state], text
                place += 1

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return in_batches(edited(), schema)


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns, with their ``place`` in the conversation from 0; inserted ones have an empty text.

    ``plans`` is what :func:`plan_repairs` says of the same turns. The rows of a conversation come in
    order and in one partition.
    """
    texts = numbered(turns).withColumn("audit", F.lit(None).cast("string"))
    both = texts.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edited, "conv_id long, place long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests():
        for conversation, rows in groupby(rows_of(batches), itemgetter(0)):
            total = hashlib.sha256()
            for _, place, role, text in rows:
                total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, total.hexdigest()

    return in_batches(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def digest_repairs(turns: DataFrame) -> DataFrame:
    """The plan of each conversation, and the SHA-256 of its repaired turns: ``role:text``, one below the other."""
    plans = plan_repairs(turns)
    digests = repair(turns, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return plans.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
