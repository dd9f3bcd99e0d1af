"""Repair of conversations against trying all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from farebox.llm import turn_repair
from farebox.llm.turn_repair import cheapest_edits, digest_repairs, plan_repairs, repair

SOUND = re.compile("(s?(ua)+)?")


def by_trying(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest edits, found by trying every choice for each turn and up to two insertions at each place."""
    found = []
    inserted = ["", "u", "a", "ua", "au"]
    for gaps in product(inserted, repeat=len(roles) + 1):
        for choice in product("KDua", repeat=len(roles)):
            cost, audit, result = 2 * len("".join(gaps)), "I" * len(gaps[0]), gaps[0]
            for role, fault, edit, gap in zip(roles, faults, choice, gaps[1:]):
                if edit == "D":
                    cost, audit = cost + 3, audit + "D"
                elif fault in "bd":
                    break
                else:
                    cost += (fault == "t") + 2 * (edit != "K")
                    audit, result = audit + ("K" if edit == "K" else "R"), result + (role if edit == "K" else edit)
                audit, result = audit + "I" * len(gap), result + gap
            else:
                if SOUND.fullmatch(result):
                    found.append((cost, audit))
    return min(found)


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_cheapest_edits_of_short_conversations(size):
    chosen = random.Random(size)
    every = list(product("sua?", " bdt", repeat=size))
    for case in chosen.sample(every, min(len(every), 40 if size == 3 else 100)):
        roles, faults = "".join(case[::2]), "".join(case[1::2])
        assert cheapest_edits(roles, faults) == by_trying(roles, faults), (roles, faults)


def test_blocks_change_nothing(monkeypatch):
    chosen = random.Random(8)
    for size in (5, 17, 40):
        for _ in range(60):
            roles, faults = ("".join(chosen.choice(x) for _ in range(size)) for x in ("suaua", "    bdt"))
            monkeypatch.setattr(turn_repair, "BLOCK", 1000)
            whole = cheapest_edits(roles, faults)
            monkeypatch.setattr(turn_repair, "BLOCK", chosen.choice([1, 2, 3, 7]))
            assert cheapest_edits(roles, faults) == whole, (roles, faults)


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So it is."),
    (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "cut off"), (2, None, "assistant", None),
    (3, 1, None, "Whose?"), (4, 0, "assistant", " \n"), (None, 0, "user", "lost."),
    (5, 7, "user", "Same."), (5, 7, "user", "Same."), (5, 8, "assistant", "Yes!\n"),
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(*t, "own", None) for t in TURNS]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, digest int").repartition(4)


def test_plans_and_repaired_turns(turns):
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 1, 7, "DKDK"), 3: (0, 0, 0, 0, 0, 3, "D"),
        4: (0, 1, 0, 0, 0, 3, "D"), 5: (0, 0, 1, 0, 1, 3, "KDK"),
    }
    repaired = [tuple(r) for r in repair(turns, plans).orderBy("conv_id", "place").collect()]
    assert repaired == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So it is."),
        (2, 0, "user", "One."), (2, 1, "assistant", "cut off"), (5, 0, "user", "Same."), (5, 1, "assistant", "Yes!\n"),
    ]
    digests = {r.conv_id: r.repaired_sha256 for r in digest_repairs(turns).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:cut off").hexdigest()
    assert digests[4] == hashlib.sha256(b"").hexdigest()


def test_inserted_and_changed_roles(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "Again."), (1, 2, "user", "Bye.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plan = plan_repairs(turns).first()
    assert (plan.cost, plan.audit) == by_trying("aau", "   ")
    result = [r.role for r in repair(turns, plan_repairs(turns)).orderBy("place").collect()]
    assert SOUND.fullmatch("".join(r[0] for r in result))
    assert digest_repairs(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    turns = spark.range(30_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.expr("if(id % 2 = 0, 'user', 'assistant')").alias("role"),
        F.concat("id", F.lit(".")).alias("text"),
    ).where("turn != 9000")
    plan = plan_repairs(turns).first()
    assert (plan.gaps, plan.illegal, plan.cost, len(plan.audit)) == (1, 1, 2, 30_000)
