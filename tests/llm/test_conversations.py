"""Conversation repair on small made-up conversations, against a search of all edits in order of cost."""

import hashlib
import heapq
import random
import re

import pytest

from simrec.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string, cost string, repeated int"


def cheapest(turns):
    """(cost, letters) by trying all repairs in order; turns are (role initial, fault)."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, i, out = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", out):
            return cost, letters

        def push(c, letter, j, new):
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + c, letters + letter, j, new))

        for role in "ua":
            push(3, "I", i, out + role)
        if i < len(turns):
            initial, fault = turns[i]
            push(4, "D", i + 1, out)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                push(extra, "K", i + 1, out + initial)
                for role in "ua":
                    push(3 + extra, "R", i + 1, out + role)


TEXTS = {"blank": " \t", "duplicate": "x.", "truncated": "x", None: "x."}


@pytest.mark.parametrize("block", [1, 2, 16])
def test_cheapest_repair(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(500):
        turns = [(rng.choice("suaua x"), rng.choice([None, None, *TEXTS])) for _ in range(rng.randrange(7))]
        rows = [(i, role, TEXTS[fault], fault == "duplicate") for i, (role, fault) in enumerate(turns)]
        steps = list(conversations.repair(iter(rows)))
        assert (sum(s[1] for s in steps), "".join(s[0] for s in steps)) == cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(s[5][0] for s in steps if s[0] != "D"))
        assert [s[3] for s in steps if s[0] != "I"] == list(range(len(turns)))


def test_reports(spark):
    rows = [
        (1, 0, "user", "a?"), (1, 1, "assistant", "b."), (1, 1, "assistant", "b."), (1, 4, "user", "cut"), (1, 5, "assistant", "c."),
        (2, None, None, None), (None, 3, "assistant", "d."), (3, 0, "system", "e."), (3, 1, "user", "f! \n"),
    ]
    turns = spark.createDataFrame([(*r, "x", None, 1) for r in rows], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in conversations.repair_reports(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKDKK", sha("user:a?\nassistant:b.\nuser:cut\nassistant:c.")),
        2: (0, 1, 0, 0, 0, 4, "D", sha("")),
        3: (0, 0, 0, 0, 0, 3, "KKI", sha("system:e.\nuser:f! \n\nassistant:")),
        None: (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:d.")),
    }
    assert conversations.repair_reports(turns.where("false")).count() == 0


def test_long_conversation(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(5000)]
    turns = spark.createDataFrame(rows[:2500] + rows[2501:], "conv_id long, turn long, role string, text string")
    (report,) = conversations.repair_reports(turns).collect()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 3)
    assert report.audit == "K" * 2500 + "I" + "K" * 2499
