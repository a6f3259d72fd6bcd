"""Repairs of conversations against trying every way. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from lustra.llm import conversation_repair

SCHEMA = "conv_id string, turn long, role string, text string, place int, same string"


def tried(rows):
    """The cheapest edits of ``rows`` (role, text, must go, cut off), and the lines that they leave."""
    ways = []
    for audit in itertools.product(*[["I" * n + edit for n in range(3) for edit in "DKR"]] * len(rows), ["", "I", "II"]):
        cost, out = 0, []
        for edits, (role, text, gone, cut) in zip(audit, [*rows, ("", "", True, False)]):
            for edit in edits:
                following = "assistant" if out and out[-1][0] == "user" else "user"
                cost += {"I": 5, "D": 2, "R": 1 + 5 * cut, "K": 5 * cut}[edit]
                if edit in "KR" and gone:
                    cost = 999
                if edit != "D":
                    out.append((role if edit == "K" else following, "" if edit == "I" else text))
        if cost < 999 and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
            ways.append((cost, "".join(audit), [":".join(x) for x in out]))
    return min(ways)


def repairs(spark, table):
    report, turns = conversation_repair.repaired(spark.createDataFrame([(*row, 0, "") for row in table], SCHEMA))
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in conversation_repair.transcript_digests(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}
    return {r.conv_id: r for r in report.collect()}, lines


@pytest.mark.parametrize("segment", [4096, 2])
def test_short_conversations(spark, segment, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    rng = random.Random(segment)
    talks = {str(i): [(rng.choice(["user", "assistant", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No", "Why?", " ", f"{n}."])) for n in range(i % 5)] for i in range(120)}
    report, lines = repairs(spark, [(i, n, *row) for i, talk in talks.items() for n, row in enumerate(talk)])
    assert set(report) == {i for i, talk in talks.items() if talk}
    for i, talk in talks.items():
        rows = [(role, text, text == " " or (role, text) in talk[:n], text == "No") for n, (role, text) in enumerate(talk)]
        if rows:
            assert (report[i].cost, report[i].audit, lines.get(i, [])) == tried(rows), talk
            assert report[i].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_a_long_conversation_in_segments(spark, monkeypatch):
    """Cutting it up changes nothing."""
    rng = random.Random(4)
    table = [("long", n, rng.choice(["user", "assistant", "system"]), rng.choice(["So", f"{n}.", f"{n}.", ""])) for n in range(700)]
    whole = repairs(spark, table)
    monkeypatch.setattr(conversation_repair, "SEGMENT", 16)
    assert repairs(spark, table) == whole


def test_odd_rows(spark):
    table = [
        (None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."),
        ("nulls", None, None, None), ("nulls", None, "user", "A?"), ("nulls", 5, "assistant", "B"), ("nulls", 9, "assistant", "x" * 100_000 + "."),
        ("again", 3, "user", "A."), ("again", 3, "user", "A."), ("again", 3, "user", "A."), ("again", 4, "assistant", "A.\n !\t"),
    ]
    report, lines = repairs(spark, table)
    assert lines[None] == ["user:Hi.", "assistant:Hi."] and report[None].audit == "KK"
    assert (report["nulls"].gaps, report["nulls"].blank, report["nulls"].truncated, report["nulls"].audit) == (3, 1, 1, "DKDK")
    assert (report["again"].gaps, report["again"].duplicate, report["again"].audit) == (0, 2, "KDDK")
    assert repairs(spark, []) == ({}, {})
