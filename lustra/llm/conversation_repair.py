"""Repairs the order of roles in conversations with the fewest changes.

A conversation should be an optional system turn and then user and assistant in
turn. After each row, one of four states holds: nothing said yet, or the last to
speak was system, user or assistant. Costs come forward from the start and
backward from the end as one number per state. They meet in the middle, the
cheapest crossing splits the conversation in two, and each half is solved the
same way, so memory grows with the length and not with its square.

Long conversations are cut into segments. Each segment tells what it costs to
get from any state to any other; the same method finds the states between the
segments, and then all segments are solved side by side."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lustra.functions.text import quote
from lustra.session import materialized

#: Rows of a segment.
SEGMENT = 4096
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that follows when a role speaks; other turns of speech are not allowed.
SPEAKS = {(START, "s"): SYSTEM, (ASSISTANT, "u"): USER, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT}
#: The first letters of roles that may follow each other.
FOLLOWS = ("su", "ua", "au")
#: From a state to each state that can follow, with the cost and a text that orders what leads there.
Step = dict[int, dict[int, tuple[int, object]]]


def _inserted(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _row_step(kind: str) -> Step:
    """What can be done with a row. Insertions come before the row that they stand before.

    A kind is the first letter of the role (or -), in capitals (or _) if the text is cut off, or x for a row that must go."""
    step: Step = {}
    for state in range(4):
        step[state], now = {}, state
        for inserts in range(3):
            cut = TRUNCATED if kind in "SUA_" else 0
            ways = [(now, DELETE, "D")]
            if kind != "x":
                ways.append((_inserted(now), REROLE + cut, "R"))
                if (now, kind.lower()) in SPEAKS:
                    ways.append((SPEAKS[now, kind.lower()], cut, "K"))
            for to, cost, edit in ways:
                way = (cost + INSERT * inserts, "I" * inserts + edit)
                step[state][to] = min(way, step[state].get(to, way))
            now = _inserted(now)
    return step


ROWS = {kind: _row_step(kind) for kind in "sua-SUA_x"}
#: What completes a conversation; it ends in START.
END: Step = {START: {START: (0, "")}, ASSISTANT: {START: (0, "")}, USER: {START: (INSERT, "I")}, SYSTEM: {START: (2 * INSERT, "II")}}


def _forward(start: int, steps: Sequence[Step]) -> dict[int, tuple[int, int]]:
    """For each state that can be reached: the least cost, and the place of its edits among the
    others' in alphabetical order. No list of edits begins with another one, as each ends with
    the same row, so this order never changes later."""
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for state, (cost, place) in reached.items():
            for to, (more, edits) in step.get(state, {}).items():
                way = (cost + more, place, edits)
                if to not in best or way < best[to]:
                    best[to] = way
        order = sorted(best, key=lambda to: best[to][1:])
        reached = {to: (best[to][0], i) for i, to in enumerate(order)}
    return reached


def _backward(end: int, steps: Sequence[Step]) -> dict[int, int]:
    """For each state the least cost from there to ``end``."""
    left = {end: 0}
    for step in reversed(steps):
        ways = {state: [cost + left[to] for to, (cost, _) in following.items() if to in left] for state, following in step.items()}
        left = {state: min(costs) for state, costs in ways.items() if costs}
    return left


def crossings(steps: Sequence[Step], enter: int, leave: int) -> list[int]:
    """The states after each step on the cheapest way, or on the one of these whose edits come first in the alphabet."""
    if len(steps) < 2:
        return [leave] * len(steps)
    middle = len(steps) // 2
    there, back = _forward(enter, steps[:middle]), _backward(leave, steps[middle:])
    at = min(there.keys() & back.keys(), key=lambda state: (there[state][0] + back[state], there[state][1]))
    return crossings(steps[:middle], enter, at) + crossings(steps[middle:], at, leave)


@lru_cache(SEGMENT)
def _across(kinds: str) -> list[int]:
    """The step that a whole segment is, as 32 numbers: cost and place from each state to each, -1 for none."""
    steps = [ROWS[kind] for kind in kinds]
    reached = [_forward(state, steps) for state in range(4)]
    return [x for r in reached for to in range(4) for x in r.get(to, (-1, -1))]


@lru_cache(SEGMENT)
def _edits(kinds: str, enter: int, leave: int, last: bool) -> dict:
    """The edits of a segment as text, and the turns that they leave: the new role (null: as
    it was) and the row that has the text (null: none)."""
    steps, ends = [ROWS[kind] for kind in kinds], [enter]
    ends += crossings(steps, enter, leave)
    edits = [step[a][b][1] for step, a, b in zip(steps, ends, ends[1:])] + [END[leave][START][1] if last else ""]
    turns, state = [], enter
    for row, done in enumerate(edits):
        for edit in done:
            if edit == "K":
                state = SPEAKS[state, kinds[row].lower()]
                turns.append({"role": None, "row": row})
            elif edit != "D":
                state = _inserted(state)
                turns.append({"role": "user" if state == USER else "assistant", "row": row if edit == "R" else None})
    return {"audit": "".join(edits), "turns": turns}


def _segment_costs(kinds: pa.Array) -> pa.Array:
    return pa.array(map(_across, kinds.to_pylist()), pa.list_(pa.int32()))


def _between(segments: pa.Array, ends: pa.Array) -> pa.Array:
    """What a conversation costs, the states before and after each of its segments, and how often roles don't fit between two."""
    found = []
    for costs, roles in zip(segments.to_pylist(), ends.to_pylist()):
        steps = [{s: {to: tuple(x[8 * s + 2 * to :][:2]) for to in range(4) if x[8 * s + 2 * to] >= 0} for s in range(4)} for x in costs]
        states = [START, *crossings([*steps, END], START, START)[:-1]]
        cost = sum(step[a][b][0] for step, a, b in zip([*steps, END], states, [*states[1:], START]))
        found.append({"cost": cost, "breaks": sum(a[-1] + b[0] not in FOLLOWS for a, b in zip(roles, roles[1:])), "states": states})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("breaks", pa.int64()), ("states", pa.list_(pa.int32()))]))


def _segment_edits(kinds: pa.Array, enter: pa.Array, leave: pa.Array, last: pa.Array) -> pa.Array:
    turn = pa.struct([("role", pa.string()), ("row", pa.int32())])
    columns = (x.to_pylist() for x in (kinds, enter, leave, last))
    return pa.array(map(_edits, *columns), pa.struct([("audit", pa.string()), ("turns", pa.list_(turn))]))


def repaired(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired conversations.

    Report: conv_id; gaps (turn numbers left out); blank, duplicate and truncated (rows by
    their first fault: no text, a role and text that came before, no mark at the end);
    illegal (neighbours whose roles don't fit); cost; audit (the edits in order: Keep, Rerole,
    Delete, Insert). Turns: conv_id, place (their order), role, text.

    Blank and duplicate rows must go; keeping a truncated one has a price, too. Of equally cheap repairs
    the one whose audit comes first in the alphabet is taken. Null texts and roles count as
    empty, null turns come first, and a null conv_id is a conversation like any other. Rows that
    share a turn number are ordered by role and then by a digest, so always alike. Other columns are ignored."""
    segment_costs = arrow_udf(_segment_costs, "array<int>")
    between = arrow_udf(_between, "cost long, breaks long, states array<int>")
    segment_edits = arrow_udf(_segment_edits, "audit string, turns array<struct<role:string,row:int>>")
    rows = turns.select(
        F.struct(F.col(quote(conv_col)).alias("conv_id")).alias("talk"),  # unlike a plain null, one in a struct equals another
        F.col(quote(turn_col)).cast("long").alias("turn"),
        F.coalesce(F.col(quote(role_col)), F.lit("")).alias("role"),
        F.coalesce(F.col(quote(text_col)), F.lit("")).alias("text"),
    ).withColumn("same", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)))
    said, first = F.btrim("text", F.lit(SPACE)), F.substring("role", 1, 1)
    listed = rows.select(
        "talk", "turn", F.when(first.isin("s", "u", "a"), first).otherwise("-").alias("who"), "same",
        (said == "").alias("blank"), (~F.substring(said, -1, 1).isin(".", "!", "?")).alias("cut"),
    )
    order = ["talk", "turn", "who", "same"]
    listed = materialized(listed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))

    repeats = listed.where("not blank").groupBy("talk", "same").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeats = materialized(repeats.where("n > 1").drop("n"))
    duplicate = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    flagged = listed.join(repeats, ["talk", "same"], "left").withColumn("duplicate", duplicate)
    flagged = flagged.withColumn("truncated", F.expr("cut and not blank and not duplicate"))
    kind = F.when(F.expr("blank or duplicate"), "x").when(F.col("truncated"), F.translate("who", "sua-", "SUA_")).otherwise(F.col("who"))
    faults = [F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    segments = flagged.groupBy("talk", F.expr(f"place div {SEGMENT}").alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("place", kind.alias("kind"), "who", "same"))).alias("rows"), *faults
    )
    segments = materialized(
        segments.select("talk", "segment", F.array_join("rows.kind", "").alias("kinds"), F.array_join("rows.who", "").alias("roles"), "rows.same", "blank", "duplicate", "truncated")
    )

    fits = F.regexp_count("roles", F.lit("(?=" + "|".join(FOLLOWS) + ")"))
    ends = F.concat(F.substring("roles", 1, 1), F.substring("roles", -1, 1))
    part = F.struct("segment", segment_costs("kinds").alias("costs"), ends.alias("ends"))
    report = segments.withColumns({"part": part, "breaks": F.length("roles") - 1 - fits}).groupBy("talk").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum("breaks").alias("breaks"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated"))
    )
    report = materialized(report.withColumn("way", between("parts.costs", "parts.ends")).withColumn("parts", F.col("parts.segment")))

    ways = report.select("talk", "way.states", F.size("parts").alias("n"), F.posexplode("parts").alias("i", "segment")).select(
        "talk", "segment", F.get("states", F.col("i")).alias("enter"), F.get("states", F.col("i") + 1).alias("leave"), (F.col("i") + 1 == F.col("n")).alias("last")
    )
    edited = segments.join(ways, ["talk", "segment"]).withColumn("done", segment_edits("kinds", "enter", "leave", "last"))
    edited = materialized(
        edited.select("talk", "segment", "done.audit", F.transform("done.turns", lambda t: F.struct(t["role"].alias("new"), F.get("same", t["row"]).alias("same"))).alias("turns"))
    )

    audits = edited.groupBy("talk").agg(F.array_sort(F.collect_list(F.struct("segment", "audit"))).alias("audits"))
    gaps = listed.groupBy("talk").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = report.join(audits, "talk").join(gaps, "talk").select(
        "talk.conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
        (F.col("breaks") + F.col("way.breaks")).alias("illegal"), "way.cost", F.array_join("audits.audit", "").alias("audit"),
    )

    spoken = edited.select("talk", "segment", F.posexplode("turns").alias("at", "turn")).select(
        "talk", (F.col("segment") * 4 * SEGMENT + F.col("at")).alias("place"), "turn.new", "turn.same"
    )
    told = rows.groupBy("talk", "same").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    whole = spoken.join(told, ["talk", "same"], "left")
    return report, whole.select("talk.conv_id", "place", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its lines ``role:text``, for turns as ``repaired`` returns them.

    Lines are hashed as they are read, so a task holds no whole conversation."""
    line = F.concat_ws(":", "role", "text").cast("binary")
    lines = turns.select(F.struct("conv_id").alias("talk"), "place", line.alias("line")).repartition("talk").sortWithinPartitions("talk", "place")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.select("talk.conv_id", "line").mapInArrow(_digests, f"conv_id {kind}, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_id, digest = None, None
    for batch in batches:
        ids, done = batch["conv_id"].to_pylist(), []
        for conv, line in zip(ids, batch["line"]):
            if digest is None or conv != open_id:
                if digest:
                    done.append((open_id, digest.hexdigest()))
                open_id, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        yield _digest_rows(done, batch)
    if digest:
        yield _digest_rows([(open_id, digest.hexdigest())], batch)


def _digest_rows(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    ids, digests = zip(*done) if done else ((), ())
    return pa.record_batch([pa.array(ids, like["conv_id"].type), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
