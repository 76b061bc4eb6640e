"""Conversations brought back to a well-formed order of turns, with an account of every edit.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn. Blank and repeated turns are deleted. Others are kept, given another
role or deleted, and empty turns are inserted, so that the edits cost the least. Of equally
cheap repairs, the one whose edits' initials come first in ASCII order is taken.

Four states tell what the repaired turns so far end in. Edits are found by divide and
conquer: the costs of reaching each state in the middle of a conversation, and of getting
from there to its end, meet at the cheapest state, and both halves are solved in the same
way. Only two short vectors are held at any time, not a table of all turns and states.

A long conversation is worked on in blocks. What a block costs from each state to each other
says in which state its neighbours begin and end, and then all blocks are repaired apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.llm.staging import stage

BLOCK_TURNS = 1 << 14
# What an edit costs, by its initial; an undeleted turn whose text breaks off costs one more.
COSTS = {"K": 0, "I": 2, "R": 2, "D": 3}
CUT_COST = 1

# The repaired turns so far: none, a system turn, or they end with a user's or an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The next turn when it is a user's or an assistant's, and what an unfinished end still needs.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
MISSING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# A turn as one letter: three for each role (system, user, assistant, any other), by its fault.
FINE, CUT, USELESS = range(3)
INITIALS = "sua"


def _role_and_fault(turn: str) -> tuple[int, int]:
    return divmod(ord(turn) - ord("a"), 3)


@lru_cache(maxsize=None)
def moves(turn: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest way to treat one turn between two states, as its cost and initials.

    Turns are inserted before it at need, never after.
    """
    role, fault = _role_and_fault(turn)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state, inserted = start, ""
        for _ in range(3):
            options = [("D", state)]
            if fault != USELESS:
                options.append(("R", NEXT[state]))
                if role == 0 and state == EMPTY:
                    options.append(("K", SYSTEM))
                elif role + 1 == NEXT[state]:
                    options.append(("K", NEXT[state]))
            for edit, end in options:
                cost = COSTS["I"] * len(inserted) + COSTS[edit] + CUT_COST * (fault == CUT and edit != "D")
                best[start, end] = min(best.get((start, end), (inf, "")), (cost, inserted + edit))
            state, inserted = NEXT[state], inserted + "I"
    return best


@lru_cache(maxsize=1 << 16)
def _onward(reached: tuple, turn: str) -> tuple:
    """Each state's cost and rank after one more turn.

    Ranks order the states by the initials of the edits that lead there. These end with an
    edit of the last turn, so none is the beginning of another, and what follows cannot
    change their order.
    """
    way = moves(turn)
    found = [min((reached[a][0] + way[a, b][0], reached[a][1], way[a, b][1]) for a in STATES if (a, b) in way)
             for b in STATES]
    return _ranked(found)


def _ranked(found: list[tuple]) -> tuple:
    order = sorted(STATES, key=lambda s: found[s][1:])
    least = min(f[0] for f in found)
    return tuple((found[s][0] - least, order.index(s)) for s in STATES)


@lru_cache(maxsize=1 << 16)
def _back(left: tuple, turn: str) -> tuple:
    """The cost from each state to the end, with one more turn before."""
    way = moves(turn)
    found = [min(way[a, b][0] + left[b] for b in STATES if (a, b) in way) for a in STATES]
    return tuple(c - min(found) for c in found)


def _from(start: int) -> tuple:
    return tuple((0 if s == start else inf, s) for s in STATES)


def edits(turns: str, start: int, end: int) -> str:
    """Initials of the cheapest edits that lead from one state to another."""
    if len(turns) < 2:
        return moves(turns)[start, end][1] if turns else ""
    half = len(turns) // 2
    reached, left = _from(start), tuple(0 if s == end else inf for s in STATES)
    for turn in turns[:half]:
        reached = _onward(reached, turn)
    for turn in reversed(turns[half:]):
        left = _back(left, turn)
    middle = min(STATES, key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    return edits(turns[:half], start, middle) + edits(turns[half:], middle, end)


@lru_cache(maxsize=1 << 14)
def _crossings(turns: str) -> list[int]:
    """For each first state, the cost and rank of each last one; -1 where there is no way."""
    out = []
    for start in STATES:
        base, reached = 0, _from(start)
        for turn in turns:
            way = moves(turn)
            base += min(reached[a][0] + cost for (a, _), (cost, _) in way.items())
            reached = _onward(reached, turn)
        out += [x for cost, rank in reached for x in (-1 if cost == inf else int(base + cost), rank)]
    return out


def _states(blocks: list[list[int]]) -> list[tuple[int, int]]:
    """The first and last state of each block of a conversation in its cheapest repair."""
    reached, came = _from(EMPTY), []
    for costs in blocks:
        way = {(a, b): costs[8 * a + 2 * b:8 * a + 2 * b + 2] for a in STATES for b in STATES}
        found = [min((reached[a][0] + (inf if way[a, b][0] < 0 else way[a, b][0]), reached[a][1], way[a, b][1], a)
                     for a in STATES) for b in STATES]
        came.append([f[3] for f in found])
        reached = _ranked([f[:3] for f in found])
    end = min(STATES, key=lambda s: (reached[s][0] + COSTS["I"] * len(MISSING[s]), reached[s][1]))
    out = []
    for before in reversed(came):
        out.append((before[end], end))
        end = before[end]
    return out[::-1]


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = pa.array([_crossings(t) for t in batch.column("turns").to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("block"), costs],
                                         ["conv", "block", "costs"])


SPANS = pa.list_(pa.struct([("block", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("last", pa.bool_())]))


def _connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for blocks in batch.column("blocks").to_pylist():
            states = _states([b["costs"] for b in blocks])
            spans.append([{"block": b["block"], "start": a, "end": z, "last": b is blocks[-1]}
                          for b, (a, z) in zip(blocks, states)])
        yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(spans, SPANS)], ["conv", "spans"])


STEPS = pa.list_(pa.struct([("place", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())]))
# Places between one turn and the next, for those that are inserted.
GAP = 8


@lru_cache(maxsize=1 << 14)
def _steps(turns: str, start: int, end: int, last: bool) -> tuple[str, int, list[dict]]:
    """The edits of a block: their initials, their cost, and each with its place and new role."""
    audit = edits(turns, start, end) + (MISSING[end] if last else "")
    cost, steps, state, turn, slot = 0, [], start, 0, 0
    for edit in audit:
        cost += COSTS[edit]
        if edit == "I":
            # After the last turn, places go on behind its own.
            place, slot = (turn * GAP + slot, slot + 1) if turn < len(turns) else ((turn - 1) * GAP + slot + 3, slot + 1)
        else:
            place, slot, turn = turn * GAP + 2, 0, turn + 1
            role, fault = _role_and_fault(turns[turn - 1])
            cost += CUT_COST * (fault == CUT and edit != "D")
        if edit != "D":
            state = SYSTEM if edit == "K" and role == 0 else NEXT[state]
        steps.append({"place": place, "edit": edit, "new_role": ROLES[state] if edit in "IR" else None})
    return audit, cost, steps


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [_steps(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("turns", "start", "end", "last")))]
        audit, cost, steps = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv", "block", "first")), pa.array(audit, pa.string()),
             pa.array(cost, pa.int64()), pa.array(steps, STEPS)], ["conv", "block", "first", "audit", "cost", "steps"])


def _marked(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """All turns in order, without their texts: ``at`` counts them, ``fault`` is the first they have."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    # The last key only spreads equal turns, which may stand in any order.
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "begins", "digest", "spread"]
    said = stage(
        turns.select(F.struct(F.col(conv_col).alias("conv_id")).alias("conv"), F.col(turn_col).alias("turn"),
                     role.alias("role"), F.substring(text, 1, 16).alias("begins"), F.sha2(text, 256).alias("digest"),
                     F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("ending"),
                     F.monotonically_increasing_id().alias("spread"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv", "turn", "role", "digest", "ending", F.monotonically_increasing_id().alias("at")), "turns")
    first = said.groupBy("conv", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    return stage(said.join(first, "at", "left").select(
        "conv", "at", "turn", "role", "digest", fault.alias("fault")), "marked-turns")


def _letter() -> Column:
    """A turn's role and fault as one letter."""
    initial = F.when(F.col("role") != "", F.substring("role", 1, 1))
    role = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), initial), F.lit(0)) - 1, F.lit(len(INITIALS)))
    fault = F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", CUT).otherwise(USELESS)
    return F.char(ord("a") + 3 * role + fault)


class Repair:
    """The repair of all conversations in ``turns``.

    Turns go by their number, missing ones first; those with one number go by role and text.
    A missing role or text is a space. Rows without a conversation id are one conversation.
    Repeated rows are turns of their own, and thus repeated turns. Other columns are ignored.
    """

    def __init__(self, turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", block_turns: int = BLOCK_TURNS) -> None:
        kind = turns.schema[conv_col].dataType.simpleString()
        conv = f"conv struct<conv_id: {kind}>"
        self._texts = turns.select(
            F.struct(F.col(conv_col).alias("conv_id")).alias("conv"),
            *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
        self._marked = _marked(turns, conv_col, turn_col, role_col, text_col)
        blocks = stage(
            self._marked.groupBy("conv", F.floor(F.col("at") / block_turns).alias("block"))
            .agg(F.min("at").alias("first"), F.sort_array(F.collect_list(F.struct("at", _letter().alias("letter")))).alias("t"))
            .select("conv", "block", "first", F.array_join("t.letter", "").alias("turns")), "turn-blocks")
        spans = (blocks.mapInArrow(_measure, f"{conv}, block bigint, costs array<bigint>")
                 .groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
                 .mapInArrow(_connect, f"{conv}, spans array<struct<block: bigint, start: bigint, end: bigint, last: boolean>>")
                 .select("conv", F.inline("spans")))
        self._blocks = blocks
        self._done = stage(
            blocks.join(spans, ["conv", "block"]).mapInArrow(
                _apply, f"{conv}, block bigint, first bigint, audit string, cost bigint, "
                        "steps array<struct<place: bigint, edit: string, new_role: string>>"), "edits")

    def turns(self) -> DataFrame:
        """Every edit: ``conv_id``, ``place`` (their order), ``edit`` (Keep, Rerole, Delete or
        Insert by its initial), and the ``role`` and ``text`` of turns that are not deleted.
        """
        steps = self._done.select("conv", "first", F.inline("steps")).withColumn(
            "place", F.col("first") * GAP + F.col("place"))
        # A kept turn is the first with its role and text, so these find it again.
        texts = self._texts.select("conv", "role", F.sha2("text", 256).alias("digest"), "text").groupBy(
            "conv", "role", "digest").agg(F.first("text").alias("text"))
        kept = (steps.where("edit in ('K', 'R')").withColumn("at", F.floor(F.col("place") / GAP))
                .join(self._marked.select("at", "role", "digest"), "at").join(texts, ["conv", "role", "digest"])
                .select("conv.conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), "text"))
        return kept.unionByName(steps.where("edit in ('D', 'I')").select(
            "conv.conv_id", "place", "edit", F.col("new_role").alias("role"),
            F.when(F.col("edit") == "I", "").alias("text")))

    def summary(self) -> DataFrame:
        """Per conversation: ``gaps`` in the numbers of its turns, how many turns were ``blank``,
        ``duplicate`` or ``truncated``, how many neighbours had an ``illegal`` order of roles,
        the ``cost`` of all edits, and their initials, the ``audit``.
        """
        number = F.col("turn")
        faults = self._marked.groupBy("conv").agg(
            F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("bigint").alias("gaps"),
            *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
        letters = "".join(chr(ord("a") + i) for i in range(3 * len(INITIALS) + 3))
        before = F.lag(F.right("turns", F.lit(1))).over(Window.partitionBy("conv").orderBy("block"))
        roles = F.translate(F.concat(F.coalesce(before, F.lit("")), "turns"), letters,
                            "".join(3 * r for r in INITIALS + "-"))
        order = self._blocks.select("conv", roles.alias("roles")).groupBy("conv").agg(F.sum(
            F.char_length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))).alias("illegal"))
        done = self._done.groupBy("conv").agg(
            F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("block", "audit"))).alias("audits"))
        return faults.join(order, "conv").join(done, "conv").select(
            "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
            F.array_join("audits.audit", "").alias("audit"))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each conversation's lines, which come in order; no text is held."""
    conv, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv["conv_id"]], kind), pa.array([digest.hexdigest()])],
                                          ["conv_id", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv").type.field("conv_id").type
        for of, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
            if of != conv:
                if digest:
                    yield finished()
                conv, digest = of, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
    if digest:
        yield finished()


def audited_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of each of ``conversations`` (``conv_id``) with the digest of what it gives.

    A conversation without turns has nothing to repair: zeros, an empty audit and the digest
    of an empty text.
    """
    repair = Repair(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    lines = repair.turns().where("edit != 'D'").select(
        F.struct("conv_id").alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
               .mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string"))
    by_id = lambda df: df.withColumn("conv", F.struct("conv_id")).drop("conv_id")
    found = (by_id(conversations.select("conv_id").distinct()).join(by_id(repair.summary()), "conv", "left")
             .join(by_id(digests), "conv", "left"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv.conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
