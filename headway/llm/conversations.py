"""Repair the turn structure of conversations at the least cost.

A sound conversation has at most one system turn, then pairs of a user and an
assistant turn, each with text that ends in a full stop. The roles are read by a
generalised LR parser of that grammar. Where a turn doesn't fit, it may be kept,
given another role or deleted, and turns may be inserted; each way goes on as a
branch of a graph-structured stack. Branches that reach equal stacks merge into the
cheapest, so a conversation is repaired in one pass with a handful of branches.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrow import map_slices
from headway.llm.storage import written

# conversation -> nothing | pairs | s pairs;  pairs -> pair | pairs pair;  pair -> u a
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
REDUCE = {4: (1, "pairs"), 6: (2, "pair"), 7: (2, "pairs")}
GOTO = {(0, "pair"): 4, (1, "pair"): 4, (3, "pair"): 7, (5, "pair"): 7, (0, "pairs"): 3, (1, "pairs"): 5}
ACCEPT = {0, 3, 5}

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = ".", "b", "d", "t"
SETTLE_EVERY = 512
CODES_TOGETHER = 4096


@lru_cache(maxsize=None)
def pushed(stack: tuple, role: str) -> tuple | None:
    """The stack (state, stack below) after a turn of this role and all reductions, or None if it doesn't fit."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        size, name = REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (GOTO[stack[0], name], stack)
    return stack


def _offer(tops: dict, stack: tuple | None, way: tuple[int, str]) -> bool:
    """Merge a way to reach ``stack`` into ``tops``; true if it is the best so far."""
    if stack is None or stack in tops and tops[stack] <= way:
        return False
    tops[stack] = way
    return True


def _with_inserts(tops: dict) -> dict:
    open_ = list(tops)
    while open_:
        stack = open_.pop()
        cost, audit = tops[stack]
        for role in ROLES:
            after = pushed(stack, role)
            if _offer(tops, after, (cost + INSERT, audit + "I")):
                open_.append(after)
    return tops


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Least cost and edits (Keep, Rerole, Delete, Insert) that make a conversation sound; ties go to the ASCII-least.

    ``turns`` has two characters per turn: its role's initial and its fault.
    """
    tops, settled = {(0, None): (0, "")}, []
    for i in range(0, len(turns), 2):
        role, fault = turns[i], turns[i + 1]
        after: dict = {}
        for stack, (cost, audit) in _with_inserts(tops).items():
            _offer(after, stack, (cost + DELETE, audit + "D"))
            if fault not in (BLANK, DUPLICATE):
                cost += UNFINISHED if fault == TRUNCATED else 0
                _offer(after, pushed(stack, role), (cost, audit + "K"))
                for other in ROLES:
                    _offer(after, pushed(stack, other), (cost + REROLE, audit + "R"))
        tops = after
        if i % (2 * SETTLE_EVERY) == 0:
            # What all branches have in common is decided.
            common = os.path.commonprefix([audit for _, audit in tops.values()])
            settled.append(common)
            tops = {stack: (cost, audit[len(common):]) for stack, (cost, audit) in tops.items()}
    cost, audit = min(way for stack, way in _with_inserts(tops).items() if stack[0] in ACCEPT)
    return cost, "".join(settled) + audit


def repaired_order(turns: str, audit: str) -> list[dict]:
    """The turns of the repaired conversation: number of the old turn (None: inserted) and new role (None: its own)."""
    out, stack, row = [], (0, None), 0
    for edit in audit:
        if edit != "I":
            row += 1
        if edit == "D":
            continue
        # An initial that fits is the only one that does, but for the first turn, which no edit makes a system turn.
        role = turns[2 * row - 2] if edit == "K" else next(r for r in ROLES if pushed(stack, r))
        stack = pushed(stack, role)
        out.append({"row_no": None if edit == "I" else row, "role": None if edit == "K" else ROLES[role]})
    return out


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's place in its conversation (``row_no``) and ``fault``.

    Turns are taken by number (NULLs first), then role and text. The first fault counts: blank, duplicate
    (role and text seen earlier in the conversation), truncated (doesn't end in . ! or ?).
    """
    known = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    conversation = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = known.withColumn("row_no", F.row_number().over(conversation)).withColumn(
        "digest", F.sha2(F.concat_ws(":", "role", "text"), 256))
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("row_no")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(again, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    return placed.withColumn("fault", fault).drop("digest")


def repairs(numbered: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation, and ``order``, its repaired turns.

    Of the turns only two characters each are brought together per conversation, as many as its edits have.
    """
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), F.col("fault"))
    part = F.expr(f"row_no div {CODES_TOGETHER}").alias("part")

    def joined(codes: str, by: str) -> F.Column:
        return F.array_join(F.array_sort(F.collect_list(F.struct(by, codes)))[codes], "").alias(codes)

    parts = numbered.select("conv_id", "turn", "row_no", part, code.alias("codes")).groupBy("conv_id", "part").agg(
        joined("codes", "row_no"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    whole = parts.groupBy("conv_id").agg(joined("codes", "part")).join(
        numbered.groupBy("conv_id").agg(gaps), "conv_id")
    counts = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    order = T.ArrayType(T.StructType([T.StructField("row_no", T.IntegerType()), T.StructField("role", T.StringType())]))
    schema = T.StructType([
        numbered.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in ("gaps", *counts, "illegal", "cost")],
        T.StructField("audit", T.StringType()), T.StructField("order", order)])

    def work(rows: dict[str, list]) -> dict:
        codes = rows["codes"]
        found = [cheapest_repair(c) for c in codes]
        roles = [c[::2] for c in codes]
        return {**rows, **{name: [c[1::2].count(fault) for c in codes] for name, fault in counts.items()},
                "illegal": [sum(r[i:i + 2] not in ("su", "ua", "au") for i in range(len(r) - 1)) for r in roles],
                "cost": [cost for cost, _ in found], "audit": [audit for _, audit in found],
                "order": [repaired_order(c, audit) for c, (_, audit) in zip(codes, found)]}

    return map_slices(whole.withColumn("gaps", F.col("gaps").cast("long")), work, schema)


def repaired_turns(numbered: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``. Inserted turns have an empty text."""
    edits = found.select("conv_id", F.posexplode("order").alias("place", "edit")).select(
        "conv_id", "place", "edit.row_no", F.col("edit.role").alias("new_role"))
    return edits.join(numbered.select("conv_id", "row_no", "role", "text"), ["conv_id", "row_no"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation (``repairs``), and its turns after the repair (``repaired_turns``).

    Takes ``conv_id, turn, role, text``; other columns are left aside. Nulls in role and text count as a
    space, so such a text is blank. Repeated rows are duplicates. An empty table gives two empty ones.
    """
    numbered = written(numbered_turns(turns), "numbered-turns")
    found = written(repairs(numbered), "conversation-repairs")
    return found.drop("order"), repaired_turns(numbered, found)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of each of ``conversations`` (``conv_id``), and a digest of what it reads after that.

    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    found, repaired = repair(turns)
    line = F.struct("place", F.concat_ws(":", "role", "text").alias("line"))
    digests = repaired.groupBy("conv_id").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(line))["line"], "\n"), 256).alias("repaired_sha256"))
    report = (conversations.select("conv_id").distinct().join(found, "conv_id", "left").join(digests, "conv_id", "left")
              .fillna(0).fillna({"audit": ""}))
    return report.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
