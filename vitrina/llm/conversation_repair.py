"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Every turn is kept, given another role or deleted,
and empty turns may be inserted. The cheapest edits follow from costs computed
backward from the last turn. Those costs are stored for every sqrt(n)-th turn
only. A second pass walks forward, computes one block of costs again at a time
and writes the edits, so a conversation needs one byte a turn in memory, never
its texts.
"""

from __future__ import annotations

from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.digests import EMPTY_SHA256, joined_sha256
from vitrina.session import materialize, work_dir

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# What the repaired turns so far end in.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: By what stands before: the state after the user or assistant turn that may follow.
FOLLOWING = [USER, USER, ASSISTANT, USER]
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: By what stands before: the cost of inserting what a complete conversation lacks.
AT_END = [0, 4, 2, 0]

SOUND, TRUNCATED, UNUSABLE = range(3)
EDITS = ("conv_id long, step long, edit string, cost long, role string, text string, "
         "turn long, fault string, out_of_order boolean")
TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def kept_state(before: int, role: int) -> int | None:
    """The state after keeping a turn, or None where its role may not stand."""
    fits = before == NOTHING if role == SYSTEM else role == FOLLOWING[before]
    return role if fits and role else None


def costs_before(code: int, after: list[int]) -> list[int]:
    """Least costs of all edits from a turn on, by what stands before it."""
    role, fault = divmod(code, 3)
    least = [COST[DELETE] + after[before] for before in range(4)]
    if fault != UNUSABLE:
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        for before in range(4):
            least[before] = min(least[before], COST[REROLE] + extra + after[FOLLOWING[before]])
            kept = kept_state(before, role)
            if kept is not None:
                least[before] = min(least[before], extra + after[kept])
    user, assistant = least[USER], least[ASSISTANT]
    least[USER] = min(user, COST[INSERT] + assistant)
    least[ASSISTANT] = min(assistant, COST[INSERT] + user)
    for before in (NOTHING, SYSTEM):
        least[before] = min(least[before], COST[INSERT] + least[USER])
    return least


class Edits:
    """The cheapest edits of one conversation, asked for turn by turn."""

    def __init__(self, codes: bytearray):
        self.codes, self.block = codes, isqrt(len(codes)) + 1
        self.stored, costs = {}, AT_END
        for place in range(len(codes), -1, -1):
            if place < len(codes):
                costs = costs_before(codes[place], costs)
            if place % self.block == 0 or place == len(codes):
                self.stored[place] = costs
        self.place, self.state, self.near = 0, NOTHING, {}

    def costs(self, place: int) -> list[int]:
        if place not in self.near:
            end = min((place // self.block + 1) * self.block, len(self.codes))
            self.near = {end: self.stored[end]}
            for i in range(end - 1, place - 1, -1):
                self.near[i] = costs_before(self.codes[i], self.near[i + 1])
        return self.near[place]

    def next_turn(self) -> list[tuple[str, int, str | None]]:
        """(edit, cost, new role) of the next turn, after those of turns inserted
        before it. Among the cheapest, the first edits in ASCII order."""
        here, edits = self.costs(self.place), []
        role, fault = divmod(self.codes[self.place], 3)
        after = self.near.get(self.place + 1) or self.costs(self.place + 1)
        self.place += 1
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        while True:
            left, follows = here[self.state], FOLLOWING[self.state]
            if left == COST[DELETE] + after[self.state]:
                return [*edits, (DELETE, COST[DELETE], None)]
            if left == COST[INSERT] + here[follows]:
                edits.append((INSERT, COST[INSERT], ROLE[follows]))
                self.state = follows
                continue
            kept = kept_state(self.state, role)
            if kept is not None and left == extra + after[kept]:
                self.state = kept
                return [*edits, (KEEP, extra, None)]
            self.state = follows
            return [*edits, (REROLE, COST[REROLE] + extra, ROLE[follows])]

    def at_end(self) -> list[tuple[str, int, str | None]]:
        """The turns inserted after the last one."""
        edits = []
        while AT_END[self.state]:
            self.state = FOLLOWING[self.state]
            edits.append((INSERT, COST[INSERT], ROLE[self.state]))
        return edits


def _edit_rows(batches):
    """Reads every conversation twice: first the codes of its turns, then the turns."""
    conversation, codes, edits, step = None, bytearray(), None, 0
    schema = pa.schema([(name, TYPES[kind]) for name, kind in map(str.split, EDITS.split(", "))])

    def inserted(found):
        nonlocal step
        for edit, cost, role in found:
            step += 1
            yield conversation, step, edit, cost, role, "", None, None, None

    def batch_of(rows):
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        rows = []
        for conv_id, texts, code, turn, role, text, fault, out_of_order in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conversation:
                rows += inserted(edits.at_end() if edits else [])
                conversation, codes, edits, step = conv_id, bytearray(), None, 0
            if not texts:
                codes.append(code)
                continue
            edits = edits or Edits(codes)
            *before, (edit, cost, new_role) = edits.next_turn()
            rows += inserted(before)
            step += 1
            rows.append((conv_id, step, edit, cost, new_role or role, text, turn, fault, out_of_order))
        if rows:
            yield batch_of(rows)
    if edits and (rows := list(inserted(edits.at_end()))):
        yield batch_of(rows)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All edits of all conversations; the rows with another edit than D are the repaired turns.

    ``turns`` has conv_id, turn, role and text; turns of one number are ordered
    by role, then text. ``edit`` is K (kept), R (other role), D (deleted, with
    its old role and text) or I (inserted, empty). ``fault`` is the first that
    holds of blank, duplicate (the role and text of an earlier turn) and
    truncated (no final . ! or ?). ``out_of_order`` tells that a turn may not
    follow the one before it.

    A null text is blank and a null role is an unknown one. Turns without
    conv_id are left out, repeated rows are duplicates, other columns are
    ignored, and an empty table gives an empty result.
    """
    of_conversation = Window.partitionBy("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("place", F.row_number().over(of_conversation.orderBy(*order)))
            .withColumn("initial", F.substring("role", 1, 1))
            .withColumn("same", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
            .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("place")))
            # The last window deals the rows by conversation, as the pass over them needs.
            .withColumn("before", F.lag("initial").over(of_conversation.orderBy("place"))))
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    role = F.when(F.col("initial") == "s", SYSTEM).when(F.col("initial") == "u", USER).when(F.col("initial") == "a", ASSISTANT).otherwise(NOTHING)
    usable = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(UNUSABLE)
    twice = (rows.withColumn("fault", fault).withColumn("code", role * 3 + usable)
             .withColumn("out_of_order", ~F.concat("before", "initial").isin("su", "ua", "au"))
             .withColumn("texts", F.explode(F.array(F.lit(False), F.lit(True))))
             .sortWithinPartitions("conv_id", "texts", "place"))
    of_text = [F.when(F.col("texts"), F.col(c)).alias(c) for c in ("turn", "role", "text", "fault", "out_of_order")]
    return twice.select("conv_id", "texts", "code", *of_text).mapInArrow(_edit_rows, EDITS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, with a hash of what it becomes.

    ``conversations`` names all conv_ids; those without turns get zeros and an
    empty audit. ``gaps`` counts the missing numbers between the first and the
    last turn. ``repaired_sha256`` hashes the lines ``role:text`` of the
    repaired conversation. Null conv_ids are left out.
    """
    edits = materialize(repair_conversations(turns), work_dir(turns.sparkSession, "conversation-edits"))
    span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = {"gaps": span.cast("long"), **{f: F.count_if(F.col("fault") == f) for f in ("blank", "duplicate", "truncated")},
              "illegal": F.count_if("out_of_order"), "cost": F.sum("cost")}
    found = edits.groupBy("conv_id").agg(*[c.alias(n) for n, c in counts.items()],
                                         F.expr("listagg(edit) within group (order by step)").alias("audit"))
    lines = edits.where(F.col("edit") != DELETE).select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    hashes = joined_sha256(lines, "conv_id", "step", "line", "\n")
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return (ids.join(found, "conv_id", "left").join(hashes, "conv_id", "left")
            .select("conv_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256")))
