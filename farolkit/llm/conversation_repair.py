"""Repairs conversations by the cheapest edits that make users and assistants take turns.

A sound conversation is empty or has an optional system turn, then pairs of a user's and an
assistant's turn.  All rows of a conversation pass through one task, but as a sorted stream:
first from the last turn to the first, when each row gets the best edit for every state the
conversation may be in before it; then forwards, when the edits are carried out.  A task holds
four costs between batches; Spark's sorts spill the rows and their edits to disk, so a
conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
#: States by the last turn kept: none yet, a system's, a user's, an assistant's. Each tells where a role's initial leads.
LEADS_TO = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The turn that a state lacks most, and the cost of ending the conversation there.
WANTED = ("user", "user", "assistant", "user")
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


@lru_cache(maxsize=None)
def best_edits(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """For each state before a row: the cost from there on, less the smallest of them, and the first edit.

    ``after`` holds the costs behind the row.  Of equally cheap edits the alphabetically first
    is taken.  Costs differ by little between states, so few different calls occur.
    """
    extra = TRUNCATED_COST if fault == "truncated" else 0
    best = []
    for state, leads_to in enumerate(LEADS_TO):
        choices = [(COSTS[DELETE] + after[state], DELETE)]
        if fault not in ("blank", "duplicate"):
            choices.append((COSTS[REROLE] + extra + after[leads_to[WANTED[state][0]]], REROLE))
            if initial in leads_to:
                choices.append((COSTS[KEEP] + extra + after[leads_to[initial]], KEEP))
        best.append(min(choices))
    for _ in LEADS_TO:  # several turns may be inserted before a row
        best = [min(best[state], (COSTS[INSERT] + best[leads_to[WANTED[state][0]]][0], INSERT)) for state, leads_to in enumerate(LEADS_TO)]
    lowest = min(best)[0]
    return tuple(cost - lowest for cost, _ in best), "".join(edit for _, edit in best)


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's best edits and the number of rows behind it; rows come last turn first."""
    conversation, costs, behind = None, AT_END, 0
    for batch in batches:
        edits, places = [], []
        for own, initial, fault in zip(*(batch[c].to_pylist() for c in ("conversation", "initial", "fault"))):
            if own != conversation:
                conversation, costs, behind = own, AT_END, 0
            costs, edit = best_edits(costs, initial, fault)
            edits.append(edit)
            places.append(behind)
            behind += 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.string()), pa.array(places, pa.int64())], [*batch.schema.names, "edits", "behind"])


def _carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the edits from the first turn to the last."""
    state, place = 0, 0
    for batch in batches:
        done = []  # row of the batch, place, edit, new role

        def insert():
            nonlocal state, place
            place += 1
            done.append((row, place, INSERT, WANTED[state]))
            state = LEADS_TO[state][WANTED[state][0]]

        for row, (role, initial, edits, behind) in enumerate(zip(*(batch[c].to_pylist() for c in ("role", "initial", "edits", "behind")))):
            while edits[state] == INSERT:
                insert()
            edit, place = edits[state], place + 1
            role = WANTED[state] if edit == REROLE else role
            done.append((row, place, edit, role))
            if edit != DELETE:
                state = LEADS_TO[state][WANTED[state][0] if edit == REROLE else initial]
            if behind == 0:
                while AT_END[state]:
                    insert()
                state, place = 0, 0
        if done:
            rows, places, edits, roles = zip(*done)
            source, edits = batch.take(pa.array(rows, pa.int64())), pa.array(edits, pa.string())
            given = lambda column, instead: pc.if_else(pc.equal(edits, INSERT), pa.scalar(instead, source[column].type), source[column])
            yield pa.RecordBatch.from_arrays(
                [source["conversation"], pa.array(places, pa.int64()), edits, pa.array(roles, pa.string()), given("text", ""),
                 given("turn", None), given("role", None), given("fault", None)],
                ["conversation", "place", "edit", "role", "text", "turn", "old_role", "fault"])


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """(conversation, place, edit, role, text, turn, old_role, fault): every turn, kept or not, and the inserted ones.

    ``edit`` is K (kept), R (given to the user or assistant), D (deleted) or I (inserted, with
    empty text); without the deleted ones the rows are the repaired conversation, in the order
    of ``place``.  ``fault`` is the first that applies: blank, duplicate (role and text occurred
    earlier), truncated (no ``.``, ``!`` or ``?`` at the end).  Blank and duplicate turns are
    deleted.  The edits are the cheapest by ``COSTS``, a truncated turn that stays adding
    ``TRUNCATED_COST``; of equally cheap lists of edits the alphabetically first is taken.

    Turns without number come first; turns of one number are ordered by role and text.  A null
    text is blank, and a null or empty role can't be kept.  Rows without conversation are left
    out; an empty table gives no rows.  Rows of a conversation come one after the other, by place.
    """
    rows = turns.select(F.col(id_column).alias("conversation"), F.col(turn_column).cast("long").alias("turn"), F.col(role_column).alias("role"),
                        F.col(text_column).alias("text")).where("conversation is not null").repartition("conversation")
    seen = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ending = F.coalesce(F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)), F.lit(""))
    told = rows.withColumn("copy", F.row_number().over(seen)).withColumns({
        "initial": F.coalesce(F.substring("role", 1, 1), F.lit("")),
        "fault": F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate").when(~ending.isin(".", "!", "?"), "truncated")})
    kind = turns.schema[id_column].dataType.simpleString()
    backwards = told.sortWithinPartitions("conversation", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")).drop("copy")
    chosen = backwards.mapInArrow(_choose_edits, f"conversation {kind}, turn bigint, role string, text string, initial string, fault string, edits string, behind bigint")
    return chosen.sortWithinPartitions("conversation", F.desc("behind")).mapInArrow(
        _carry_out, f"conversation {kind}, place bigint, edit string, role string, text string, turn bigint, old_role string, fault string")


class _Report:
    """What is counted of one conversation while its rows pass."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = None
        self.audit, self.digest, self.joint = [], hashlib.sha256(), ""

    def add(self, edit, role, text, turn, old_role, fault):
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != INSERT:
            initial = (old_role or "")[:1]
            self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
            self.role = initial
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.cost += TRUNCATED_COST if fault == "truncated" else 0
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self):
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, min(gaps, 2**63 - 1), *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def as_batch(reports):
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*(r.row() for r in reports)), kinds)], names)

    names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    report = None
    for batch in batches:
        kinds, done = [batch["conversation"].type, *[pa.int64()] * 6, pa.string(), pa.string()], []
        for own, *row in zip(*(batch[c].to_pylist() for c in ("conversation", "edit", "role", "text", "turn", "old_role", "fault"))):
            if report is None or own != report.conversation:
                if report:
                    done.append(report)
                report = _Report(own)
            report.add(*row)
        if done:
            yield as_batch(done)
    if report:
        yield as_batch([report])


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` returned, read straight from it.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbouring turns before the repair that aren't system-user, user-assistant or
    assistant-user.  ``audit`` lists the edits' letters, and ``repaired_sha256`` identifies the
    repaired turns, each as role:text on lines of their own.
    """
    kind = repaired.schema["conversation"].dataType.simpleString()
    return repaired.mapInArrow(_report, f"conversation {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                        "cost bigint, audit string, repaired_sha256 string")
