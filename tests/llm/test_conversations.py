"""Conversation repair against a search through all edits. The turns are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from farolkit.llm.conversation_repair import repair_conversations, repair_reports

SPACE = " \t\n\v\f\r"


def cheapest(turns):
    """(cost, audit, repaired turns) of (role, text, fault) rows, trying edits in the order of cost, then letters."""
    waiting, tie = [(0, "", 0, 0, ())], itertools.count(1)
    while waiting:
        cost, audit, _, at, kept = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
            return cost, audit, kept
        steps = [(2, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((3, "D", 1, None))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                steps += [(more, "K", 1, (role, text))] * bool(role) + [(2 + more, "R", 1, (new, text)) for new in ("user", "assistant")]
        for price, letter, step, turn in steps:
            roles = kept + ((turn,) if turn else ())
            if re.fullmatch("s?(ua)*u?", "".join(role[:1] for role, _ in roles)):
                heapq.heappush(waiting, (cost + price, audit + letter, next(tie), at + step, roles))


def report(rows):
    """The report of (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, *_), (b, *_) in itertools.pairwise(turns))
    cost, audit, kept = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[sum(f == fault for *_, f in turns) for fault in ("blank", "duplicate", "truncated")],
            illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(8)
    texts = ["Yes.", "Why?", "Stop!\n", "cut off", " \t", "", None, "日本 é.", "a" * 5000 + "."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    rows = [(conversation, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for conversation in range(150) for _ in range(rng.randint(1, 6))]
    table = spark.createDataFrame([(*row, "x") for row in [*rows, (None, 1, "user", "Yes.")]], "conv_id long, turn long, role string, text string, edits string")
    found = {r[0]: tuple(r)[1:] for r in repair_reports(repair_conversations(table)).collect()}
    assert found == {c: report([row[1:] for row in group]) for c, group in itertools.groupby(rows, key=lambda row: row[0])}
    assert repair_reports(repair_conversations(table.limit(0))).count() == 0


def test_state_is_carried_between_batches(spark):
    """A long conversation that lacks its first turn: only the first edit differs from the rest."""
    table = spark.range(1, 30_000).selectExpr("'long' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    repaired = repair_conversations(table)
    assert repaired.where("edit <> 'K'").select("place", "edit", "role", "text").collect() == [(1, "I", "user", "")]
    (found,) = repair_reports(repaired).collect()
    turns = ["user:"] + [f"{'assistant' if k % 2 else 'user'}:Turn {k}." for k in range(1, 30_000)]
    assert found.audit == "I" + "K" * 29_999 and found.repaired_sha256 == hashlib.sha256("\n".join(turns).encode()).hexdigest()
