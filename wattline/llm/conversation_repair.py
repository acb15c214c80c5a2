"""Least-cost repair of the structure of conversations.

A repaired conversation alternates user and assistant, may open with a system turn, and ends with an
assistant turn. Its turns may be kept, given another role or deleted, and empty turns inserted. Which edits
are cheapest is a dynamic program over the turns from the last to the first; its states are the
roles that the turn before can have. The cost vectors are stored only at every square root of the number of
turns. Walking forward, one block of vectors at a time is computed again and the edits are chosen from it.

The program sees each turn as one byte, so a conversation of any length fits one task. Texts are read
once more, in order, to write the repaired conversation into its hash; none is held.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELETE, CHANGE, INSERT, TRUNCATED = 4, 3, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FORCED = (USER, USER, ASSISTANT, USER)  # the role that an inserted or changed turn takes after each state
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
AT_END = (0, 6, 3, 0)  # turns still to insert after each state
NEVER = 1 << 30

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLAN = pa.struct([(c, pa.int64()) for c in COUNTS] + [("audit", pa.string())])
PLAN_SQL = f"plan struct<{', '.join(f'{c}: long' for c in COUNTS)}, audit: string>"
SPACE = r"\x20\x09-\x0D"


@cache
def _choices(initial: str, fault: str, ahead: tuple) -> tuple[tuple, tuple]:
    """For a turn before which each state can hold: the least cost from there on, and the options as
    (letter, cost, state after the turn), an insertion having none. ``ahead``: the costs after the turn."""
    options = []
    for state in range(4):
        own = [("D", DELETE + ahead[state], state)]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            if (state, initial) in FOLLOWS:
                after = FOLLOWS[state, initial]
                own.append(("K", more + ahead[after], after))
            own.append(("R", CHANGE + more + ahead[FORCED[state]], FORCED[state]))
        options.append(own)
    least = [min(cost for _, cost, _ in own) for own in options]
    costs = tuple(min(least[s], INSERT + least[FORCED[s]], 2 * INSERT + least[FORCED[FORCED[s]]]) for s in range(4))
    for state, own in enumerate(options):
        own.insert(1, ("I", INSERT + costs[FORCED[state]], None))
    return costs, tuple(map(tuple, options))


@cache
def _before(initial: str, fault: str, ahead: tuple) -> tuple[tuple, int]:
    """Costs before a turn, less their minimum, and that minimum: so few vectors occur that each is computed once."""
    costs = _choices(initial, fault, ahead)[0]
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def _edits(initial: str, fault: str, ahead: tuple, state: int) -> tuple[str, int]:
    """The letters up to and with this turn's own, and the state after it: the first letter in ASCII order
    whose cost is the least."""
    costs, options = _choices(initial, fault, ahead)
    letters = ""
    while True:
        letter, _, after = next(o for o in options[state] if o[1] == costs[state])
        letters += letter
        if after is not None:
            return letters, after
        state = FORCED[state]


def cheapest_edits(turns: bytes, kinds: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters (D, I, K, R) of the cheapest repair; of several, the one whose letters sort first.
    Each byte of ``turns`` is a place in ``kinds``: the initial of a turn's role and its fault."""
    block, costs, total, stored = isqrt(len(turns)) + 1, AT_END, 0, {}
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % block == 0:
            stored[i + 1] = costs
        costs, least = _before(*kinds[turns[i]], costs)
        total += least
    total, state, letters = total + costs[START], START, []
    for start in range(0, len(turns), block):
        end = min(start + block, len(turns))
        ahead = [stored.get(end, AT_END)]
        for i in range(end - 1, start, -1):
            ahead.append(_before(*kinds[turns[i]], ahead[-1])[0])
        for i in range(start, end):
            own, state = _edits(*kinds[turns[i]], ahead.pop(), state)
            letters.append(own)
    return total, "".join(letters) + "I" * (AT_END[state] // INSERT)


KINDS = [(initial, fault) for initial in "uas-" for fault in ("", "truncated", "blank", "duplicate")]
_PLACE = {kind: i for i, kind in enumerate(KINDS)}


class _Faults:
    """What is counted while the turns of one conversation pass."""

    def __init__(self):
        self.turns, self.last, self.first, self.newest, self.distinct, self.illegal = bytearray(), None, None, None, 0, 0

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        self.turns.append(_PLACE[initial, fault])
        self.illegal += self.last is not None and self.last + initial not in LEGAL
        self.last = initial
        if turn is not None and turn != self.newest:
            self.first = turn if self.first is None else self.first
            self.newest, self.distinct = turn, self.distinct + 1

    def plan(self) -> dict:
        many = lambda fault: sum(self.turns.count(i) for i, kind in enumerate(KINDS) if kind[1] == fault)
        gaps = 0 if self.first is None else self.newest - self.first + 1 - self.distinct
        cost, audit = cheapest_edits(self.turns, KINDS)
        return {"gaps": gaps, "blank": many("blank"), "duplicate": many("duplicate"), "truncated": many("truncated"),
                "illegal": self.illegal, "cost": cost, "audit": audit}


def _plan(batches):
    """``conv_id`` and ``plan`` for each conversation of a sorted partition; a row without ``initial`` opens each."""
    key, found = None, None
    for batch in batches:
        done = []
        for conv, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if initial is not None:
                found.add(turn, initial, fault)
                continue
            if found:
                done.append((key, found.plan()))
            key, found = conv, _Faults()
        yield _batch(batch, done, plan=PLAN)
    if found:
        yield _batch(batch, [(key, found.plan())], plan=PLAN)


def _batch(like: pa.RecordBatch, rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    """``rows`` of ``conv_id`` and columns of these kinds."""
    kinds = {"conv_id": like.schema.field("conv_id").type} | kinds
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


class _Writer:
    """The repaired turns of one conversation, written into a hash in order."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.hash, self.between = audit, 0, START, sha256(), b""

    def write(self, role: str, text: str) -> None:
        self.hash.update(self.between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
        self.between = b"\n"

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.state, self.at = FORCED[self.state], self.at + 1
            self.write(NAMES[self.state], "")

    def turn(self, initial: str, role: str, text: str) -> None:
        self.insert()
        letter, self.at = self.audit[self.at], self.at + 1
        if letter == "K":
            self.state = FOLLOWS[self.state, initial]
            self.write(role, text)
        elif letter == "R":
            self.state = FORCED[self.state]
            self.write(NAMES[self.state], text)

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


def _write(batches):
    """``conv_id``, ``plan`` and ``repaired_sha256`` for each conversation of a sorted partition; its plan comes first."""
    key, own, writer = None, None, None
    for batch in batches:
        done = []
        for conv, plan, initial, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "plan", "initial", "role", "text"))):
            if plan is None:
                writer.turn(initial, role, text)
                continue
            if writer:
                done.append((key, own, writer.digest()))
            key, own, writer = conv, plan, _Writer(plan["audit"])
        yield _batch(batch, done, plan=PLAN, repaired_sha256=pa.string())
    if writer:
        yield _batch(batch, [(key, own, writer.digest())], plan=PLAN, repaired_sha256=pa.string())


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("u", "a", "s"), first).otherwise("-")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and of
    ``conversations`` (``conv_id``), which may have no turns:

    * ``gaps``: turn numbers missing between the smallest and the largest;
    * ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no closing mark) turns, each
      under its first fault, and ``illegal``, the neighbours whose roles do not follow each other;
    * ``cost`` and ``audit``: the cheapest repair, a letter for each edit: keep, rerole, delete, insert;
    * ``repaired_sha256`` of its lines ``role:text``.

    Turns without a number come first; those that share one stand in the order of a hash of role
    and text. Null roles and texts count as empty, and a null ``conv_id`` as one conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        _initial(role).alias("initial"), F.xxhash64(role, text).alias("h1"), F.xxhash64(text, F.lit(1), role).alias("h2"))
    order = [F.asc_nulls_first("turn"), "h1", "h2"]

    last = F.regexp_extract("text", f"([^{SPACE}])[{SPACE}]*$", 1)
    marks = rows.select("conv_id", "turn", "initial", "h1", "h2",
                        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("").alias("fault"))
    known = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionAll(conversations.select("conv_id"))
    same = Window.partitionBy("conv_id", "h1", "h2").orderBy(F.asc_nulls_first("turn"))
    copy = F.row_number().over(same)
    fault = F.when((F.col("copy") > 1) & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault"))
    kind = f"conv_id {dict(turns.dtypes)['conv_id']}, {PLAN_SQL}"
    plans = (marks.unionByName(known.distinct(), allowMissingColumns=True).repartition("conv_id").withColumn("copy", copy)
             .sortWithinPartitions("conv_id", F.col("initial").isNotNull(), *order, "copy")
             .select("conv_id", "turn", "initial", fault.alias("fault")).mapInArrow(_plan, kind))

    lines = rows.unionByName(plans, allowMissingColumns=True).repartition("conv_id")
    written = (lines.sortWithinPartitions("conv_id", F.col("plan").isNull(), *order)
               .select("conv_id", "plan", "initial", "role", "text").mapInArrow(_write, f"{kind}, repaired_sha256 string"))
    return written.select("conv_id", "plan.*", "repaired_sha256")
