"""Repair the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept, deleted, given the role that fits, or preceded
by an empty turn; the cheapest edits are found by iterative-deepening A*.

Turns are sorted by Spark, which spills where a conversation is large.  The search holds
two bytes for each turn of one conversation, and texts only stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from promolens.llm.storage import saved

DELETE, INSERT, REROLE, CUT = 4, 3, 3, 3
#: Turns that one search covers before it meets solved states.
BLOCK = 64
#: What a conversation can be waiting for, by the turns accepted so far.
EMPTY, SYSTEM, USER, PAIRED = range(4)
_TO_END = {EMPTY: 0, SYSTEM: 2 * INSERT, USER: INSERT, PAIRED: 0}
_SPACE = r"[\x20\x09-\x0D]"


class Search:
    """The cheapest edits of one conversation, given as (role initial, fault) of each turn.

    Faults: ``d`` must be deleted, ``c`` is cut off, anything else has none.
    """

    def __init__(self, initials: bytes, faults: bytes):
        self.initials, self.faults = initials.decode("latin-1"), faults.decode("latin-1")
        self.size = len(initials)
        self.least = [0] * (self.size + 1)      # a lower bound of what is left to pay from each turn on
        self.failed: dict[tuple[int, int], int] = {}    # proven lower bounds of failed states
        self.solved: set[tuple[int, int]] = set()       # states whose bound is exact

    def bound(self, i: int, state: int) -> int:
        known = self.failed.get((i, state))
        if known is not None:
            return known
        return self.least[i] if i < self.size else _TO_END[state]

    def edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """(letter, cost, next turn, next state), in order of the letters."""
        after = PAIRED if state == USER else USER
        if i < self.size:
            yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, after
        if i < self.size and self.faults[i] != "d":
            cut = CUT if self.faults[i] == "c" else 0
            if self.initials[i] == ("a" if state == USER else "u"):
                yield "K", cut, i + 1, after
            elif state == EMPTY and self.initials[i] == "s":
                yield "K", cut, i + 1, SYSTEM
            yield "R", REROLE + cut, i + 1, after

    def within(self, i: int, state: int, budget: int, whole: bool) -> str | None:
        """The first accepting edits that cost at most ``budget``, depth first, or None.

        Unless the path is wanted ``whole``, reaching a solved state is enough.
        """
        letters: list[str] = []
        stack = [(i, state, budget, self.edits(i, state))]
        while stack:
            i, state, budget, edits = stack[-1]
            for letter, cost, j, then in edits:
                if self.bound(j, then) <= budget - cost:
                    letters.append(letter)
                    if (j == self.size and then in (EMPTY, PAIRED)) or (not whole and (j, then) in self.solved):
                        return "".join(letters)
                    stack.append((j, then, budget - cost, self.edits(j, then)))
                    break
            else:
                self.failed[i, state] = min(c + self.bound(j, s) for _, c, j, s in self.edits(i, state))
                stack.pop()
                if letters:
                    letters.pop()
        return None

    def run(self) -> str:
        """Letters of the cheapest edits: Delete, Insert, Keep, Rerole; of ties the first in ASCII order.

        Long conversations are solved from the end in blocks, so that the time stays
        in proportion to their length.
        """
        end = self.size
        for i in range((self.size - 1) // BLOCK * BLOCK, -1, -BLOCK):
            for k in range(end - 1, i - 1, -1):     # the faults up to the solved states, and the least of those
                self.least[k] = self.least[k + 1] + {"d": DELETE, "c": min(CUT, DELETE)}.get(self.faults[k], 0)
            if i == 0:
                break
            for state in _TO_END:
                while self.within(i, state, self.bound(i, state), whole=False) is None:
                    pass
                self.failed[i, state] = self.bound(i, state)
            self.solved = {(i, state) for state in _TO_END}
            self.least[i] = min(self.failed[i, state] for state in _TO_END)
            end = i
        if not self.size:
            return ""
        while True:
            found = self.within(0, EMPTY, self.bound(0, EMPTY), whole=True)
            if found is not None:
                return found


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with their first fault: (conv_id, place, turn, role, text, fault, illegal).

    Turns are ordered by turn (missing ones first), role and text.  Faults are ``blank``,
    ``duplicate`` (role and text came earlier) and ``truncated`` (no final ``.``, ``!`` or
    ``?``).  ``illegal`` marks a turn whose role may not follow the one before.
    """
    turns = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"),
                         F.col("text").cast("string").alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0])) > 1
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _SPACE, "")
    fault = (F.when(text == "", "blank").when(again, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    before = F.lag(initial).over(conversation)
    return (turns.withColumn("fault", fault)
            .select("conv_id", F.row_number().over(conversation).cast("long").alias("place"), "turn", "role", "text",
                    "fault", (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal")))


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in columns))


def cheapest_edits(marked: DataFrame) -> DataFrame:
    """(conv_id, place, steps, inserted, new_role) of every turn, and of a conversation's end.

    ``steps`` are the letters of the edits before and at the turn, ``inserted`` the roles of
    empty turns put before it, and ``new_role`` its role if it stays and changes role.  The
    end has the place after the last turn.
    """
    kind = marked.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place bigint, steps string, inserted array<string>, new_role string"
    text = pa.string()
    types = {"place": pa.int64(), "steps": text, "inserted": pa.list_(text), "new_role": text}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        names = None

        def table() -> pa.RecordBatch:
            conv, *rest = zip(*out)
            return pa.RecordBatch.from_arrays([pa.array(conv, names)] + [pa.array(c, t) for c, t in zip(rest, types.values())],
                                              ["conv_id", *types])

        def finish() -> Iterator[pa.RecordBatch]:
            user, place, steps, inserted = True, 1, "", []
            for letter in Search(bytes(initials), bytes(faults)).run():
                steps += letter
                role, new_role = ("user" if user else "assistant"), None
                if letter == "I":
                    inserted.append(role)
                    user = not user
                    continue
                if letter == "R":
                    new_role, user = role, not user
                elif letter == "K":
                    user = initials[place - 1] != ord("u")
                out.append((current, place, steps, inserted, new_role))
                place, steps, inserted = place + 1, "", []
                if len(out) >= 10_000:
                    yield table()
                    out.clear()
            out.append((current, place, steps, inserted, None))

        current, initials, faults = None, bytearray(), bytearray()
        for batch in batches:
            names = batch.schema.field("conv_id").type
            for name, initial, fault in _conversations([batch], ["conv_id", "initial", "fault"]):
                if initials and name != current:
                    yield from finish()
                    initials, faults = bytearray(), bytearray()
                current = name
                initials += initial.encode()
                faults += fault.encode()
        if initials:
            yield from finish()
        if out:
            yield table()

    initial = F.left("role", F.lit(1))
    codes = marked.select("conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
                          F.when(F.col("fault") == "truncated", "c").when(F.col("fault").isNotNull(), "d")
                          .otherwise("-").alias("fault"))
    return codes.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(search, schema)


def _edited(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """Turns beside their edits; a conversation's end has no turn."""
    edits = edits.withColumnsRenamed({"conv_id": "of", "place": "at"})
    here = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))
    return (edits.join(marked.select("conv_id", "place", "role", "text"), here, "left")
            .select(F.col("of").alias("conv_id"), F.col("at").alias("place"), "steps", "inserted",
                    F.when(F.right("steps", F.lit(1)).isin("K", "R"), F.coalesce("new_role", "role")).alias("role"),
                    "text"))


def repaired_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, turn, role, text), turns numbered from 0."""
    rows = _edited(marked, edits)
    new = F.transform("inserted", lambda role: F.struct(role.alias("role"), F.lit("").alias("text")))
    said = F.filter(F.concat(new, F.array(F.struct("role", "text"))), lambda turn: turn["role"].isNotNull())
    turns = rows.select("conv_id", "place", F.posexplode(said).alias("part", "said"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("place", "part")) - 1
    return turns.select("conv_id", number.alias("turn"), "said.role", "said.text")


def _told(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, audit, repaired_sha256), hashing each conversation as its turns stream by."""
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, digest, first, current, begun = [], hashlib.sha256(), True, None, False

        def row(kind: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array(["".join(letters)]),
                                               pa.array([digest.hexdigest()])], ["conv_id", "audit", "repaired_sha256"])

        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for name, steps, inserted, role, text in _conversations(
                    [batch], ["conv_id", "steps", "inserted", "role", "text"]):
                if begun and name != current:
                    done.append(row(kind))
                    letters, digest, first = [], hashlib.sha256(), True
                current, begun = name, True
                letters.append(steps)
                lines = [f"{new}:" for new in inserted]
                if role is not None:
                    lines.append(f"{role}:{text or ''}")
                for line in lines:
                    digest.update(line.encode() if first else b"\n" + line.encode())
                    first = False
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if begun:
            yield row(kind)
    kind = marked.schema["conv_id"].dataType.simpleString()
    return (_edited(marked, edits).repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(tell, f"conv_id {kind}, audit string, repaired_sha256 string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` roles that may
    not follow the one before.  ``cost`` and ``audit`` give the edits; ``repaired_sha256`` is
    of the lines ``role:text``.  Blank and duplicate turns are always deleted (4); inserting a
    turn or changing a role costs 3, and so does a truncated turn that stays.  Missing texts
    are blank, and unknown roles are changed or deleted.  A missing conv_id is a
    conversation of its own; other columns are ignored.
    """
    marked = saved(marked_turns(turns), "marked_turns")
    edits = saved(cheapest_edits(marked), "turn_edits")
    count = lambda condition: F.count(F.when(condition, True))
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"))
    letters = F.col("steps")
    spent = (F.regexp_count(letters, F.lit("D")) * DELETE + F.regexp_count(letters, F.lit("[IR]")) * INSERT).cast("long")
    stays = F.right(letters, F.lit(1)).isin("K", "R")
    here = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))
    cut = marked.where("fault = 'truncated'").select(F.col("conv_id").alias("of"), F.col("place").alias("at"))
    costs = (edits.join(cut, here, "left").groupBy("conv_id")
             .agg(F.sum(spent + F.when(stays & F.col("at").isNotNull(), CUT).otherwise(0)).alias("cost")))
    told = _told(marked, edits)
    same = lambda right: F.col("conv_id").eqNullSafe(F.col(right))
    return (faults.join(costs.withColumnRenamed("conv_id", "paid"), same("paid"))
            .join(told.withColumnRenamed("conv_id", "told"), same("told")).drop("paid", "told"))
