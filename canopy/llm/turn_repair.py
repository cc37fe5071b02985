"""The cheapest repair of damaged conversations, found by an auction for shortest paths.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Four edits lead there: keep a turn (free), give it the role that may follow (3),
delete it (4), or insert an empty one (3). Blank and repeated turns must go; a turn that breaks
off costs 3 more if it stays. The ways to edit form a lattice: a column for each place between
turns, four nodes (states) in each for the last role so far, and an arc for each edit.

The auction grows one path from the start. Every node has a price that never exceeds the cost
of an arc plus the price where it ends. Where an arc costs just that, the path is extended by
it; where none does, the node's price rises to the least such sum and the path steps back. When
the path arrives, its arcs and those of all other cheapest ways are tight (price difference =
cost), and following tight arcs in letter order gives the first of the cheapest edit lists.

Tasks read conversations in order and solve each on its own. A conversation that is long or
crosses into another task is cut into blocks: tasks price each block's crossings, one pass over
these 16 numbers a block (from the end) gives the price of every cut, then tasks trace the
blocks and a last pass joins the edits. So no task ever holds a whole long conversation; only
its checksum, which needs all text in order, is computed by one task that reads on.

Defined results: null roles and texts count as one blank; null turns come first, equal turns
are taken by role and text; a null conversation id is a conversation; without turns all counts
are 0 and the edits empty.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import fresh_path, ship_package

_KINDS = "sua"
_SOUND, _TRUNCATED, _UNUSABLE = range(3)
#: States: nothing yet, after a system, a user and an assistant turn. Next state for a role that may follow.
_KEEP = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
_ADD = (2, 2, 3, 2)
_ADDED = {2: "user", 3: "assistant"}
#: Insertions that end a conversation well, and their cost, by state.
_TAIL = ("", "II", "I", "")
_TAIL_COST = (0, 6, 3, 0)
_BLANKS = " \t\n\v\f\r"

_COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
_RESULT = f"{_COUNTS}, audit string, repaired_sha256 string"
_BLOCK = (f"place long, low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, "
          "first string, last string, codes binary, roles array<string>, texts array<string>, crossing array<double>")


def lattice(codes: bytes, exits: Sequence[float]) -> list[list[tuple[str, float, int]]]:
    """Arcs (edit, cost, node) of every node 4 * column + state; node -1 is the end.

    A turn's code is 3 * its role's place in "sua" (3: another) + its fault. ``exits`` are the
    costs of ending in each state.
    """
    arcs: list[list[tuple[str, float, int]]] = []
    for i, code in enumerate(codes):
        kind, fault = divmod(code, 3)
        here, there = 4 * i, 4 * i + 4
        for s in range(4):
            out = [("D", 4, there + s), ("I", 3, here + _ADD[s])]
            if fault != _UNUSABLE:
                if (s, kind) in _KEEP:
                    out.append(("K", 3 * fault, there + _KEEP[s, kind]))
                out.append(("R", 3 + 3 * fault, there + _ADD[s]))
            arcs.append(out)
    return arcs + [[("", cost, -1)] for cost in exits]


def auction(codes: bytes, exits: Sequence[float], starts: Sequence[int] = range(4)) -> tuple[list, list[float]]:
    """The lattice and its prices; those of the start states are the costs of the cheapest ways."""
    arcs = lattice(codes, exits)
    # costs that no way avoids are a valid start and spare most steps
    price = [0.0] * len(arcs) + [0.0]
    low = min(exits)
    for i in range(len(codes), -1, -1):
        if i < len(codes):
            low += (0, 3, 4)[codes[i] % 3]
        price[4 * i:4 * i + 4] = [low] * 4
    for start in starts:
        path = [start]
        while path[-1] >= 0:
            node = path[-1]
            least, to = min((cost + price[to], to) for _, cost, to in arcs[node])
            if least > price[node]:
                price[node] = least
                if least == math.inf and node == start:
                    break
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
    return arcs, price


def trace(arcs: list, price: list[float], start: int) -> str:
    """The first edit list, in letter order, among the cheapest from a start state."""
    path, edits, dead = [start], [], set()
    while path[-1] >= 0:
        node = path[-1]
        for edit, cost, to in arcs[node]:
            if price[node] == cost + price[to] and to not in dead:
                path.append(to)
                edits.append(edit)
                break
        else:
            dead.add(path.pop())
            edits.pop()
    return "".join(edits)


def crossings(codes: bytes) -> list[float]:
    """Costs from every state before a block to every state after it (row by row)."""
    n, no = len(codes), math.inf
    if not n:
        return [0.0 if s == t else no for s in range(4) for t in range(4)]
    system = min((3 * (c % 3) for c in codes if c < 3 and c % 3 != _UNUSABLE), default=no)
    to_user, to_assistant = (auction(codes, [0 if t == s else no for s in range(4)])[1] for t in (2, 3))
    early = [[4 * n, 4 * n - 4 + system], [no, 4 * n], [no, no], [no, no]]
    return [float(c) for s in range(4) for c in (*early[s], to_user[s], to_assistant[s])]


def edit(edits: str, roles: Sequence[str], texts: Sequence[str], state: int, write: Callable[[str], None]) -> int:
    """Apply edits to turns, hand every turn that results to ``write``, and return the state after them."""
    at = 0
    for letter in edits:
        if letter == "K":
            state = _KEEP[state, _KINDS.find(roles[at][:1])]
            write(f"{roles[at]}:{texts[at]}")
        elif letter != "D":
            state = _ADD[state]
            write(f"{_ADDED[state]}:{texts[at] if letter == 'R' else ''}")
        at += letter != "I"
    return state


class _Lines:
    """SHA-256 of lines joined by line feeds."""

    def __init__(self):
        self.sha, self.between = hashlib.sha256(), b""

    def write(self, line: str) -> None:
        self.sha.update(self.between + line.encode())
        self.between = b"\n"


def _legal(first: str, second: str) -> bool:
    return first + second in ("su", "ua", "au")


class _Block:
    """Consecutive turns of one conversation, with what their neighbours need to know."""

    def __init__(self, place: int):
        self.place, self.low, self.high, self.turns = place, None, None, 0
        self.faults, self.illegal = [0, 0, 0], 0
        self.codes, self.roles, self.texts = bytearray(), [], []

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.high:
            self.turns += 1
            self.low, self.high = turn if self.low is None else self.low, turn
        said = text.rstrip(_BLANKS)
        if not said:
            fault, counted = _UNUSABLE, 0
        elif repeated:
            fault, counted = _UNUSABLE, 1
        elif said[-1] not in ".!?":
            fault, counted = _TRUNCATED, 2
        else:
            fault, counted = _SOUND, None
        if counted is not None:
            self.faults[counted] += 1
        if self.roles:
            self.illegal += not _legal(self.roles[-1][:1], role[:1])
        self.codes.append(3 * (_KINDS.find(role[:1]) % 4 if role else 3) + fault)
        self.roles.append(role)
        self.texts.append(text)

    def row(self) -> tuple:
        ends = (self.roles[0][:1], self.roles[-1][:1]) if self.roles else (None, None)
        return (self.place, self.low, self.high, self.turns, *self.faults, self.illegal, *ends,
                bytes(self.codes), self.roles, self.texts, crossings(self.codes))

    def repaired(self) -> tuple:
        arcs, price = auction(self.codes, _TAIL_COST, [0])
        edits, lines = trace(arcs, price, 0), _Lines()
        state = edit(edits, self.roles, self.texts, 0, lines.write)
        edit(_TAIL[state], [], [], state, lines.write)
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults, self.illegal, int(price[0]), edits + _TAIL[state], lines.sha.hexdigest())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    kept: list[tuple] = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def repair_conversations(turns: DataFrame, known: DataFrame | None = None, *, key: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text", block: int = 128) -> DataFrame:
    """One row for each conversation of ``turns``, and of ``known`` if given, which may lack turns.

    Columns: the key; gaps in the turn numbers; turns that are blank, repeated and truncated;
    neighbouring roles that may not follow each other; the repair's cost and its edits (K keep,
    R new role, D delete, I insert); and the SHA-256 of the repaired ``role:text`` lines.
    """
    spark = turns.sparkSession
    ship_package(spark)
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.md5("text")).withColumn("at", F.struct(F.col("turn").isNotNull(), "turn"))
    first = (rows.groupBy("key", "role", "digest").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("key").alias("k"), F.col("role").alias("r"), F.col("digest").alias("d"), "first"))
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    rows = rows.join(first, same, "left").select(
        "key", "turn", "role", "text", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("repeated"))
    if known is not None:  # a row without a role only names its conversation
        rows = rows.unionByName(known.select(F.col(key).alias("key")), allowMissingColumns=True)
    order = [F.col(c).asc_nulls_first() for c in ("key", "turn", "role", "text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    kind = dict(rows.dtypes)["key"]
    solved = f"key {kind}, block struct<{_BLOCK}>, result struct<{_RESULT}>"
    solved_arrow = _arrow(spark, solved)
    named = [[f.name for f in solved_arrow.field(c).type] for c in ("block", "result")]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32

        def conversations() -> Iterator[tuple]:
            found, number, edge, now = None, 0, True, None
            last = (None, None, None)
            for k, t, r, x, repeated in _rows(batches):
                if found is None or k != now:
                    if found is not None:
                        yield now, found, edge
                        edge = False
                    now, last, number = k, (None, None, None), number + 1
                    found = _Block(part + number)
                if r is None:
                    continue
                if len(found.roles) == block:
                    yield now, found, True
                    edge, number = True, number + 1
                    found = _Block(part + number)
                found.add(t, r, x, repeated or (t, r, x) == last)
                last = (t, r, x)
            if found is not None:
                yield now, found, True

        def out() -> Iterator[tuple]:
            for k, found, is_open in conversations():
                yield ((k, dict(zip(named[0], found.row())), None) if is_open
                       else (k, None, dict(zip(named[1], found.repaired()))))

        return _batches(out(), solved_arrow)

    at = fresh_path(spark, "conversations")
    rows.mapInArrow(solve, solved).write.parquet(os.path.join(at, "solved"))
    table = spark.read.parquet(os.path.join(at, "solved"))
    done = table.where("result IS NOT NULL").select("key", "result.*")
    joined = _joined(table.where("block IS NOT NULL").select("key", "block.*"), kind)
    return done.unionByName(joined).withColumnRenamed("key", key)


def _arrow(spark: SparkSession, ddl: str) -> pa.Schema:
    return spark.createDataFrame([], ddl).toArrow().schema


def _joined(blocks: DataFrame, kind: str) -> DataFrame:
    """Results of the conversations that are cut into blocks."""
    spark = blocks.sparkSession
    priced = f"key {kind}, place long, exits array<double>"
    traced = f"{', '.join(f'{n} {t}' for n, t in blocks.drop('codes', 'crossing').dtypes)}, cost double, edits array<string>"
    result = f"key {kind}, {_RESULT}"
    priced_arrow, traced_arrow, result_arrow = (_arrow(spark, s) for s in (priced, traced, result))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> Iterator[tuple]:
            now, exits = (), list(_TAIL_COST)
            for k, place, cost in _rows(batches):
                if (k,) != now:
                    now, exits = (k,), list(_TAIL_COST)
                yield k, place, exits
                exits = [min(c + e for c, e in zip(cost[4 * s:4 * s + 4], exits)) for s in range(4)]
        return _batches(out(), priced_arrow)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> Iterator[tuple]:
            for *row, codes, exits in _rows(batches):
                arcs, prices = auction(codes, exits)
                yield *row, prices[0], [trace(arcs, prices, s) for s in range(4)]
        return _batches(out(), traced_arrow)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total(k, found) -> tuple:
            counts, low, high, _, state, cost, edits, lines = found
            edit(_TAIL[state], [], [], state, lines.write)
            gaps = high - low + 1 - counts[0] if counts[0] else 0
            return k, gaps, *counts[1:], int(cost), "".join(edits) + _TAIL[state], lines.sha.hexdigest()

        def out() -> Iterator[tuple]:
            now, found = (), None
            for k, _, low, high, *counts, first, last, roles, texts, cost, edits in _rows(batches):
                if (k,) != now:
                    if found:
                        yield total(now[0], found)
                    now, found = (k,), [[0] * 5, None, None, None, 0, cost, [], _Lines()]
                found[0] = [a + b for a, b in zip(found[0], counts)]
                if counts[0]:
                    found[0][0] -= low == found[2]
                    found[1], found[2] = low if found[1] is None else found[1], high
                if roles:
                    found[0][4] += found[3] is not None and not _legal(found[3], first)
                    found[3] = last
                found[6].append(edits[found[4]])
                found[4] = edit(edits[found[4]], roles, texts, found[4], found[7].write)
            if found:
                yield total(now[0], found)
        return _batches(out(), result_arrow)

    exits = (blocks.select("key", "place", "crossing").repartition("key")
             .sortWithinPartitions("key", F.desc("place")).mapInArrow(price, priced))
    ways = (blocks.drop("crossing").join(exits.select("place", "exits"), "place")
            .select(*blocks.drop("codes", "crossing").columns, "codes", "exits").mapInArrow(follow, traced))
    return ways.repartition("key").sortWithinPartitions("key", "place").mapInArrow(finish, result)
