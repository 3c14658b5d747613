"""Repairing the structure of conversations by the cheapest edits, found by a search from both ends.

A well-formed conversation is a system turn, if any, and then pairs of a user's and an assistant's turn; it may be
empty. The edits form a lattice: so many turns are read, and the turns written so far end in one of four ways. Dijkstra's
search runs over it from the start and from the end; once the two cannot meet at a lower or equal cost any more, the
best of all meetings is taken, and of equally cheap ones the one whose edits come first in alphabetical order.

A conversation is read as a sorted stream, and searched in blocks of turns, so one of any length fits into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
FAULTS = SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: First letters of the roles that a conversation is made of; all others are the fourth kind.
ROLES = "sua"
#: How the turns written so far end, and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Cost from each ending to the end of the conversation.
DONE = (0, None, None, 0)
#: Turns that are searched at once.
BLOCK_TURNS = 64
#: Characters of a text by which turns of one number and role are put in order.
ORDER_CHARS = 64


def _steps(turns: bytes, last: bool) -> list[tuple]:
    """All edits as (from, to, cost, letter); a node is (turns read, ending). Each turn is a byte: 4 * role + fault."""
    steps = []
    for at in range(len(turns) + 1):
        for end in range(4):
            written = [to for (before, role), to in NEXT.items() if before == end and role in "ua"]
            # Turns inserted between two blocks belong to the second one.
            if at < len(turns) or last:
                steps += [((at, end), (at, to), INSERT_COST, INSERT) for to in written]
            if at == len(turns):
                continue
            role, fault = divmod(turns[at], 4)
            steps.append(((at, end), (at + 1, end), DELETE_COST, DELETE))
            if fault not in (BLANK, DUPLICATE):
                more = TRUNCATED_COST if fault == TRUNCATED else 0
                steps += [((at, end), (at + 1, to), REROLE_COST + more, REROLE) for to in written]
                if role < len(ROLES) and (end, ROLES[role]) in NEXT:
                    steps.append(((at, end), (at + 1, NEXT[end, ROLES[role]]), more, KEEP))
    return steps


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: bytes, start: int = NOTHING, ends: tuple[int | None, ...] = DONE, last: bool = True) -> tuple[int, str, int]:
    """Cost, letters and ending of the best edits of a block of turns, given the cost from each ending onward."""
    graph: tuple[dict, dict] = ({}, {})
    for a, b, cost, letter in _steps(turns, last):
        graph[0].setdefault(a, []).append((b, cost, letter))
        graph[1].setdefault(b, []).append((a, cost, letter))
    # The best (cost, letters, ending) known for each node from its side. Nodes of equal cost are taken in the order of
    # their place, as free edits lead from turn to turn; so a node is final once it is taken.
    known = ({(0, start): (0, "", None)}, {(len(turns), end): (cost, "", end) for end, cost in enumerate(ends) if cost is not None})
    heaps = [[(cost, 0, node) for node, (cost, _, _) in side.items()] for side in known]
    heaps[1].sort()
    final: tuple[set, set] = (set(), set())
    best = None
    while any(heaps) and (best is None or sum(heap[0][0] for heap in heaps if heap) <= best[0]):
        side = 0 if heaps[0] and (not heaps[1] or heaps[0][0][0] <= heaps[1][0][0]) else 1
        node = heappop(heaps[side])[2]
        if node in final[side]:
            continue
        final[side].add(node)
        cost, letters, end = known[side][node]
        if side == 0 and node[0] == len(turns) and ends[node[1]] is not None:
            whole = (cost + ends[node[1]], letters, node[1])
            best = whole if best is None else min(best, whole)
        for other, more, letter in graph[side].get(node, ()):
            found = (cost + more, letter + letters if side else letters + letter, end)
            if other in final[1 - side]:
                met = known[1 - side][other]
                joined = (found[0] + met[0], met[1] + found[1] if side else found[1] + met[1], end if side else met[2])
                best = joined if best is None else min(best, joined)
            if other not in known[side] or found < known[side][other]:
                known[side][other] = found
                heappush(heaps[side], (found[0], len(turns) - other[0] if side else other[0], other))
    return best


def repair(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the best edits of a whole conversation. Blocks are solved from the last to the first, each for every ending before it."""
    cost, ends, last, solved = 0, DONE, True, []
    for at in range((len(turns) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
        found = [cheapest_edits(turns[at : at + BLOCK_TURNS], start, ends, last) for start in (range(4) if at else [NOTHING])]
        solved.append([(letters, end) for _, letters, end in found])
        least = min(f[0] for f in found)
        cost, ends, last = cost + least, tuple(f[0] - least for f in found), False
    letters, end = [], NOTHING
    for block in reversed(solved):
        part, end = block[end]
        letters.append(part)
    return cost, "".join(letters)


def count_faults(turns: bytes) -> tuple[int, int, int, int]:
    """Blank, duplicate and truncated turns, and neighbours whose roles must not follow each other."""
    roles, faults = np.divmod(np.frombuffer(turns, np.uint8), 4)
    legal = [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")]
    blank, duplicate, truncated = (int(np.sum(faults == fault)) for fault in (BLANK, DUPLICATE, TRUNCATED))
    return blank, duplicate, truncated, int(np.sum(~np.isin(roles[:-1] * 4 + roles[1:], legal)))


@lru_cache(maxsize=100_000)
def _short_summary(turns: bytes) -> tuple:
    return *count_faults(turns), *repair(turns)


def _summary(turns: bytes) -> tuple:
    return _short_summary(turns) if len(turns) <= BLOCK_TURNS else _short_summary.__wrapped__(turns)


#: What puts the turns of a conversation in order; equal turns are alike in all of it.
ORDER = ["turn", "role", "head", "content"]


def _named(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The four columns under fixed names, and those of ORDER."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    return rows.withColumns({"head": F.substring("text", 1, ORDER_CHARS), "content": content})


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal conversation ids in a sorted stream of coded turns."""
    key, turns, gaps = None, b"", 0
    for batch in batches:
        runs = pc.run_end_encode(batch.column("conv_id"))
        codes, skipped = batch.column("code").to_numpy().astype(np.uint8), batch.column("skipped").to_numpy()
        found, start = [], 0
        for after, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if turns and after != key:
                found.append((key, gaps, *_summary(turns)))
                turns, gaps = b"", 0
            key, turns, gaps = after, turns + codes[start:end].tobytes(), gaps + int(skipped[start:end].sum())
            start = end
        yield _rows(found, batch.schema.field("conv_id").type)
    if turns:
        yield _rows([(key, gaps, *_summary(turns))], batch.schema.field("conv_id").type)


def _rows(found: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [key_type, *[pa.int64()] * 6, pa.string()]
    columns = zip(*found) if found else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def find_repairs(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: `conv_id`, `gaps`, `blank`, `duplicate`, `truncated`, `illegal`, `cost`, `audit`.

    `gaps` counts the turn numbers missing between the first and the last. The next three count turns by their first fault:
    without a visible character; equal in role and text to an earlier one; not ending in a full stop, question or exclamation
    mark. `illegal` counts neighbours whose roles must not follow each other. `audit` has a letter for each edit of the cheapest
    repair: K keeps a turn, R gives it the role that fits (2), D deletes it (3), I inserts an empty turn (2). Blank and
    duplicate turns must go, and a truncated one that stays costs 1.

    Turns without a number come first, and turns of one number are put in order by role and text. Null roles and texts count as
    empty. Rows without a conversation id make up one conversation. An empty table gives no rows.
    """
    rows = _named(turns, conv_col, turn_col, role_col, text_col)
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    rows = rows.select("conv_id", *ORDER, last.alias("last")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")) > 1
    before = F.lag("turn").over(Window.partitionBy("conv_id").orderBy(*ORDER))
    rows = rows.withColumn("seen", seen).withColumn("skipped", F.coalesce(F.greatest(F.col("turn") - before - 1, F.lit(0)), F.lit(0)))
    fault = F.when(F.col("last") == "", BLANK).when(F.col("seen"), DUPLICATE).when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    role = F.substring("role", 1, 1)
    role = F.when(role.isin(*ROLES), F.instr(F.lit(ROLES), role) - 1).otherwise(len(ROLES))
    coded = rows.sortWithinPartitions("conv_id", *ORDER).select("conv_id", (role * 4 + fault).alias("code"), "skipped")
    key = turns.select(F.col(conv_col).alias("conv_id")).schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return coded.mapInArrow(_search, f"conv_id {key}, {counts}, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each conversation as its repair leaves them. The repair comes first, then the turns in order."""
    names = ["conv_id", "place", "edit", "turn", "role", "text"]
    audit, at, place, end = "", 0, 0, NOTHING
    for batch in batches:
        out = []

        def write(key, edit, turn, role, text):
            nonlocal place, end
            if edit != KEEP:
                role = "assistant" if end == USER else "user"
            end = NEXT[end, role[0]]
            out.append((key, place, edit, turn, role, text))
            place += 1

        for key, letters, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "turn", "role", "text"))):
            if letters is not None:
                audit, at, place, end = letters, 0, 0, NOTHING
            else:
                if audit[at] != DELETE:
                    write(key, audit[at], turn, role, text)
                at += 1
            while audit[at : at + 1] == INSERT:
                write(key, INSERT, None, None, "")
                at += 1
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(names), types)], names)


def repaired_turns(
    turns: DataFrame, repairs: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns after the repairs that `find_repairs` found: `conv_id`, `place` (from 0), `edit`, `turn`, `role`, `text`.

    Each conversation is in one partition, in order. Inserted turns have an empty text and no number.
    """
    rows = _named(turns, conv_col, turn_col, role_col, text_col).withColumn("repair", F.lit(1))
    stream = rows.unionByName(repairs.select("conv_id", "audit", F.lit(0).alias("repair")), allowMissingColumns=True)
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", "repair", *ORDER).select("conv_id", "audit", "turn", "role", "text")
    key = repairs.schema["conv_id"].dataType.simpleString()
    return stream.mapInArrow(_apply, f"conv_id {key}, place long, edit string, turn long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """`conv_id` and `sha256` (hex) of the lines `role:text` of each conversation that `repaired_turns` returned and that has turns.

    The lines are hashed as they stream by: a conversation's hash needs all its text in order, but never at once.
    """
    key_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running, schema = None, None, None
        for batch in batches:
            schema, found = pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())]), []
            for after, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if running:
                        found.append((key, running.hexdigest()))
                    key, running = after, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(schema.types)], schema=schema)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((key, running.hexdigest()), schema.types)], schema=schema)

    return repaired.mapInArrow(digest, f"conv_id {key_type}, sha256 string")
