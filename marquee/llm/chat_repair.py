"""Repair of broken conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Faulty
turns can be kept, given another role or deleted, and missing ones inserted, each at a price. The
cheapest repair is the lightest derivation of a weighted hypergraph, found as Knuth generalised the search for
shortest paths. An item states how a stretch of turns can be repaired between two states of the grammar. Within
a block of turns, items wait in an agenda and are popped by (cost, turns done, audit): every edit costs something or moves on by a
turn, so what is popped first is final. Items of neighbouring blocks then join, two at a time.

Ties go to the repair whose audit, the initials of its edits, sorts first. Of two audits that cost the same
for the same turns neither opens the other, since what follows could only be inserts, which cost. So their order stays when more is appended.

Spark sorts the turns and cuts long conversations into blocks, so that one long conversation is repaired by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
#: What a turn that breaks off costs if it stays.
TRUNCATED = 3
BLOCK_TURNS = 128

#: Grammar states: nothing said yet, system turn said, user turn said, assistant turn said.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)
_SOUND, _CUT, _BAD = ".", "-", "!"

Moves = dict[tuple[int, int], tuple[int, str]]


def _moves_from(start: int, turns: str) -> dict[int, tuple[int, str]]:
    """The lightest (cost, audit) of a repair of ``turns`` from state ``start``, by the state it ends in.

    ``turns`` has two characters per turn: the role's initial and the kind of fault.
    """
    size, final = len(turns) // 2, {}
    agenda = [(0, 0, "", start)]
    while agenda:
        cost, done, audit, state = heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = cost, audit
        for initial in "ua":
            if initial in _NEXT[state]:
                heappush(agenda, (cost + INSERT, done, audit + "I", _NEXT[state][initial]))
        if done == size:
            continue
        role, fault = turns[2 * done:2 * done + 2]
        heappush(agenda, (cost + DELETE, done + 1, audit + "D", state))
        if fault == _BAD:
            continue
        price = cost + TRUNCATED * (fault == _CUT)
        for initial, new in _NEXT[state].items():
            if initial == role:
                heappush(agenda, (price + KEEP, done + 1, audit + "K", new))
            elif initial != "s":
                heappush(agenda, (price + REROLE, done + 1, audit + "R", new))
    return {state: value for (done, state), value in final.items() if done == size}


@lru_cache(maxsize=20_000)
def block_moves(turns: str) -> Moves:
    """The lightest repair of a block for each pair of states at its ends; many conversations look alike."""
    return {(start, end): value for start in range(4) for end, value in _moves_from(start, turns).items()}


def joined(left: Moves, right: Moves) -> Moves:
    """The lightest repairs of two blocks that follow each other."""
    best: Moves = {}
    for (start, middle), (cost, audit) in left.items():
        for (begin, end), (more, further) in right.items():
            if begin == middle:
                found = cost + more, audit + further
                if (start, end) not in best or found < best[start, end]:
                    best[start, end] = found
    return best


_MOVES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_MOVES_SQL = "array<struct<start: int, end: int, cost: long, audit: string>>"
_BLOCKS = "array<struct<first: long, turns: string>>"


def _with_moves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks, each with its moves."""
    for batch in batches:
        moves = [[{"start": s, "end": e, "cost": c, "audit": a} for (s, e), (c, a) in block_moves(turns).items()]
                 for turns in batch.column("turns").to_pylist()]
        yield batch.append_column("moves", pa.array(moves, _MOVES))


def _whole_repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's neighbouring roles that may not meet, and the cost and audit of its lightest repair."""
    for batch in batches:
        illegal, costs, audits = [], [], []
        for blocks, moves in zip(batch.column("blocks").to_pylist(), batch.column("moves").to_pylist()):
            roles = "".join(b["turns"][::2] for b in blocks)
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))
            items = [{(m["start"], m["end"]): (m["cost"], m["audit"]) for m in block} for block in moves]
            while len(items) > 1:
                odd = items[-1:] if len(items) % 2 else []
                items = [joined(a, b) for a, b in zip(items[::2], items[1::2])] + odd
            cost, audit = min(items[0][0, end] for end in _COMPLETE if (0, end) in items[0])
            costs.append(cost)
            audits.append(audit)
        yield pa.record_batch({"id": batch.column("id"), "blocks": batch.column("blocks"), "illegal": pa.array(illegal, pa.int64()),
                               "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string())})


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit: the ``place`` of the turn that it takes, and the ``new_role`` that it gives."""
    for batch in batches:
        for row in range(len(batch)):
            audit = batch.column("audit")[row].as_py()
            turns = ((block["first"] + i, block["turns"][2 * i]) for block in batch.column("blocks")[row].as_py()
                     for i in range(len(block["turns"]) // 2))
            state = 0
            for start in range(0, len(audit), 10_000):
                edits, places, roles = audit[start:start + 10_000], [], []
                for edit in edits:
                    place, initial = next(turns) if edit != "I" else (None, None)
                    if edit in "RI":
                        initial = "a" if "a" in _NEXT[state] else "u"
                    if edit != "D":
                        state = _NEXT[state][initial]
                    places.append(place)
                    roles.append({"a": "assistant", "u": "user"}[initial] if edit in "RI" else None)
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array([row] * len(edits))), "edit": pa.array(list(edits), pa.string()),
                    "position": pa.array(range(start, start + len(edits)), pa.int64()),
                    "place": pa.array(places, pa.int64()), "new_role": pa.array(roles, pa.string())})


def repaired_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(repaired turns, report), the lightest repair of every conversation.

    Turns are taken by number, then role, then text, NULL first. A NULL role or text counts as empty; turns without a
    conversation id form one conversation. A turn is ``blank`` if it holds only ASCII white space, else ``duplicate`` if its
    conversation had the same role and text before, else ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``; the first
    two have to go. Repeated rows are duplicates. Roles are told apart by their initials. Other columns are not read.

    Repaired turns: id, ``position`` (rising), ``edit`` (K kept, R given another role, I inserted), ``role``, ``text``.
    Report, one row per conversation: ``gaps`` in its turn numbers, ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not meet), ``cost`` and ``audit``, the edits' initials with D for deletions.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    # a conversation of any length is spread over the range partitions it needs; its rows get rising places
    order = ["id", "turn", "role", "text"]
    placed = staged(rows.repartitionByRange("id", "turn", "role", F.left("text", F.lit(50))).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "turns-in-order")
    said = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    firsts = placed.groupBy("id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    words = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = (F.when(words == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))
    judged = staged(placed.join(firsts, "place", "left").select("id", "turn", "place", F.left("role", F.lit(1)).alias("initial"),
                                                                fault.alias("fault")), "judged-turns")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?")
    mark = F.when(F.col("fault").isNull(), _SOUND).when(F.col("fault") == "truncated", _CUT).otherwise(_BAD)
    blocks = (judged.groupBy("id", F.expr(f"place div {BLOCK_TURNS}").alias("block"))
              .agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", F.concat(initial, mark).alias("turn")))).alias("turns"))
              .select("id", "first", F.array_join("turns.turn", "").alias("turns")))
    kind = turns.schema[id_col].dataType.simpleString()
    moves = blocks.mapInArrow(_with_moves, f"id {kind}, first long, turns string, moves {_MOVES_SQL}")
    whole = moves.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "turns", "moves"))).alias("all")).select(
        "id", F.transform("all", lambda b: F.struct(b["first"].alias("first"), b["turns"].alias("turns"))).alias("blocks"),
        F.col("all.moves").alias("moves"))
    repairs = staged(whole.mapInArrow(_whole_repairs, f"id {kind}, blocks {_BLOCKS}, illegal long, cost long, audit string"), "repairs")

    edits = repairs.select("id", "blocks", "audit").mapInArrow(
        _edits, f"id {kind}, edit string, position long, place long, new_role string").where("edit <> 'D'")
    stored = placed.select("place", "role", "text")
    repaired = (edits.where("place IS NOT NULL").join(stored, "place")
                .select("id", "position", "edit", F.coalesce("new_role", "role").alias("role"), "text")
                .unionByName(edits.where("place IS NULL").select("id", "position", "edit", F.col("new_role").alias("role"),
                                                                 F.lit("").alias("text"))))
    counts = judged.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    report = counts.join(repairs.select(F.col("id").alias("_id"), "illegal", "cost", "audit"), F.col("id").eqNullSafe(F.col("_id"))).drop("_id")
    return repaired.withColumnRenamed("id", id_col), report.withColumnRenamed("id", id_col)


def _text_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest per id over rows that come sorted by id, one turn at a time."""
    current, digest = None, None

    def row(kind: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch({"id": pa.array([current], kind), "repaired_sha256": pa.array([digest.hexdigest()], pa.string())})

    for batch in batches:
        kind, done = batch.column("id").type, []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text"))):
            if digest is None or conv != current:
                if digest is not None:
                    done.append(row(kind))
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield from done
    if digest is not None:
        yield row(kind)


def repair_digests(chats: DataFrame, repaired: DataFrame, report: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The report for every id in ``chats``, with ``repaired_sha256`` over the lines ``role:text`` of the repaired turns.

    An id without turns, or with none left, has zeros, an empty audit and the digest of an empty text.
    """
    kind = repaired.schema[id_col].dataType.simpleString()
    lines = (repaired.select(F.col(id_col).alias("id"), "position", "role", "text").repartition("id").sortWithinPartitions("id", "position")
             .mapInArrow(_text_digests, f"id {kind}, repaired_sha256 string"))
    ids = chats.select(F.col(id_col).alias("_chat")).distinct()
    report = report.withColumnRenamed(id_col, "_id")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (ids.join(report, F.col("_chat").eqNullSafe(F.col("_id")), "left").join(lines, F.col("_chat").eqNullSafe(F.col("id")), "left")
            .select(F.col("_chat").alias(id_col), *zeros, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
