"""Repairs of conversations against a search through all edits; all turns are made up."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest

from marquee.llm import chat_repair
from marquee.llm.chat_repair import block_moves, joined, repair_digests, repaired_chats

SCHEMA = "conv_id long, turn long, role string, text string"
INSERTS = ["", "u", "a", "ua", "au"]


@lru_cache(None)
def all_edits(turns):
    """Every (cost, audit, initials) of a repair with at most two inserts in a row."""
    if not turns:
        return [(3 * len(i), "I" * len(i), i) for i in INSERTS]
    role, fault = turns[:2]
    edits = [(4, "D", "")]
    if fault != "!":
        late = 3 * (fault == "-")
        edits += [(late, "K", role), (late + 3, "R", "u"), (late + 3, "R", "a")]
    return [(3 * len(i) + c + cost, "I" * len(i) + a + audit, i + r + initials)
            for i in INSERTS for c, a, r in edits for cost, audit, initials in all_edits(turns[2:])]


def cheapest(turns):
    return min((cost, audit) for cost, audit, initials in all_edits(turns) if re.fullmatch("(s?(ua)+)?", initials))


def lightest(moves):
    return min(moves[0, end] for end in (0, 3) if (0, end) in moves)


def test_lightest_derivation_is_the_cheapest_repair():
    rng = random.Random(2)
    kinds = [r + f for r in "sua?" for f in ".-!"]
    for size in (0, 1, 2, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3):
        turns = "".join(rng.choice(kinds[:9] * 3 + kinds) for _ in range(size))
        assert lightest(block_moves(turns)) == cheapest(turns), turns


def test_blocks_join_to_what_one_block_gives():
    rng = random.Random(3)
    for _ in range(30):
        turns = [rng.choice("suaua?") + rng.choice("...-!") for _ in range(12)]
        whole = block_moves("".join(turns))
        assert joined(joined(block_moves("".join(turns[:5])), block_moves("".join(turns[5:6]))), block_moves("".join(turns[6:]))) == whole


def expected(rows):
    """The report of one conversation, turn by turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1], r[2]))
    codes, seen, faults = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        codes += (role[:1] if role[:1] in ("s", "u", "a") else "?") + {None: ".", "truncated": "-"}.get(fault, "!")
    numbers = {t for t, _, _ in rows if t is not None}
    roles = codes[::2]
    cost, audit = cheapest(codes)
    left, out, queue = "", [], list(rows)
    for edit in audit:
        _, role, text = queue.pop(0) if edit != "I" else (0, "", "")
        if edit in "RI":
            role = "assistant" if left[-1:] == "u" else "user"
        if edit != "D":
            left += role[:1]
            out.append(f"{role}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("block", [128, 1])
def test_reports_and_texts(spark, monkeypatch, block):
    monkeypatch.setattr(chat_repair, "BLOCK_TURNS", block)
    rng = random.Random(4)
    turns = [(conv, rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
              rng.choice(["Hello.", "And then", " \t", "", "Yes!\n", "é?", "x" * 50_000 + "."])) for conv in range(60)
             for _ in range(rng.randint(1, 3))]
    frame = spark.createDataFrame(turns + [(99, 0, None, None)], SCHEMA)
    asked = spark.createDataFrame([(c,) for c in [*range(60), 99, 100]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(asked, *repaired_chats(frame)).collect()}
    by_conv = {c: [t[1:] for t in rows] for c, rows in itertools.groupby(turns, lambda t: t[0])}
    empty = hashlib.sha256(b"").hexdigest()
    assert got == {c: expected(rows) for c, rows in by_conv.items()} | {
        99: (0, 1, 0, 0, 0, 4, "D", empty), 100: (0, 0, 0, 0, 0, 0, "", empty)}


def test_long_conversation_null_ids_and_clashing_columns(spark):
    turns = [(None, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", i, "x") for i in range(1001)]
    repaired, report = repaired_chats(spark.createDataFrame(turns, SCHEMA + ", place int, id string"))
    (row,) = report.collect()
    assert (row.conv_id, row.cost, row.audit) == (None, 3, "I".join(["K" * 1001, ""]))
    last = repaired.orderBy("position").collect()[-1]
    assert (last.edit, last.role, last.text) == ("I", "assistant", "")


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_digests(nothing, *repaired_chats(nothing)).count() == 0
