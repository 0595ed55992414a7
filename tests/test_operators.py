"""Operators on small rows built here, including NULLs, ties and repeated keys."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions.expressions import (LOYALTY_CARD_PATTERN, canonical_choice, grouped_number, ratio_percent,
                                           readable_size, search_terms)
from marquee.operators.components import connected_components
from marquee.operators.loading import (delete_where, insert_missing, insert_on_conflict_skip, resolve_keys,
                                       update_where)
from marquee.operators.relational import (as_of_lookup, empty_fallback, latest_per_key, max_step, number_rows,
                                          rank_within, running_balance, validity_intervals)


def test_latest_per_key_keeps_greatest_version(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")], "k int, v int, s string")
    got = sorted(latest_per_key(df, ["k"], ["v"]).collect())
    assert [tuple(r) for r in got] == [(1, 3, "c"), (2, 5, "x")]
    first = sorted(latest_per_key(df, ["k"], ["v"], earliest=True).collect())
    assert [tuple(r) for r in first] == [(1, 1, "a"), (2, 5, "x")]


def test_latest_per_key_column_wise_keeps_nulls_of_latest_row(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (1, 2, None), (2, 3, "x")], "k int, v int, s string")
    for copies in (False, True):
        got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["v"], ties_are_copies=copies).collect())
        assert got == [(1, 2, None), (2, 3, "x")]
        got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["v"], earliest=True,
                                                      ties_are_copies=copies).collect())
        assert got == [(1, 1, "a"), (2, 3, "x")]


def test_rank_within_keeps_ties(spark):
    df = spark.createDataFrame([("a", 10), ("a", 10), ("a", 9), ("a", 8), ("b", 1)], "g string, v int")
    got = rank_within(df, ["g"], [F.desc("v")], 2).orderBy("g", F.desc("v")).collect()
    assert [(r.g, r.v, r["rank"]) for r in got] == [("a", 10, 1), ("a", 10, 1), ("b", 1, 1)]


def test_number_rows_is_consecutive_across_partitions(spark):
    vals = list(range(1000))
    random.Random(7).shuffle(vals)
    df = spark.createDataFrame([(v,) for v in vals], "v int").repartition(13)
    got = number_rows(df, [F.col("v")], "n").collect()
    assert sorted((r.n, r.v) for r in got) == [(i + 1, i) for i in range(1000)]


def test_as_of_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    prices = [(k, base + dt.timedelta(days=rng.randint(0, 200), hours=rng.randint(0, 23)), i)
              for i, k in enumerate(rng.choice("ab") for _ in range(40))]
    facts = [(j, rng.choice("abc"), base + dt.timedelta(days=rng.randint(-5, 260), minutes=rng.randint(0, 1440)))
             for j in range(300)]
    # a fact exactly at a change time takes that change
    facts.append((999, prices[0][0], prices[0][1]))
    hist = spark.createDataFrame(prices, "k string, t timestamp, pid int")
    iv = validity_intervals(hist, ["k"], "t", "pid").select(F.col("k").alias("ik"), "pid", "valid_from", "valid_to")
    fdf = spark.createDataFrame(facts, "fid int, k string, ft timestamp")
    got = {r.fid: r.pid for r in as_of_lookup(fdf, iv, ["k"], ["ik"], "ft").collect()}

    def brute(k, t):
        cands = [(pt, pid) for pk, pt, pid in prices if pk == k and pt <= t]
        return max(cands)[1] if cands else None
    assert got == {fid: brute(k, t) for fid, k, t in facts}


def test_max_step_and_running_balance(spark):
    df = spark.createDataFrame([(1, 2000), (1, 2003), (1, 2003), (1, 2010), (2, 2001), (3, None)], "a int, y int")
    assert {r.a: r.g for r in max_step(df, ["a"], "y", "g").collect()} == {1: 7}
    t0 = dt.datetime(2025, 1, 1)
    moves = spark.createDataFrame([("x", t0 + dt.timedelta(hours=h), h, d) for h, d in
                                   [(0, 5), (1, -2), (30, -1), (50, 4), (51, -10)]], "k string, t timestamp, i int, d int")
    got = [r.b for r in running_balance(moves, ["k"], "t", "i", "d", "b").orderBy("t").collect()]
    assert got == [5, 3, 2, 6, -4]


def test_empty_fallback(spark):
    msg = spark.createDataFrame([("none",)], "s string")
    some = spark.createDataFrame([("a",)], "s string")
    assert [r.s for r in empty_fallback(some, msg).collect()] == ["a"]
    assert [r.s for r in empty_fallback(some.where("false"), msg).collect()] == ["none"]


def test_number_formats_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.125"), Decimal("1234.5")), (Decimal("-2.345"), Decimal("1234567.499"))],
                               "a decimal(10,3), b decimal(12,3)")
    got = df.select(grouped_number("a", 2).alias("a"), grouped_number("b", 2).alias("b"),
                    grouped_number("b", 0).alias("c")).collect()
    assert [tuple(r) for r in got] == [("0.13", "1,234.50", "1,235"), ("-2.35", "1,234,567.50", "1,234,567")]
    share = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00"))], "p decimal(18,2), w decimal(18,2)")
    assert share.select(ratio_percent("p", "w", 4)).first()[0] == Decimal("33.3333")


def test_search_terms_case_stop_words_and_empty(spark):
    df = spark.createDataFrame([("THE Harbor of Dreams", "A dream, and a HARBOR! 2nd"), ("  ", None), ("Of", "the")],
                               "t string, d string")
    got = [r[0] for r in df.select(search_terms("t", "d")).collect()]
    assert got == [["2nd", "dream", "dreams", "harbor"], [], []]


def test_readable_size_and_canonical_names(spark):
    df = spark.createDataFrame([(0,), (1023,), (2048,), (602464256,), (3 * 1024 ** 3,)], "b long")
    assert [r[0] for r in df.select(readable_size("b")).collect()] == ["0 bytes", "1023 bytes", "2 kB", "575 MB", "3 GB"]
    m = spark.createDataFrame([(" card",), ("CASH ",), ("Crypto",), (None,)], "m string")
    got = [r[0] for r in m.select(canonical_choice("m", ["Cash", "Card"])).collect()]
    assert got == ["Card", "Cash", None, None]


def test_card_pattern_rejects_trailing_newline(spark):
    df = spark.createDataFrame([("LCD-0123456789",), ("LCD-0123456789\n",), ("LCD-012345678",), ("lcd-0123456789",)],
                               "c string")
    assert [r[0] for r in df.select(F.col("c").rlike(LOYALTY_CARD_PATTERN)).collect()] == [True, False, False, False]


def test_guarded_inserts_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a@x.io"), (2, None)], "id int, email string")
    batch = spark.createDataFrame([(3, " A@x.io"), (4, "b@x.io"), (5, "B@X.IO "), (6, None), (7, None)],
                                  "id int, email string")
    key = F.lower(F.trim("email"))
    missing = {r.id: r.inserted for r in insert_missing(target, batch, key).collect()}
    assert missing == {3: False, 4: True, 5: True, 6: True, 7: True}
    skip = {r.id: r.inserted for r in insert_on_conflict_skip(target, batch, key, ["id"]).collect()}
    assert skip == {3: False, 4: True, 5: False, 6: True, 7: True}


def test_resolve_keys_statuses(spark):
    lookup = spark.createDataFrame([(1, "ann"), (2, "BOB"), (3, "bob")], "sid int, name string")
    batch = spark.createDataFrame([(10, "ANN"), (11, "Bob"), (12, "cy"), (13, None)], "pid int, name string")
    got = {r.pid: (r.status, r.sid) for r in
           resolve_keys(batch, lookup, F.lower("name"), F.lower("name"), "sid", "sid").collect()}
    assert got == {10: ("resolved", 1), 11: ("ambiguous", None), 12: ("unknown", None), 13: ("unknown", None)}


def test_update_and_delete_treat_null_as_not_true(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id int, v int")
    kept, removed = delete_where(df, F.col("v") < 0)
    assert sorted(r.id for r in kept.collect()) == [1, 2] and [r.id for r in removed.collect()] == [3]
    upd = {r.id: (r.v, r.changed) for r in update_where(df, F.col("v") > 0, {"v": F.lit(0)}).collect()}
    assert upd == {1: (0, True), 2: (None, False), 3: (-1, False)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    links = [(i, f"k{rng.randint(0, 60)}") for i in range(150) for _ in range(rng.randint(0, 2))]
    nodes = spark.createDataFrame([(i,) for i in range(160)], "id int")
    got = {r.id: (r.group_id, r.group_size) for r in
           connected_components(spark.createDataFrame(links, "id int, key string"), "id", "key", nodes).collect()}
    parent = list(range(160))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key: dict[str, int] = {}
    for i, k in links:
        if k in by_key:
            a, b = find(i), find(by_key[k])
            parent[max(a, b)] = min(a, b)
        else:
            by_key[k] = i
    groups: dict[int, list[int]] = {}
    for i in range(160):
        groups.setdefault(find(i), []).append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert got == want


def test_optional_keys_defaults_ids_and_purge(spark):
    from marquee.operators.loading import apply_defaults, number_new_ids, purge_subject, resolve_optional_key
    from marquee.sources.tables import series
    lookup = spark.createDataFrame([(1, "lcd-1"), (2, "lcd-2"), (3, "lcd-2")], "cid int, card string")
    batch = spark.createDataFrame([(10, None), (11, "lcd-1"), (12, "lcd-9"), (13, "lcd-2")], "sid int, card string")
    kept = {r.sid: r.cid for r in resolve_optional_key(batch, lookup, F.col("card"), F.col("card"), "cid", "cid").collect()}
    assert kept == {10: None, 11: 1}
    rows = spark.createDataFrame([(1, None)], "a int, b string")
    filled = apply_defaults(rows, {"b": F.lit("x"), "c": F.lit(3)}).first()
    assert filled.b is None and filled.c == 3
    target = spark.createDataFrame([(7,), (41,)], "id int")
    new = spark.createDataFrame([("q",), ("p",)], "name string")
    ids = {r.name: r.id for r in number_new_ids(new, [F.col("name")], "id", target.select(F.max("id")).scalar()).collect()}
    assert ids == {"p": 42, "q": 43}
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id int")
    left, preview = purge_subject({"a": a}, "customer_id", 1)
    assert [(r.table_name, r.rows_removed, r.rows_kept) for r in preview.collect()] == [("a", 2, 2)]
    assert sorted(r.customer_id or 0 for r in left["a"].collect()) == [0, 2]
    assert [r.x for r in series(spark, 3, 6).collect()] == [3, 4, 5, 6]


def test_number_within_groups_spread_over_partitions(spark):
    from marquee.operators.relational import number_within
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 9)}", rng.randint(0, 10 ** 6), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(7)
    got = {r.i: r.n for r in number_within(df, ["g"], [F.col("v"), F.col("i")], "n").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for k, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            want[r[2]] = k + 1
    assert got == want
