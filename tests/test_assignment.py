"""Periods given out by a sweep; all requests are made up."""

import random
from collections import defaultdict

import pytest

from marquee.operators.assignment import BEGINNING, FOREVER, assigned, free_periods

HOUR = 3_600_000_000


def frames(spark, requests, things, busy):
    return (spark.createDataFrame(requests, "pool string, request long, start long, end long"),
            free_periods(spark.createDataFrame(things, "pool string, thing long"),
                         spark.createDataFrame(busy, "thing long, start long, end long")))


def clash(a, b):
    return a[0] < b[1] and b[0] < a[1]


@pytest.mark.parametrize("size", [100_000, 7])
def test_nothing_is_out_twice_and_refusals_are_needed(spark, size):
    rng = random.Random(1)
    things = [(f"p{i % 4}", i) for i in range(24)]
    period = lambda most: (lambda s: (s * HOUR, rng.choice([FOREVER] + 30 * [(s + rng.randint(1, most)) * HOUR])))(rng.randint(0, 900))
    busy = [(i, *period(50)) for _, i in things for _ in range(rng.randint(0, 3))]
    requests = [(rng.choice(["p0", "p0", "p1", "p2", "p9"]), i, *period(9)) for i in range(1500)]
    frame, free = frames(spark, requests, things, busy)
    got = {r.request: r.thing for r in assigned(frame, free, size).collect()}

    taken, pools, wanted = defaultdict(list), dict((i, p) for p, i in things), {r[1]: (r[0], r[2:]) for r in requests}
    for thing, *p in busy:
        taken[thing].append(tuple(p))
    for request, thing in got.items():
        pool, p = wanted[request]
        assert pools[thing] == pool and not any(clash(p, other) for other in taken[thing])
        taken[thing].append(p)
    refused = [r for r in requests if r[1] not in got]
    assert refused and got
    for pool, _, *p in refused:
        assert all(any(clash(p, other) for other in taken[i]) for q, i in things if q == pool)


def test_cuts_do_not_change_who_gets_what(spark):
    rng = random.Random(2)
    requests = [("p", i, s * HOUR, (s + rng.randint(1, 30)) * HOUR) for i, s in enumerate(rng.sample(range(20_000), 2000))]
    frame, free = frames(spark, requests, [("p", i) for i in range(2)], [(0, 5 * HOUR, 80 * HOUR)])
    whole = sorted(r.request for r in assigned(frame, free).collect())
    assert sorted(r.request for r in assigned(frame, free, 50).collect()) == whole


def test_one_popular_pool_never_becomes_pairs(spark):
    requests = spark.range(100_000).selectExpr("'p' AS pool", "id AS request", f"(id * 7919 % 50000) * {HOUR} AS start",
                                               f"(id * 7919 % 50000 + 24 + id % 48) * {HOUR} AS end")
    things = spark.range(10_000).selectExpr("'p' AS pool", "id AS thing")
    free = free_periods(things, spark.createDataFrame([], "thing long, start long, end long"))
    first = assigned(requests, free)
    assert first.count() == 100_000
    assert first.exceptAll(assigned(requests, free)).isEmpty()


def test_no_requests_and_no_things(spark):
    frame, free = frames(spark, [], [("p", 1)], [])
    assert assigned(frame, free).isEmpty()
    assert [tuple(r) for r in free.collect()] == [("p", 1, BEGINNING, FOREVER)]
    frame, free = frames(spark, [("p", 1, 0, HOUR)], [], [])
    assert assigned(frame, free).isEmpty()
