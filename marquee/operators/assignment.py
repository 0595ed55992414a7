"""Giving out things for periods of time, so that nothing is given out twice at once.

Requests and free periods are swept in order of time, pool by pool. A request takes the free period that ends soonest
after it, which keeps the long ones for those who need them. No request is ever paired with all things of
its pool: the work is that of sorting both.

A busy pool is cut at quiet moments, when no requested period is under way. What is given out before such a moment can't
matter after it, so the parts are swept by different tasks with the same result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds since 1970 of the years 1 and 9999, outside which nothing is rented.
BEGINNING, FOREVER = -62_135_596_800_000_000, 253_402_214_400_000_000
_DAY = 86_400_000_000
_FREE, _WANTED = 0, 1


def micros(time: str | Column, missing: int = FOREVER) -> Column:
    """A timestamp as a whole number; NULL becomes ``missing``."""
    time = F.col(time) if isinstance(time, str) else time
    return F.coalesce(F.unix_micros(time.cast("timestamp")), F.lit(missing))


def free_periods(things: DataFrame, busy: DataFrame) -> DataFrame:
    """(pool, thing, start, end): when each of ``things`` (pool, thing) is not ``busy`` (thing, start, end; may overlap)."""
    last = things.select("thing", F.lit(FOREVER).alias("start"), F.lit(FOREVER).alias("end"))
    before = Window.partitionBy("thing").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (busy.select("thing", "start", "end").unionByName(last)
            .select("thing", F.coalesce(F.max("end").over(before), F.lit(BEGINNING)).alias("from"), F.col("start").alias("to"))
            .where(F.col("from") < F.col("to")))
    return things.join(gaps, "thing").select("pool", "thing", F.col("from").alias("start"), F.col("to").alias("end"))


def _parts(requests: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """(requests with their ``part`` of the pool, parts with the time that they span); cuts lie ``size`` requests apart or more."""
    day = F.floor(F.col("start") / _DAY)
    days = requests.groupBy("pool", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("start").alias("first"), F.max("end").alias("last"))
    by_day = Window.partitionBy("pool").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    quiet = F.coalesce(F.max("last").over(before), F.lit(BEGINNING)) <= F.col("first")
    # one row per day, however many requests it has
    days = (days.withColumn("cut", F.when(quiet, F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / size)))
            .withColumn("part", F.max("cut").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    spans = days.groupBy("pool", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return requests.withColumn("day", day).join(days.select("pool", "day", "part"), ["pool", "day"]), spans


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(request, thing) for the requests that get one; rows come sorted by part and time."""
    part, free, later = None, [], []
    for batch in batches:
        requests, things = [], []
        for *key, start, kind, item, end in zip(*(batch.column(c).to_pylist() for c in ("pool", "part", "start", "kind", "item", "end"))):
            if key != part:
                part, free, later = key, [], []
            if kind == _FREE:
                insort(free, (end, item))
                continue
            while later and later[0][0] <= start:
                insort(free, heappop(later)[1:])
            del free[:bisect_left(free, (start,))]
            at = bisect_left(free, (end,))
            if at < len(free):
                until, thing = free.pop(at)
                heappush(later, (end, until, thing))
                requests.append(item)
                things.append(thing)
        yield pa.record_batch({"request": pa.array(requests, pa.int64()), "thing": pa.array(things, pa.int64())})


def assigned(requests: DataFrame, free: DataFrame, size: int = 100_000) -> DataFrame:
    """(request, thing): which requests (pool, request, start, end) get a thing that is ``free`` for their whole period.

    Times are whole numbers, as `micros` gives them, and a period starts before it ends. Earlier starts go first, then
    smaller request ids. A request that gets nothing found no thing free for its whole period, and there is none afterwards either.
    """
    requests, spans = _parts(requests.select("pool", "request", "start", "end"), size)
    wanted = requests.select("pool", "part", "start", F.lit(_WANTED).alias("kind"), F.col("request").alias("item"), "end")
    offered = (free.join(spans, "pool").where((F.col("start") < F.col("last")) & (F.col("end") > F.col("first")))
               .select("pool", "part", "start", F.lit(_FREE).alias("kind"), F.col("thing").alias("item"), "end"))
    return (wanted.unionByName(offered).repartition("pool", "part").sortWithinPartitions("pool", "part", "start", "kind", "item")
            .mapInArrow(_sweep, "request long, thing long"))
