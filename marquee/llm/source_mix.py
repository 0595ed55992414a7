"""Mixing sources to target weights, without sorting any documents.

Each source gets a target number of words from its weight. A document's place in its source
is the hash of its id, so taking a share of a source means taking the ids below a cut. Words are
summed by source and hash bucket; running sums over the buckets show in which one the
budget runs out. Only that bucket is summed again in finer buckets, and the cut falls between two
of them. The sums hold a few thousand rows per source, however large it is, and reruns
take the same documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.llm.textbytes import SPACE, slices, word_bounds
from marquee.operators.relational import number_rows

BUCKETS = 1 << 12
#: Tables with a row per source are sent to every task up to so many rows, some 10 MB; beyond that both sides are shuffled.
MOST_SENT = 100_000


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches, "text"):
        counts = np.diff(word_bounds(~SPACE[data], offsets)[2])
        yield pa.record_batch({"id": rows.column("id"), "source": rows.column("source"), "size": counts})


def _place(id_col: str):
    """A whole number below BUCKETS ** 2, evenly spread over the ids."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 40)


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target): words to take per source.

    Sources in code-point order, NULL last, weigh ``weights``, repeated as needed, and share
    ``share`` times all words. No target exceeds ``most`` times its source's size; the excess is
    shared again by weight until none does.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = staged(ranked.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * F.lit(float(most))).alias("cap")), "source-sizes")
    level = 0.0
    while True:
        above = F.col("weight") * level > F.col("cap")
        capped, free, words = ranked.agg(F.sum(F.when(above, F.col("cap"))), F.sum(F.when(~above, F.col("weight"))),
                                         F.sum("source_size")).first()
        raised = max(level, (share * (words or 0) - (capped or 0.0)) / free) if free else level
        if raised == level:
            break
        level = raised
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _running(sums: DataFrame, bucket: str) -> DataFrame:
    order = Window.partitionBy("source").orderBy(bucket)
    return sums.withColumn("upto", F.sum("words").over(order)).withColumn("before", F.col("upto") - F.col("words"))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target, whole, cut) per source of ``sized`` (id, source, size).

    Every document is taken ``whole`` times, and once more if its place lies below ``cut``.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(source_targets(sized, weights, share, most).withColumn("whole", whole)
                     .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")
    # a source may hold most documents, which then stay where they are
    sent = F.broadcast if targets.count() <= MOST_SENT else lambda rows: rows
    placed = sized.select("source", "size", _place("id").alias("place")).withColumn(
        "bucket", F.floor(F.col("place") / BUCKETS))
    coarse = _running(placed.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "bucket")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    edge = coarse.join(targets, same(coarse, targets)).where("before <= budget and budget < upto").select(
        coarse["source"].alias("at"), F.col("bucket").alias("edge"), (F.col("budget") - F.col("before")).alias("left_over"))
    inside = placed.join(sent(edge), placed["source"].eqNullSafe(edge["at"]) & (placed["bucket"] == edge["edge"]))
    fine = _running(inside.groupBy("source", "place", "left_over").agg(F.sum("size").alias("words")), "place")
    # a place is taken if that brings the sum nearer to the budget
    cuts = (fine.groupBy(F.col("source").alias("at")).agg(
        F.coalesce(F.max(F.when(F.col("upto") - F.col("left_over") <= F.col("left_over") - F.col("before"), F.col("place") + 1)),
                   F.min("place")).alias("cut")))
    return sent(targets.join(cuts, targets["source"].eqNullSafe(cuts["at"]), "left")
                .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut")))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    kinds = {name: docs.schema[c].dataType.simpleString() for name, c in (("id", id_col), ("source", source_col))}
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    return staged(rows.mapInArrow(_word_counts, f"id {kinds['id']}, source {kinds['source']}, size long"), "word-counts")


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            **shares) -> DataFrame:
    """One row per row of ``docs``: its id, ``size``, ``source_size``, ``target``, ``times`` and ``taken``.

    ``size`` counts words between ASCII white space (a NULL text has none); ``times`` says how often
    the mix repeats the document, and ``taken`` is their product. Rows with the same id are taken or left together.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    plan = mixing_plan(sized, **shares)
    return (sized.withColumn("place", _place("id")).join(plan, sized["source"].eqNullSafe(plan["source"]))
            .withColumn("times", (F.col("whole") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0)).cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "times",
                    (F.col("size") * F.col("times")).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **shares) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it."""
    plan = mixing_plan(_sized(docs, id_col, text_col, source_col), **shares)
    plan = plan.select(F.struct("source", "whole", "cut").alias("_plan"))
    place = _place(id_col) < F.col("_plan.cut")
    times = (F.col("_plan.whole") + F.when(place, 1).otherwise(0)).cast("int")
    return (docs.join(plan, docs[source_col].eqNullSafe(F.col("_plan.source")))
            .withColumn("_time", F.explode(F.array_repeat(F.lit(1), times))).select(*docs.columns))
