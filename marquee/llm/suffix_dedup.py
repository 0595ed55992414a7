"""Removal of long passages that stand in more than one place.

A byte goes when some ``min_bytes`` long string covers it that also starts anywhere else,
in the same text or another. Suffixes that open with equal strings lie side by side in a
suffix array, so the search is one of neighbours in sorted order. Sorting every suffix of a
large corpus would move hundreds of bytes for each byte of text; three steps avoid it:

1. Each string of ``min_bytes`` bytes is filed under its least ``min_bytes // 4`` byte piece
   (its anchor), which depends on the string alone. Neighbouring starts share anchors, so a
   text has about one cell of starts for every hundred bytes. Cells whose anchor occurs once
   are dropped, equal ones are counted, and all starts of a cell that occurs twice are repeats.
2. A cell that is unique while its anchor is not lies at the edge of a passage. Only the
   starts in these cells get suffix arrays. Arrays form a logarithmic family: each new
   batch is sorted, merge-scanned against the levels so far, and merged with levels of its
   own size (`SuffixLevels`). Cells are dealt out by anchor, as equal strings have equal anchors.
3. An anchor shared by more edge cells than fit one task has its starts counted one by one
   over all tasks instead, with the same result.

Passages can also be told by their words: stretches of so many words that take fewer bytes go
through the same cells, with a piece of some words as anchor, and are counted one by one at the edges.

Suffixes are ordered by a 64-bit fingerprint of the ``min_bytes`` bytes that they open with.
A match needs all of them, so any order that puts equal strings side by side will do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.llm.textbytes import SPACE, RollingHash, slices, word_bounds

CELLS_PER_TASK = 20_000

_SPANS = "array<struct<first: int, last: int, by_words: boolean>>"


class SuffixLevels:
    """Suffix arrays of growing size; equal-sized neighbours are merged.

    ``add`` numbers the suffixes in the order they come. ``repeated`` tells for each
    whether another suffix has the same key.
    """

    def __init__(self) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        level = keys[order], order + self.size, np.zeros(len(keys), bool)
        self.size += len(keys)
        twins = np.flatnonzero(level[0][1:] == level[0][:-1])
        level[2][twins] = level[2][twins + 1] = True
        for older in self._levels:
            self._scan(level, older)
        while self._levels and len(self._levels[-1][0]) <= len(level[0]):
            older = self._levels.pop()
            keys, owners, found = (np.concatenate(pair) for pair in zip(older, level))
            order = np.argsort(keys, kind="stable")
            level = keys[order], owners[order], found[order]
        self._levels.append(level)

    @staticmethod
    def _scan(new: tuple, old: tuple) -> None:
        """Mark equal keys on both sides; keys held twice by one side are marked there already."""
        at = np.minimum(np.searchsorted(old[0], new[0]), len(old[0]) - 1)
        equal = old[0][at] == new[0]
        new[2][equal] = True
        old[2][at[equal]] = True

    def repeated(self) -> np.ndarray:
        found = np.zeros(self.size, bool)
        for _, owners, marks in self._levels:
            found[owners[marks]] = True
        return found


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value (the first of equals) in every window of ``width`` values."""
    count = len(values) - width + 1
    ranked = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    ranked = np.concatenate([ranked, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(ranked, axis=1).ravel()[width - 1:width - 1 + count]
    behind = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    return (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _byte_cells(rolling: RollingHash, size: int, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...] | None:
    """(anchor_key, anchor, first, end): runs of ``min_bytes`` byte strings with one anchor, and where they end."""
    piece = max(1, min_bytes // 4)
    if size < min_bytes:
        return None
    pieces = rolling.every(piece)
    anchors = _least_in_window(pieces, min_bytes - piece + 1)
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + min_bytes <= room)
    if not len(starts):
        return None
    begin, end = _runs(anchors[starts], starts)
    anchors = anchors[starts[begin]]
    return pieces[anchors], anchors, starts[begin], starts[end] + min_bytes


def _word_cells(rolling: RollingHash, data: np.ndarray, offsets: np.ndarray, min_words: int,
                min_bytes: int) -> tuple[np.ndarray, ...] | None:
    """The same for stretches of ``min_words`` words that take under ``min_bytes`` bytes."""
    piece = max(1, min_words // 6)
    first, end, starts, ends = _stretches(data, offsets, min_words)
    if not len(first):
        return None
    pieces = rolling.of(starts[:len(starts) - piece + 1], ends[piece - 1:])
    anchors = _least_in_window(pieces, min_words - piece + 1)
    row = np.searchsorted(offsets, first, "right") - 1
    short = np.flatnonzero((end <= offsets[row + 1]) & (end - first < min_bytes))
    if not len(short):
        return None
    begin, last = _runs(anchors[short], short)
    anchors = anchors[short[begin]]
    return ~pieces[anchors], starts[anchors], first[short[begin]], end[short[last]]


def _runs(anchors: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring places with one anchor."""
    new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(places) != 1)) + 1
    return np.r_[0, new], np.r_[new, len(places)] - 1


def _stretches(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """(first, end) of every ``min_words`` words in a row, across rows too, and (starts, ends) of all words."""
    starts, ends, _ = word_bounds(~SPACE[data], offsets)
    return starts[:max(0, len(starts) - min_words + 1)], ends[min_words - 1:], starts, ends


def _cells(min_bytes: int, min_words: int | None):
    """Rows (doc_key, anchor_key, cell_key, first, last, by_words): runs of starts with one anchor.

    The bytes from ``first`` to ``last + min_bytes`` are meant, so ``last`` may come before ``first`` in a cell of words.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            rolling = RollingHash(data)
            found = [(False, _byte_cells(rolling, len(data), offsets, min_bytes))]
            if min_words:
                found.append((True, _word_cells(rolling, data, offsets, min_words, min_bytes)))
            for by_words, cells in found:
                if cells is None:
                    continue
                keys, anchors, first, end = cells
                row = np.searchsorted(offsets, first, "right") - 1
                begin = offsets[row]
                cell = rolling.of(first, end) + (anchors - first).astype(np.uint64)
                yield pa.record_batch({
                    "doc_key": rows.column("doc_key").take(pa.array(row)),
                    "anchor_key": keys.view(np.int64), "cell_key": cell.view(np.int64),
                    "first": (first - begin).astype(np.int32), "last": (end - min_bytes - begin).astype(np.int32),
                    "by_words": np.full(len(first), by_words)})

    return read


def _excerpts(min_bytes: int):
    """Rows (doc_key, anchor_key, first, by_words, excerpt): the bytes that a cell's strings cover."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            cells = rows.column("cells")
            inner = cells.flatten()
            row = np.repeat(np.arange(len(rows)), np.asarray(cells.value_lengths()))
            first, last = (np.asarray(inner.field(name)) for name in ("first", "last"))
            begin, raw = offsets[row], data.tobytes()
            yield pa.record_batch({
                "doc_key": rows.column("doc_key").take(pa.array(row)), "anchor_key": inner.field("anchor_key"),
                "first": inner.field("first"), "by_words": inner.field("by_words"),
                "excerpt": pa.array([raw[a:b] for a, b in zip((begin + first).tolist(),
                                                              (begin + last + min_bytes).tolist())], pa.binary())})

    return read


def _start_keys(excerpts: pa.Array, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all strings in the excerpts, and how many each excerpt has."""
    raw = b"".join(excerpts.to_pylist())
    offsets = np.r_[0, np.cumsum([len(x) for x in excerpts.to_pylist()])].astype(np.int64)
    counts = np.diff(offsets) - min_bytes + 1
    starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.r_[0, np.cumsum(counts)[:-1]], counts)
    return RollingHash(np.frombuffer(raw, np.uint8)).of(starts, starts + min_bytes), counts


def _edge_repeats(min_bytes: int):
    """Rows (doc_key, first, last): repeated starts, found with suffix arrays."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, docs, firsts, counts = SuffixLevels(), [], [], []
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                keys, count = _start_keys(part.column("excerpt"), min_bytes)
                levels.add(keys)
                docs.append(np.asarray(part.column("doc_key")))
                firsts.append(np.asarray(part.column("first")))
                counts.append(count)
        if not docs:
            return
        offsets = np.r_[0, np.cumsum(np.concatenate(counts))]
        begin, end, _ = word_bounds(levels.repeated(), offsets)
        row = np.searchsorted(offsets, begin, "right") - 1
        shift = np.concatenate(firsts)[row] - offsets[row]
        yield pa.record_batch({"doc_key": np.concatenate(docs)[row], "first": (begin + shift).astype(np.int32),
                               "last": (end - 1 + shift).astype(np.int32)})

    return read


def _each_start(min_bytes: int):
    """Rows (doc_key, start_key, first): every string of the excerpts by itself."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                keys, counts = _start_keys(part.column("excerpt"), min_bytes)
                row = np.repeat(np.arange(len(part)), counts)
                within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.record_batch({"doc_key": np.asarray(part.column("doc_key"))[row], "start_key": keys.view(np.int64),
                                       "first": (np.asarray(part.column("first"))[row] + within).astype(np.int32)})

    return read


def _each_stretch(min_words: int, min_bytes: int):
    """Rows (doc_key, stretch_key, first, last): every short stretch of words in the excerpts by itself."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                excerpts = part.column("excerpt").to_pylist()
                data = np.frombuffer(b"".join(excerpts), np.uint8)
                offsets = np.r_[0, np.cumsum([len(x) for x in excerpts])].astype(np.int64)
                first, end, _, _ = _stretches(data, offsets, min_words)
                row = np.searchsorted(offsets, first, "right") - 1
                short = (end <= offsets[row + 1]) & (end - first < min_bytes)
                first, end, row = first[short], end[short], row[short]
                shift = np.asarray(part.column("first"))[row] - offsets[row]
                yield pa.record_batch({
                    "doc_key": np.asarray(part.column("doc_key"))[row],
                    "stretch_key": RollingHash(data).of(first, end).view(np.int64),
                    "first": (first + shift).astype(np.int32), "last": (end - min_bytes + shift).astype(np.int32)})

    return read


def repeated_starts(docs: DataFrame, min_bytes: int = 400, cells_per_task: int = CELLS_PER_TASK,
                    min_words: int | None = None) -> DataFrame:
    """(doc_key, first, last, by_words): byte ranges of ``docs`` (doc_key, text) where repeated strings start.

    With ``min_words``, rows with ``by_words`` tell the repeats of so many words that take under ``min_bytes`` bytes.
    """
    # most anchors occur once: cutting the texts into cells twice takes far less disk than storing all cells
    cells = docs.mapInArrow(_cells(min_bytes, min_words),
                            "doc_key long, anchor_key long, cell_key long, first int, last int, by_words boolean")
    again = cells.groupBy("anchor_key").count().where("count > 1")
    cells = staged(cells.join(again, "anchor_key", "left_semi"), "passage-cells")

    kinds = cells.groupBy("anchor_key", "cell_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_key", "first", "last", "by_words")).alias("sample"))
    whole = cells.join(kinds.where("copies > 1").select("anchor_key", "cell_key"), ["anchor_key", "cell_key"], "left_semi")

    shared = kinds.groupBy("anchor_key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    edges = (kinds.join(shared, "anchor_key", "left_semi")
             .groupBy(F.col("sample.doc_key").alias("doc_key"))
             .agg(F.collect_list(F.struct("anchor_key", "sample.first", "sample.last", "sample.by_words")).alias("cells")))
    edge_cells = staged(docs.join(edges, "doc_key").mapInArrow(
        _excerpts(min_bytes), "doc_key long, anchor_key long, first int, by_words boolean, excerpt binary"), "passage-edges")
    excerpts = edge_cells.where("NOT by_words").drop("by_words")

    crowded = excerpts.groupBy("anchor_key").count().where(F.col("count") > cells_per_task)
    tasks = excerpts.count() // cells_per_task + 1
    edge = (excerpts.join(crowded, "anchor_key", "left_anti").repartition(tasks, "anchor_key")
            .mapInArrow(_edge_repeats(min_bytes), "doc_key long, first int, last int"))
    starts = (excerpts.join(crowded, "anchor_key", "left_semi")
              .mapInArrow(_each_start(min_bytes), "doc_key long, start_key long, first int"))
    twice = starts.groupBy("start_key").count().where("count > 1")
    single = starts.join(twice, "start_key", "left_semi").select("doc_key", "first", F.col("first").alias("last"))
    found = (whole.select("doc_key", "first", "last", "by_words")
             .unionByName(edge.unionByName(single).withColumn("by_words", F.lit(False))))
    if not min_words:
        return found
    stretches = edge_cells.where("by_words").mapInArrow(
        _each_stretch(min_words, min_bytes), "doc_key long, stretch_key long, first int, last int")
    equal = stretches.groupBy("stretch_key").count().where("count > 1")
    short = stretches.join(equal, "stretch_key", "left_semi").select("doc_key", "first", "last")
    return found.unionByName(short.withColumn("by_words", F.lit(True)))


def _without_repeats(min_bytes: int, columns: list[str], with_text: bool, keep_short: bool):
    """The rows with their repeated bytes taken out."""

    def covered(inner: pa.StructArray, begin: np.ndarray, size: int) -> np.ndarray:
        depth = np.zeros(size + 1, np.int64)
        np.add.at(depth, begin + np.asarray(inner.field("first")), 1)
        np.add.at(depth, begin + np.asarray(inner.field("last")) + min_bytes, -1)
        return np.cumsum(depth[:-1]) > 0

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            spans = rows.column("spans")
            inner = spans.flatten()
            row = np.repeat(np.arange(len(rows)), np.asarray(spans.value_lengths().fill_null(0)))
            repeated = gone = covered(inner, offsets[row], len(data))
            if keep_short:
                long = ~np.asarray(inner.field("by_words").cast(pa.int8())).astype(bool)
                gone = covered(inner.filter(pa.array(long)), offsets[row[long]], len(data))
            left = data[~gone].tobytes()
            removed = np.r_[0, np.cumsum(gone)][offsets]
            bounds = (offsets - removed).tolist()
            kept = [left[a:b] for a, b in zip(bounds, bounds[1:])]
            out = {name: rows.column(name) for name in columns}
            if with_text:
                out["text"] = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string())
            yield pa.record_batch(out | {
                "n_bytes": np.diff(offsets), "n_removed": np.diff(removed),
                "n_spans": np.diff(word_bounds(gone, offsets)[2]),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                "n_repeated": np.diff(np.r_[0, np.cumsum(repeated)][offsets])})

    return read


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400,
                   with_text: bool = True, cells_per_task: int = CELLS_PER_TASK, min_words: int | None = None,
                   keep_short: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``n_repeated``.

    ``with_text`` adds ``text``, what is left of it; a character that lost some of its bytes
    goes whole there, while the counts and the digest are about bytes. All places of a passage
    lose it, the first one too. A NULL text counts as empty, texts shorter than ``min_bytes``
    stay as they are, and repeated rows are copies of each other. Other columns of ``docs`` are
    not read. With ``min_words``, passages of so many words (between ASCII white space) go too, however
    few bytes they take. With ``keep_short`` those under ``min_bytes`` bytes stay, but ``n_repeated`` counts
    their bytes as well as the removed ones.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("doc_key", F.xxhash64("id", "text"))
    spans = (repeated_starts(texts.select("doc_key", "text"), min_bytes, cells_per_task, min_words)
             .groupBy("doc_key")
             .agg(F.collect_list(F.struct("first", "last", "by_words")).cast(_SPANS).alias("spans")))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, " + "text string, " * with_text
              + "n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_repeated long")
    return (texts.join(spans, "doc_key", "left")
            .mapInArrow(_without_repeats(min_bytes, ["id"], with_text, keep_short), schema)
            .withColumnRenamed("id", id_col))
