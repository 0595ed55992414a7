"""Phrases whose words keep company, from a weighted de Bruijn graph.

Nodes are runs of words, and an edge is the longest gram counted, which leads from its first words to its
last. Every word of the corpus opens one edge, so a single pass and one aggregate count all edges. Shorter
phrases need no pass of their own: what flows through a node is the sum of the edges that leave it, plus the places where
it ends a piece of text, whose edges are shorter. Where the flow of a phrase runs (nearly) whole through one longer phrase, the path
doesn't branch, and the shorter phrase is folded into the longer one.

A run of words that is rarer than the phrases asked for can't be part of any. Two sieves of fixed size find most rare
pairs and then most rare triples first, and edges are cut there as at the end of a piece, which leaves few distinct edges. In a
corpus with more frequent runs than a sieve has room for it lets more of them through, with the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.llm.textbytes import LOWER, RollingHash, scramble, slices, word_bounds

MOST_WORDS = 4
#: A sieve has 2**26 bits: 8 MB, in the driver and in each task, and eight times that in a task that fills it.
SIEVE_BITS = 26
_WORDS_AT_ONCE = 200_000

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


class _Words:
    """The words of some texts, and which of them are followed by another one in the same piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        self.data = LOWER[data]
        self.starts, self.ends, firsts = word_bounds(~_GAP[data], offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        codes = langs.dictionary_encode()
        self.names = codes.dictionary.to_pylist()
        self.langs = np.asarray(codes.indices)[row]
        piece = np.cumsum(_BREAK[data])[self.starts] if len(self.starts) else row
        self.linked_on = np.r_[(np.diff(row) == 0) & (np.diff(piece) == 0), np.zeros(min(1, len(row)), bool)]

    def common_runs(self, sieves: list[np.ndarray], bits: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """(passed, open, keys), each by the word that a run starts with.

        ``passed`` tells for each sieve, of pairs, then of triples, which runs it lets through. ``open`` are the runs with one
        more word that may still be common, and ``keys`` their places in the next sieve.
        """
        mask, one = np.uint64((1 << bits) - 1), np.zeros(1, bool)
        names = np.array([hash_of(name) for name in self.names], np.uint64)
        words = RollingHash(self.data).of(self.starts, self.ends)
        keys, open_, passed = words + names[self.langs], np.ones(len(words), bool), []
        for size in range(len(sieves) + 1):
            following = np.r_[words[size + 1:], np.zeros(min(size + 1, len(words)), np.uint64)]
            keys = scramble(keys * np.uint64(3) + following)
            open_ = open_ & np.r_[(passed[-1] if passed else self.linked_on)[1:], one] if size else self.linked_on
            place = (keys & mask).astype(np.int64)
            if size < len(sieves):
                passed.append(open_ & ((sieves[size][place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0))
                open_ = passed[-1]
        return passed, open_, place

    def edges(self, pairs: np.ndarray, triples: np.ndarray) -> Iterator[Counter]:
        """How often each gram opens, by (language, gram); it ends before the first pair or triple that isn't common."""
        count = len(self.starts)
        size = self.ends - self.starts + 1
        begin = np.r_[0, np.cumsum(size)]
        # one space after each word, whatever stood there
        clean = self.data[np.minimum(np.repeat(self.starts - begin[:-1], size) + np.arange(begin[-1]), len(self.data) - 1)]
        clean[begin[1:] - 1] = 0x20
        last = np.arange(count) + pairs + triples + (triples & np.r_[triples[1:], False])
        raw, ends = clean.tobytes(), begin[last + 1] - 1
        for at in range(0, count, _WORDS_AT_ONCE):
            part = slice(at, min(at + _WORDS_AT_ONCE, count))
            grams = [raw[a:b] for a, b in zip(begin[part].tolist(), ends[part].tolist())]
            yield Counter(zip(self.langs[part].tolist(), grams))


def hash_of(name: str) -> int:
    """A number for a language's name, the same in every task."""
    return int.from_bytes(name.encode()[:8].ljust(8, b"\0"), "little") ^ len(name) << 56


def _word_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[_Words]:
    for rows, data, offsets in slices(batches, "text"):
        words = _Words(data, offsets, rows.column("lang"))
        if len(words.starts):
            yield words


def _run_counts(sieves: list[np.ndarray], bits: int, most: int):
    """Rows (part, keys, counts): how often a task met the runs of each key, up to ``most`` times; a part has 32,768 keys."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(1 << bits, np.uint8)
        for words in _word_slices(batches):
            _, open_, keys = words.common_runs(sieves, bits)
            found, n = np.unique(keys[open_], return_counts=True)
            met[found] = np.minimum(met[found] + n, most)
        found = np.flatnonzero(met)
        parts, begin = np.unique(found >> 15, return_index=True)
        within, n = (found & 32767).astype(np.uint16), met[found]
        bounds = [*begin.tolist(), len(found)]
        yield pa.record_batch({
            "part": parts, "keys": pa.array([within[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            "counts": pa.array([n[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    return read


def _common_keys(most: int):
    """Rows (part, bits): a bit per key that was met ``most`` times or more in all."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, keys, n in zip(*(batch.column(c) for c in ("part", "keys", "counts"))):
                total = totals.setdefault(part.as_py(), np.zeros(32768, np.uint16))
                keys = np.frombuffer(keys.as_buffer(), np.uint16)
                total[keys] = np.minimum(total[keys] + np.frombuffer(n.as_buffer(), np.uint8), most)
        yield pa.record_batch({"part": pa.array(totals, pa.int64()), "bits": pa.array(
            [np.packbits(total >= most, bitorder="little").tobytes() for total in totals.values()], pa.binary())})

    return read


def _next_sieve(docs: DataFrame, sieves: list[np.ndarray], least: int, bits: int) -> np.ndarray:
    """One bit per key, set if the runs with that key stand in ``least`` places or more (or in 255)."""
    most = min(least, 255)
    parts = (docs.mapInArrow(_run_counts(sieves, bits, most), "part long, keys binary, counts binary").repartition("part")
             .mapInArrow(_common_keys(most), "part long, bits binary"))
    sieve = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.collect():
        sieve[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return sieve


def _opened_edges(sieves: list[np.ndarray], bits: int):
    """Rows (lang, phrase, n): edges, counted within a slice of texts."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _word_slices(batches):
            for found in words.edges(*words.common_runs(sieves, bits)[0]):
                langs, grams = zip(*found)
                yield pa.record_batch({
                    "lang": pa.array(words.names, pa.string()).take(pa.array(langs, pa.int32())),
                    "phrase": pa.array(grams, pa.binary()).cast(pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    return read


def _size(phrase: Column) -> Column:
    return F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1


def phrase_counts(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang",
                  sieve_bits: int = SIEVE_BITS) -> tuple[DataFrame, DataFrame]:
    """(counts, totals): (lang, phrase, words, n) of the phrases of up to four words that stand in ``least`` places or
    more, and (lang, n) with the number of all words. See `collocations` for what a word and a place are."""
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    sieves: list[np.ndarray] = []
    for _ in ("pairs", "triples"):
        sieves.append(_next_sieve(texts, sieves, least, sieve_bits))
    opened = texts.mapInArrow(_opened_edges(sieves, sieve_bits), "lang string, phrase string, n long")
    edges = staged(opened.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("words", _size(F.col("phrase"))),
                   "phrase-edges")
    level = edges.where(F.col("words") == MOST_WORDS).select("lang", "phrase", "n")
    levels = []
    for words in range(MOST_WORDS, 0, -1):
        if words < MOST_WORDS:
            flow = level.select("lang", F.substring_index("phrase", " ", words).alias("phrase"), "n")
            ends = edges.where(F.col("words") == words).select("lang", "phrase", "n")
            level = flow.unionByName(ends).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        levels.append(level.where(F.col("n") >= least).select("lang", "phrase", F.lit(words).alias("words"), "n"))
    counts = levels[0]
    for shorter in levels[1:]:
        counts = counts.unionByName(shorter)
    return staged(counts, "phrase-counts"), edges.groupBy("lang").agg(F.sum("n").alias("n"))


def unfolded(counts: DataFrame) -> DataFrame:
    """The phrases of two words or more, without those that stand inside a longer one in four of five places or more.

    Only phrases with one more word need a look: any longer one holds one of these, which is at least as frequent.
    """
    longer = counts.where("words > 1")
    around = (longer.select("lang", F.expr("substring_index(phrase, ' ', words - 1)").alias("phrase"), "n")
              .unionByName(longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - words)").alias("phrase"), "n"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longest")))
    wide = F.col("longest").cast("decimal(38,0)")
    return (longer.join(around, ["lang", "phrase"], "left")
            .where(F.col("longest").isNull() | (wide * 5 < F.col("n").cast("decimal(38,0)") * 4)).drop("longest"))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 sieve_bits: int = SIEVE_BITS) -> DataFrame:
    """The ``most`` strongest phrases of two to four words of each language: lang, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words lie between spaces and tabs; ``.,;:!?`` and line ends part a text into pieces that no phrase crosses. A-Z count as
    a-z. ``a`` is the number of places where the phrase stands, at least ``least``; ``l`` and ``r`` are those of its two parts, cut where
    the score is lowest (the first such cut), and ``n`` is the number of all words of the language. The score is two million times ``a`` over ``l + r``,
    rounded down: a million if neither part ever stands alone. Equal scores are ordered by ``a``, then by phrase.

    A NULL language counts as ``und``, a NULL text as empty; repeated rows count each time. Other columns are not read.
    """
    counts, totals = phrase_counts(docs, least, text_col, lang_col, sieve_bits)
    cuts = unfolded(counts).withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("right"))
    parts = counts.select("lang", "phrase", "n")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("CAST(a AS DECIMAL(30,0)) * 2000000 div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))
    strongest = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= most)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))
