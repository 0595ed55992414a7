"""Toxicity of texts, by a support vector machine over a subsequence kernel.

Two sentences are alike when they share subsequences of four characters, word ends included; one that
skips a character or a space counts half. So an insult is still known when a character was inserted,
changed or left out, or when it is split in two. Letters that stand one by one are read as a word. Training happens in
three steps:

1. Labels belong to whole texts, but one sentence can make a text toxic. Words that stand in far more toxic texts
   than chance allows tell which: the sentences of toxic texts that hold one are examples of one class, the sentences of
   the other texts of the other.
2. The kernel against some landmarks (Nyström's method) gives each sentence its coordinates, and a
   linear machine separates them. The kernel is a sum over subsequences, so landmarks and machine
   collapse into one weight per subsequence: scoring costs a few look-ups per character.
3. A logistic curve turns a text's most toxic sentence, and how many there are, into a probability.

An insult made only of words that are harmless one by one is not learned, as no word gives it away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.llm.textbytes import LOWER, SPACE, slices, word_bounds

#: (characters taken after the first, weight)
SUBSEQUENCES = (((1, 2, 3), 1.0), ((2, 3, 4), 0.5), ((1, 3, 4), 0.5), ((1, 2, 4), 0.5))
TABLE_BITS = 20
#: A longer sentence is judged in parts of so many words.
SENTENCE_WORDS = 16

_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = True
_LETTER[0x80:] = True
_STOP = np.zeros(256, bool)
_STOP[[0x21, 0x2E, 0x3F]] = True


@dataclass
class ToxicityModel:
    """``weights`` per subsequence and ``bias`` judge a sentence, ``curve`` a text; without them, all texts score ``prior``."""

    prior: float
    weights: np.ndarray | None = None
    bias: float = 0.0
    curve: np.ndarray | None = None


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, sentences, starts, ends, firsts): words with a zero before and after each, and the sentence of each symbol.

    Anything but letters is left out. Letters that stand one by one, as in ``b a d``, are joined to a word.
    """
    data = LOWER[data]
    letter, space = _LETTER[data], SPACE[data]
    opens = (data >= 0x0A) & (data <= 0x0D)
    opens[1:] |= space[1:] & _STOP[data[:-1]]
    opens = np.r_[opens, False]
    opens[offsets] = True
    keep = np.flatnonzero(letter | space)
    keep = keep[letter[keep] | np.r_[True, letter[keep[:-1]]][:len(keep)]]
    # two zeros between texts keep subsequences from reaching into the next one
    size = len(keep) + 2 * len(offsets) + 4
    at = np.arange(len(keep)) + 2 * np.searchsorted(offsets, keep, "right")
    rows = np.searchsorted(keep, offsets) + 2 * np.arange(len(offsets))
    symbols, sentences = np.zeros(size, np.uint8), np.full(size, -1)
    symbols[at] = np.where(letter[keep], data[keep], 0)
    sentences[at] = np.cumsum(opens)[keep]

    word = symbols > 0
    alone = word[1:-1] & ~word[:-2] & ~word[2:]
    gap = np.zeros(size, bool)
    gap[2:-2] = ~word[2:-2] & alone[:-2] & alone[2:] & (sentences[1:-3] == sentences[3:-1])
    rows = rows - np.r_[0, np.cumsum(gap)][rows]
    symbols, sentences = symbols[~gap], sentences[~gap]
    return symbols, sentences, *word_bounds(symbols > 0, rows)


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, starts, ends, firsts): sentences, cut after `SENTENCE_WORDS` words."""
    symbols, sentences, starts, ends, firsts = _words(data, offsets)
    if not len(starts):
        return symbols, starts, ends, firsts
    order = np.arange(len(starts))
    new = np.r_[True, np.diff(sentences[starts]) != 0]
    new |= (order - np.maximum.accumulate(np.where(new, order, 0))) % SENTENCE_WORDS == 0
    heads = np.flatnonzero(new)
    return symbols, starts[heads], ends[np.r_[heads[1:], len(starts)] - 1], np.searchsorted(heads, firsts)


def _subsequences(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(positions, table places, weight) of all subsequences; a space may be skipped, or stand at either end."""
    inside = symbols > 0
    wide = symbols.astype(np.uint32)
    for steps, weight in SUBSEQUENCES:
        count = len(symbols) - steps[-1]
        at = np.flatnonzero(inside[steps[0]:steps[0] + count] & inside[steps[1]:steps[1] + count])
        key = wide[at]
        for step in steps:
            key = (key << np.uint32(8)) | wide[at + step]
        yield at, (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS), weight


def _sentence_scores(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """(scores, firsts): one score per sentence; those of row i start at ``firsts[i]``."""
    symbols, starts, ends, firsts = _sentences(data, offsets)
    score = np.zeros(len(symbols) + 1)
    for at, place, weight in _subsequences(symbols):
        score[at + 1] += weight * model.weights[place]
    total = np.cumsum(score)
    return total[ends] - total[starts - 1] + model.bias, firsts


def _summaries(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Per text: its highest sentence score (within limits), toxic sentences and sentences, the latter two as logarithms, and 1."""
    scores, firsts = _sentence_scores(data, offsets, model)
    counts = np.diff(firsts)
    most = np.full(len(counts), -1.0)
    if len(scores):
        most[counts > 0] = np.clip(np.maximum.reduceat(scores, firsts[:-1][counts > 0]), -1, 1.5)
    toxic = np.diff(np.r_[0, np.cumsum(scores > 0)][firsts])
    return np.c_[most, np.log1p(toxic), np.log(np.maximum(counts, 1)), np.ones(len(counts))]


def _kernel_rows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, table place, weight) of every subsequence of ``texts``."""
    raw = [text.encode() for text in texts]
    offsets = np.r_[0, np.cumsum([len(x) for x in raw])]
    symbols, _, starts, ends, firsts = _words(np.frombuffer(b"".join(raw), np.uint8), offsets)
    # the text of each symbol that a subsequence may start with
    owner = np.full(len(symbols), -1)
    for text in np.flatnonzero(np.diff(firsts)):
        owner[starts[firsts[text]] - 1:ends[firsts[text + 1] - 1]] = text
    found = [(owner[at], place, np.full(len(at), weight)) for at, place, weight in _subsequences(symbols)]
    text, place, weight = (np.concatenate(part) for part in zip(*found))
    return text[text >= 0], place[text >= 0], weight[text >= 0]


def fit_sentences(toxic: list[str], clean: list[str], marks: list[str], softness: float = 0.003) -> tuple[np.ndarray, float]:
    """(weights, bias) of the machine that tells ``toxic`` sentences from ``clean`` ones by their likeness to ``marks``."""
    word, place, weight = _kernel_rows(marks)
    # one row for each subsequence that a landmark has, and an empty one for all others
    used, row = np.unique(place, return_inverse=True)
    rows = np.full(1 << TABLE_BITS, len(used), np.int32)
    rows[used] = np.arange(len(used))
    table = np.zeros((len(used) + 1, len(marks)))
    np.add.at(table, (row, word), weight)

    def against_marks(texts: list[str]) -> np.ndarray:
        word, place, weight = _kernel_rows(texts)
        out = np.zeros((len(texts), len(marks)))
        for part in np.array_split(np.arange(len(word)), len(word) // 4_000 + 1):
            np.add.at(out, word[part], table[rows[place[part]]] * weight[part, None])
        return out

    size, axes = np.linalg.eigh(against_marks(marks))
    kept = size > 1e-6 * size.max()
    axes = axes[:, kept] / np.sqrt(size[kept])
    x = np.c_[against_marks(toxic + clean) @ axes, np.ones(len(toxic) + len(clean))]
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    share = np.r_[np.full(len(toxic), 0.5 / len(toxic)), np.full(len(clean), 0.5 / len(clean))]
    plane = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps on the squared hinge loss
        short = 1 - y * (x @ plane)
        a = short > 0
        near = x[a]
        slope = softness * plane - near.T @ (share[a] * y[a] * short[a])
        near *= np.sqrt(share[a])[:, None]
        step = np.linalg.solve(softness * np.eye(len(plane)) + near.T @ near, slope)
        plane -= step
        if np.abs(step).max() < 1e-8:
            break
    return (table @ (axes @ plane[:-1])).astype(np.float32)[rows], float(plane[-1])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ curve))
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(len(curve)),
                               x.T @ (chance - y) + 0.01 * curve)
        curve -= step
    return curve


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches, "text"):
        symbols, _, starts, ends, firsts = _words(data, offsets)
        raw, bounds = symbols.tobytes(), list(zip(starts.tolist(), ends.tolist()))
        for row, toxic in enumerate(rows.column("toxic").to_pylist()):
            words = sorted({raw[a:b].decode("utf-8", "ignore") for a, b in bounds[firsts[row]:firsts[row + 1]]})
            yield pa.record_batch({"word": pa.array(words, pa.string()), "toxic": pa.array([toxic] * len(words), pa.int32())})


def _labelled_sentences(marked: set[str]):
    """Rows (sentence, toxic): all sentences of clean texts, and those of toxic texts that hold a marked word."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            symbols, starts, ends, firsts = _sentences(data, offsets)
            raw = symbols.tobytes().replace(b"\0", b" ")
            texts = [raw[a:b].decode("utf-8", "ignore") for a, b in zip(starts.tolist(), ends.tolist())]
            toxic = np.repeat(np.asarray(rows.column("toxic")), np.diff(firsts)).tolist()
            kept = [(text, label) for text, label in zip(texts, toxic) if not label or not marked.isdisjoint(text.split(" "))]
            yield pa.record_batch({"sentence": pa.array([k[0] for k in kept], pa.string()),
                                   "toxic": pa.array([k[1] for k in kept], pa.int32())})

    return read


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most_texts: int = 8_000, most_sentences: int = 12_000, landmarks: int = 400) -> ToxicityModel:
    """Train on the labelled texts of ``docs``; label 1 means toxic, rows without a label are passed over.

    At most ``most_texts`` labelled texts take part, chosen by a hash of their id, and at most ``most_sentences`` of
    their sentences per class. An
    id that is labelled twice counts as toxic if one of its labels says so. Equal texts count once. With one class only,
    or no word that marks the toxic one, the model gives every text the share of toxic ones.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(F.max(F.col(label_col).cast("int")).alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(most_texts))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # the labels are at most most_texts rows
    texts = staged(texts.join(F.broadcast(chosen), "id").dropDuplicates(["text", "toxic"]).select("text", "toxic"), "labelled-texts")
    total, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = (toxic + 1) / (total + 2)
    if toxic in (0, total):
        return ToxicityModel(prior)

    words = staged(texts.mapInArrow(_distinct_words, "word string, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")), "labelled-words")
    share = toxic / total
    surprise = (F.col("toxic") - share * F.col("texts")) / F.sqrt(share * (1 - share) * F.col("texts"))
    marked = [r.word for r in words.where(
        (surprise > 4) & (F.col("toxic") >= 3) & (F.col("toxic") * 5 >= F.col("texts") * 4)).orderBy(surprise.desc(), "word")
        .limit(most_sentences).collect()]
    sentences = staged(texts.mapInArrow(_labelled_sentences(set(marked)), "sentence string, toxic int").distinct(), "labelled-sentences")
    examples = [[r.sentence for r in sentences.where(F.col("toxic") == label).orderBy(F.xxhash64("sentence"), "sentence")
                 .limit(most_sentences).collect()] for label in (1, 0)]
    if not all(examples):
        return ToxicityModel(prior)
    marks = marked[:landmarks // 2]
    weights, bias = fit_sentences(*examples, marks + examples[1][:landmarks - len(marks)])
    model = ToxicityModel(prior, weights, bias)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            most, count, length, _ = _summaries(data, offsets, shared.value).T
            yield pa.record_batch({"most": most, "count": count, "length": length, "toxic": rows.column("toxic")})

    found = np.array(texts.mapInArrow(summarise, "most double, count double, length double, toxic int").collect(), float)
    model.curve = _fit_curve(np.c_[found[:, :3], np.ones(len(found))], found[:, 3])
    return model


def _chances(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    if model.curve is None:
        return np.full(len(offsets) - 1, model.prior)
    return 1 / (1 + np.exp(-_summaries(data, offsets, model) @ model.curve))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability that it is toxic. A NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            yield pa.record_batch({"id": rows.column("id"), "score": _chances(data, offsets, shared.value)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score stays below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def sift(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, text_col):
            yield rows.filter(pa.array(_chances(data, offsets, shared.value) < threshold))

    return docs.mapInArrow(sift, docs.schema)
