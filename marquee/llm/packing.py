"""Packing documents into training sequences of several permitted lengths.

Each task packs the rows it reads, some millions of words at a time, so nothing is shuffled
and a task that is run again packs the same way. Longest pieces go first. A piece joins the open
sequence that it fills best; if none has room, it opens a sequence of the length that costs
least per word it can hope to hold. At the end each sequence shrinks to the least permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.textbytes import SPACE, slices, word_bounds

LENGTHS = (512, 2048, 8192)


def attention_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention over its length."""
    return length * (1 + length / 32_768)


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
             cost: Callable[[int], float] = attention_cost) -> list[tuple[int, int]]:
    """(sequence, length of that sequence) for each size; no size may exceed the greatest length."""
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    ascending = np.sort(np.asarray(sizes, np.int64))
    volume = np.r_[0, np.cumsum(ascending)]
    room: list[tuple[int, int]] = []  # (free words, sequence), ascending
    filled: list[int] = []
    chosen = [0] * len(sizes)
    for rank, i in enumerate(order):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            to_come = len(sizes) - rank - 1  # the smallest ones, as the longest go first

            def per_word(length: int) -> float:
                fitting = min(to_come, int(np.searchsorted(ascending, length - size, "right")))
                return cost(length) / max(1, min(length, size + int(volume[fitting])))

            free, sequence = min((x for x in lengths if x >= size), key=per_word), len(filled)
            filled.append(0)
        filled[sequence] += size
        chosen[i] = sequence
        insort(room, (free - size, sequence))
    final = [lengths[bisect_left(lengths, words)] for words in filled]
    return [(sequence, final[sequence]) for sequence in chosen]


def _packed(lengths: Sequence[int], words_at_once: int):
    longest = max(lengths)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, waiting, words = TaskContext.get().partitionId() << 33, [], 0

        def pack() -> pa.RecordBatch:
            nonlocal base
            ids, pieces, sizes, texts = zip(*waiting)
            where = best_fit(sizes, lengths)
            order = sorted(range(len(where)), key=lambda i: (where[i][0], i))
            sequences = np.array([where[i][0] for i in order])
            place = np.arange(len(order)) - np.searchsorted(sequences, sequences)
            batch = pa.record_batch({
                "sequence_id": sequences + base, "length": np.array([where[i][1] for i in order], np.int32),
                "place": place.astype(np.int32), "id": pa.concat_arrays([ids[i] for i in order]),
                "piece": np.array([pieces[i] for i in order], np.int32),
                "n_words": np.array([sizes[i] for i in order], np.int32),
                "text": pa.array([texts[i] for i in order], pa.string())})
            base += int(sequences[-1]) + 1
            waiting.clear()
            return batch

        for rows, data, offsets in slices(batches, "text"):
            starts, _, firsts = word_bounds(~SPACE[data], offsets)
            raw = data.tobytes()
            for row in range(len(rows)):
                id_, first, last = rows.column("id").slice(row, 1), int(firsts[row]), int(firsts[row + 1])
                cuts = [int(offsets[row]), *starts[first + longest:last:longest].tolist(), int(offsets[row + 1])]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    size = min(longest, last - first - piece * longest)
                    waiting.append((id_, piece, size, raw[a:b].decode()))
                    words += size
                    if words >= words_at_once or len(waiting) >= words_at_once // 16:
                        yield pack()
                        words = 0
        if waiting:
            yield pack()

    return read


def packed_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lengths: Sequence[int] = LENGTHS,
                     words_at_once: int = 1_000_000) -> DataFrame:
    """One row per piece of text: where it stands in which training sequence.

    ``sequence_id``, ``length`` (permitted length of that sequence, in words), ``place`` (order within it), the
    document's id, ``piece`` (from 0), ``n_words`` and ``text``. A document longer than the greatest length is cut
    between words; its pieces joined in order give the text back. A NULL text counts as empty, and a text
    without words is a piece of its own that takes no room. Repeated rows are packed each for itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        _packed(tuple(lengths), words_at_once),
        f"sequence_id long, length int, place int, id {kind}, piece int, n_words int, text string",
    ).withColumnRenamed("id", id_col)
