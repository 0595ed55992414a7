"""Packed sequences on made-up texts."""

import itertools
import random
from collections import defaultdict

from marquee.llm.packing import best_fit, packed_sequences


def test_pieces_give_the_texts_back_and_fit(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["é ", "b", "word\n", " "]) for _ in range(rng.choice([0, 3, 40, 900]))) for _ in range(300)] + [None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string").repartition(3)
    rows = packed_sequences(docs, lengths=(16, 64, 100), words_at_once=5000).collect()
    pieces, used, lengths, places = defaultdict(dict), defaultdict(int), {}, defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r.text
        assert r.n_words == len(r.text.split())
        used[r.sequence_id] += r.n_words
        assert lengths.setdefault(r.sequence_id, r.length) == r.length
        places[r.sequence_id].append(r.place)
    assert {i: "".join(p[k] for k in sorted(p)) for i, p in pieces.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert all(min(x for x in (16, 64, 100) if x >= used[s]) == lengths[s] for s in used)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sum(used.values()) > 0.9 * sum(lengths.values())


def test_best_fit_prefers_the_fullest_sequence():
    placed = best_fit([60, 50, 40, 30], lengths=(100,), cost=lambda n: n)
    assert placed[0][0] == placed[2][0] and placed[1][0] == placed[3][0]
    assert best_fit([10], lengths=(100, 16)) == [(0, 16)] and best_fit([]) == []


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def cheapest_packing(pieces, lengths):
    """The least total length of sequences that hold all pieces, by trying every way to group them."""
    if not pieces:
        return 0
    first, rest = pieces[0], pieces[1:]
    return min(min(x for x in lengths if x >= first + sum(mates)) + cheapest_packing([p for i, p in enumerate(rest) if i not in chosen], lengths)
               for size in range(len(rest) + 1) for chosen in itertools.combinations(range(len(rest)), size)
               if first + sum(mates := [rest[i] for i in chosen]) <= max(lengths))


def test_close_to_the_best_packing_of_a_few_pieces():
    rng, lengths, ours, best = random.Random(9), (16, 40, 100), 0, 0
    for _ in range(40):
        pieces = sorted((rng.randint(1, 90) for _ in range(7)), reverse=True)
        placed = best_fit(pieces, lengths=lengths)
        used = defaultdict(int)
        for piece, (sequence, _) in zip(pieces, placed):
            used[sequence] += piece
        assert all(n <= dict(placed)[s] for s, n in used.items())
        total, least = sum(dict(placed).values()), cheapest_packing(pieces, lengths)
        assert least <= total
        ours, best = ours + total, best + least
    assert ours <= 1.1 * best
