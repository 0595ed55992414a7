"""Phrases against a count of every phrase in every piece; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm.collocations import collocations

SCHEMA = "text string, lang string"


def expected(docs, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inside = set()
    for (lang, words), n in often.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                if 100 * n >= 80 * counts[lang, words[i:i + size]]:
                    inside.add((lang, words[i:i + size]))
    found = defaultdict(list)
    for (lang, words), a in often.items():
        if (lang, words) not in inside:
            score, _, l, r = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k,
                                  counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
                  for lang, rows in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most]))


def made_up_docs(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "élan", "ÉLAN", "new", "york", "a b", "x-y", "1", *(f"w{i}" for i in range(30))]
    phrases = ["new york  city hall", "once upon\ta time", "all rights reserved", "in the end", "ha ha ha ha ha"]
    def text():
        parts = [rng.choice(phrases) if rng.random() < .3 else rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        return "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "! ", "."]) for p in parts)
    return [(text(), rng.choice(["en", "en", "en", "fr", None, "und"])) for _ in range(200)] + [(None, "en"), ("", None), ("...", "de")]


@pytest.mark.parametrize("least,most,bits", [(4, 2000, 26), (30, 5, 26), (4, 50, 15)])
def test_same_as_counting_everything(spark, least, most, bits):
    docs = made_up_docs(least)
    got = collocations(spark.createDataFrame(docs, SCHEMA).repartition(3), least, most, sieve_bits=bits).collect()
    assert sorted(map(tuple, got)) == expected(docs, least, most)


def test_long_texts_repeated_rows_and_clashing_columns(spark):
    text = "to be or not to be " * 100_000
    docs = spark.createDataFrame([(text, "en", "x", 5)] * 2, SCHEMA + ", phrase string, n int")
    assert sorted(map(tuple, collocations(docs).collect())) == expected([(text, "en")] * 2, 30, 2000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
