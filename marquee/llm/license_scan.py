"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton reads each text's words and reports every notice phrase in a single pass.
Where it meets an ``SPDX-License-Identifier`` tag, the expression behind the tag is parsed with a
shunting-yard parser and evaluated to the strictest terms that its reader has to accept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrase: (label, how surely it states the terms of the text around it).
BASE_PHRASES = {
    "cc by": ("cc-by", 0.8),
    "general public license": ("gpl", 0.8),
    "all rights reserved": ("reserved", 0.6),
}
MORE_PHRASES = {
    "apache license": ("apache", 0.8),
    "mit license": ("mit", 0.8),
    "bsd license": ("bsd", 0.8),
    "mozilla public license": ("mpl", 0.8),
    "lesser general public license": ("lgpl", 0.8),
    "cc by nc": ("cc-by-nc", 0.8),
    "cc by sa": ("cc-by-sa", 0.8),
    "cc by nd": ("cc-by-nd", 0.8),
    "creative commons attribution": ("cc-by", 0.8),
    "public domain": ("public-domain", 0.4),
}
TAG = "spdx license identifier"
TAG_SURE = 0.95

#: What a licence asks of those who pass the work on: 1 notice, 2 source of changed files, 3 source of the whole.
STRICTNESS = {"mit": 1, "apache": 1, "bsd": 1, "isc": 1, "cc0": 1, "unlicense": 1, "zlib": 1,
              "mpl": 2, "lgpl": 2, "epl": 2, "cddl": 2, "gpl": 3, "agpl": 3}
TERMS = {1: "permissive", 2: "weak-copyleft", 3: "copyleft"}

_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}
_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 32
               for c in range(256))


def postfix(expression: str) -> list[str] | None:
    """The expression's licences and operators in evaluation order; None if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``. Text after a complete expression (the end of
    a comment, say) is ignored.
    """
    output, waiting, operand_next, at = [], [], True, 0
    while match := _TOKEN.match(expression, at):
        token = match[1].lower()
        if operand_next == (token in _BINDS or token == ")"):
            return None
        if not operand_next and token not in _BINDS and token != ")":
            break
        at = match.end()
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            output.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def strictest_terms(expression: str) -> tuple[set[str], int] | None:
    """(licences named, strictness to accept); ``or`` lets the reader choose, an exception relaxes by one step."""
    order = postfix(expression)
    if order is None:
        return None
    names, stack = set(), []
    for token in order:
        if token not in _BINDS:
            stack.append((token, STRICTNESS.get(re.match(r"[a-z0-9]+", token)[0], 3)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, max(1, a - 1)))
            continue
        names |= {left, right} - {""}
        stack.append(("", max(a, b) if token == "and" else min(a, b)))
    last, strictness = stack.pop()
    return names | ({last} - {""}), strictness


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrases, base in ((MORE_PHRASES, False), (BASE_PHRASES, True)):
        for phrase, (label, sure) in phrases.items():
            found.add_word(f" {phrase} ", (len(phrase) + 1, label, sure, base))
    found.add_word(f" {TAG} ", (len(TAG) + 1, "", TAG_SURE, False))
    found.make_automaton()
    return found


def scan(text: str, phrases: ahocorasick.Automaton) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = text.encode().translate(_WORDS).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    base, labels, unsure, places, at, number, has_tags = set(), set(), {}, [], 0, 0, False
    for end, (length, label, sure, is_base) in phrases.iter(line):
        if not label:
            has_tags = True
            continue
        labels.add(label)
        unsure[label] = min(1 - sure, unsure.get(label, 1.0))
        if is_base:
            start = end - length
            number += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            base.add(label)
            places.append(number)
    # each kind of tag once, however often the text repeats it
    for tagged in set(_TAGGED.findall(text)) if has_tags else ():
        if terms := strictest_terms(tagged):
            labels |= terms[0] | {TERMS[terms[1]]}
            unsure[TAG] = 1 - TAG_SURE
    doubt = 1.0
    for name in sorted(unsure):
        doubt *= unsure[name]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), 1 - doubt)


_SCHEMA = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                     ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = _automaton()
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = batch.slice(at, 1000)
            found = [scan(text.as_py() or "", phrases) for text in rows.column("text")]
            columns = [pa.array(values, field.type) for values, field in zip(zip(*found), _SCHEMA)]
            yield pa.RecordBatch.from_arrays([rows.column("id"), *columns], ["id", *_SCHEMA.names])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the licence notices in its text.

    Words are runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII. ``n_base`` counts the places
    of the base phrases, ``first_word`` and ``last_word`` number the outermost ones (words from 0; NULL without any).
    ``base_labels`` and ``labels`` are distinct, sorted and comma-joined, and empty without a notice; ``labels`` also
    has those of further phrases and of tagged expressions. ``score`` rises from 0 to 1 with each label that is
    found. A NULL text counts as empty, and repeated rows are scanned each for itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_scanned, f"id {kind}, n_words long, n_base long, first_word long, last_word long, "
                                     "base_labels string, labels string, score double").withColumnRenamed("id", id_col)
