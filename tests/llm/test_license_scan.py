"""Licence notices against a plain search; all texts are made up."""

import random
import re

from marquee.llm.license_scan import license_notices, postfix, strictest_terms

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def expected(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))


def test_same_as_plain_search(spark):
    rng = random.Random(8)
    parts = ["CC", "by", "cc by", "CC-BY cc_by", "General  Public\nLicense", "license", "all rights reserved.", "Éé", "É", "ccé by", "42", "_", "İ"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(200)] + [None, "", "cc by cc by"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    got = license_notices(docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: expected(t) for i, t in enumerate(texts)}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)
    assert all((r.score > 0) == (r.labels != "") for r in got)


def test_tagged_expression(spark):
    docs = spark.createDataFrame([(1, "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND MPL-2.0\ncode")], "doc_id int, text string")
    assert license_notices(docs).first().labels == "gpl-3.0-only,mit,mpl-2.0,weak-copyleft"


def test_expressions():
    assert postfix("MIT OR GPL-2.0 AND BSD-3-Clause") == ["mit", "gpl-2.0", "bsd-3-clause", "and", "or"]
    assert postfix("GPL-2.0 WITH Classpath-exception-2.0 */") == ["gpl-2.0", "classpath-exception-2.0", "with"]
    assert [postfix(x) for x in ("", "AND MIT", "MIT OR", "(MIT", "()")] == [None] * 5
    assert strictest_terms("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl-2.0"}, 2)
    assert strictest_terms("MIT OR GPL-3.0") == ({"mit", "gpl-3.0"}, 1)
    assert strictest_terms("MIT AND GPL-3.0") == ({"mit", "gpl-3.0"}, 3)


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_tags_in_one_text_are_read_once():
    from time import perf_counter

    from marquee.llm.license_scan import _automaton, scan
    tags = "".join(f"// SPDX-License-Identifier: MIT OR LicenseRef-part{i}\nint x{i};\n" for i in range(20_000))
    start = perf_counter()
    found = scan(tags, _automaton())
    assert perf_counter() - start < 5 and "mit" in found[5].split(",")
