"""Allow and block lists for URLs.

The rules form a trie over reversed host labels and then path segments, so one walk from the top-level
domain down meets every rule that fits a URL. The trie is broadcast; its size is that of the rule list, which
is checked against a limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

_HOSTS, _PATHS, _RULES = 0, 1, 2


def _node() -> tuple[dict, dict, list]:
    """Longer hosts, longer paths, and the rules that end here: (start of the next segment, rule, verdict)."""
    return {}, {}, []


def rule_trie(rules: Iterable[tuple[str, str, str]]) -> tuple:
    root = _node()
    for host, path, verdict in rules:
        node, (*segments, start) = root, path.split("/")
        for label in reversed(host.split(".")):
            node = node[_HOSTS].setdefault(label, _node())
        for segment in segments:
            node = node[_PATHS].setdefault(segment, _node())
        node[_RULES].append((start, host + path, verdict))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host follows the first ``://``, with A-Z lower-cased; both are empty without one."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def best_rule(trie: tuple, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest rule that fits; between equal ones, ``block`` wins."""
    best, node = None, trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node[_HOSTS].get(label)
        if node is None:
            break
        below = node
        for segment in segments:
            for start, rule, verdict in below[_RULES]:
                if segment.startswith(start):
                    best = max(best or (-1,), (len(rule), verdict == "block", rule, verdict))
            below = below[_PATHS].get(segment)
            if below is None:
                break
    return best and best[2:]


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, otherwise: str = "allow",
                id_col: str = "page_id", url_col: str = "url", most_rules: int = 1_000_000) -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the ``rule`` that fits best and its ``verdict``.

    A rule fits its host and all subdomains where the URL's path starts with the rule's. The longest rule
    wins; without any, ``rule`` is NULL and the verdict is ``otherwise``. A NULL URL, or one without ``://``, has an
    empty host and path, which no rule fits. More than ``most_rules`` rules are refused, as every
    executor holds them all.
    """
    if len(rules) > most_rules:
        raise ValueError(f"{len(rules)} rules exceed the limit of {most_rules}")
    shared = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            found = [best_rule(trie, host, path) or (None, otherwise) for host, path in parts]
            columns = [pa.array(values, pa.string()) for values in (
                [h for h, _ in parts], [p for _, p in parts], [r for r, _ in found], [v for _, v in found])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    kind = pages.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed(
        "id", id_col)
