"""URL rules against a search through the whole list; all addresses are made up."""

import itertools
import random

import pytest

from marquee.llm.url_filter import RULES, judged_urls


def expected(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, path = (rest[:rest.index("/")], rest[rest.index("/"):]) if "/" in rest else (rest, "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_same_as_whole_list(spark):
    rng = random.Random(2)
    rules = [*RULES, ("a.net", "", "allow"), ("example.com", "/d", "allow"), ("com", "/de/x", "block"), ("a.net", "", "block")]
    hosts = ["net", "a.net", "Example.NET", "www.example.com", "badexample.com", "x.org", "ÉX.org", "", "a.net:80"]
    tails = ["", "/", "/en", "/en/", "/en/1", "/de/x", "/de", "/fr/?q=/en/", "#/fr/", "?a=://b/", "//en/", "/fr//"]
    urls = [f"{s}{h}{t}" for s, h, t in itertools.product(["http://", "://", "net/"], hosts, tails)] + [None, ""]
    rng.shuffle(urls)
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    got = {r.page_id: tuple(r)[1:] for r in judged_urls(pages, rules).collect()}
    assert got == {i: expected(u, rules) for i, u in enumerate(urls)}


def test_empty_table_and_too_many_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judged_urls(pages).count() == 0
    with pytest.raises(ValueError):
        judged_urls(pages, most_rules=3)
