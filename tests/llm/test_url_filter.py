"""The wildcard automaton against regular expressions, and the site rules."""

import random
import re

from textlake.llm.url_filter import GlobSet, blocking_wildcards, filter_urls


def test_automaton_matches_regular_expressions():
    rng = random.Random(1)
    patterns = ["".join(rng.choice(["a", "b", "/", "*", "**", "é"]) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/é") for _ in range(rng.randint(0, 12))) for _ in range(400)]
    found = GlobSet(patterns).matches([t.encode() for t in texts])
    for k, pattern in enumerate(patterns):
        runs = re.sub(r"\*+", lambda m: "\0" if len(m[0]) == 1 else "\1", pattern)
        regex = re.compile(re.escape(runs).replace("\0", "[^/]*").replace("\\\x00", "[^/]*").replace("\1", ".*").replace("\\\x01", ".*"), re.S)
        assert [bool(x) for x in found[:, k]] == [bool(regex.fullmatch(t)) for t in texts], pattern


def test_site_rules(spark):
    # Addresses made up for the test.
    cases = {
        "http://a.example.com/fr/1?x=/en/": ("a.example.com", "/fr/1", "com/", "allow"),
        "https://Blog.EXAMPLE.com/en/5#top": ("blog.example.com", "/en/5", "example.com/en/", "block"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://planet/es/": ("planet", "/es/", None, "allow"),
        "http://my-spam-site.org/a/b": ("my-spam-site.org", "/a/b", None, "block"),
        "http://a.org/x.com/": ("a.org", "/x.com/", None, "allow"),
        "http://com": ("com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://" + "a" * 9000 + ".com/": ("a" * 9000 + ".com", "/", "com/", "allow"),
    }
    rows = [(i, url, "old") for i, url in enumerate(cases)]
    got = filter_urls(spark.createDataFrame(rows, "page_id int, url string, host string")).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == cases
    assert filter_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0


def test_default_wildcards(spark):
    # Addresses made up for the test.
    cases = {
        "http://best-casino.org": "block", "http://best-casino.org/a/b": "block", "http://a.org/casino": "allow",
        "http://a.org/login": "block", "http://a.org/shop/cart/3?x=1": "block", "http://a.org/user/login#top": "block", "http://a.org/login-help": "allow",
        "http://a.org/search/": "block", "http://search.a.org/": "allow", "http://a.org/research/": "allow",
        "http://a.org/img/1.JPG?w=3": "block", "http://a.org/1.png": "block", "http://a.org/png": "allow", "http://a.js/": "allow", "http://a.org/1.html": "allow",
        "http://login.example.com/login": "allow",  # a site rule comes first
    }
    got = filter_urls(spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")).collect()
    assert {r["url"]: r["verdict"] for r in got} == cases


def test_hundreds_of_wildcards_and_repeated_rows(spark):
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))
    hosts, segments, types = ({word(n) for _ in range(90)} for n in (5, 4, 4))
    wildcards = blocking_wildcards(sorted(hosts), sorted(segments), sorted(types))
    assert len(wildcards) > 400
    urls = [f"http://{word(7)}.org/{word(4)}/{word(4)}.{word(4)}" for _ in range(300)] * 2
    got = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), wildcards=wildcards).collect()

    def blocked(url):
        host, *path = url.removeprefix("http://").split("/")
        return any(w in host for w in hosts) or any(s in segments for s in path) or path[-1].split(".")[-1] in types

    assert len(got) == len(urls)
    assert [r["verdict"] == "block" for r in sorted(got, key=lambda r: r["page_id"])] == [blocked(u) for u in urls]
    assert 0 < sum(map(blocked, urls)) < len(urls)
