"""Verdicts against a check of every rule, with nested rules and odd urls."""

import random
import re
import string

import pytest

from tillcast.llm import url_rules as ur
from tillcast.llm.jobs import URL_RULES

RULES = [*URL_RULES, ("example.net", "/en/a", "block"), ("m.example.net", "/en", "block"), ("t", "", "block"), ("a.net", "/e", "block"), ("a.net", "/e", "allow"), (None, "/", "block")]


def brute(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    fits = [(len(a + b), len(a), a + b, v) for a, b, v in RULES if a is not None and (host == a or host.endswith("." + a)) and path.startswith(b)]
    best = max(fits, key=lambda f: (f[0], f[1], f[2] == "", f[3] != "allow" and -1)) if fits else (0, 0, None, "allow")
    return host, path, best[2], min(v for *_, rule, v in fits if rule == best[2]) if fits else "allow"


@pytest.mark.parametrize("group", [256, 4])
def test_verdicts_equal_checking_every_rule(spark, monkeypatch, group):
    monkeypatch.setattr(ur, "URLS_PER_GROUP", group)
    rng = random.Random(1)
    urls = [None, "", "x", "://", "http://", "http:///en/", "HTTP://Example.NET", "http://example.net/en/#a", "http://example.net?/en/", "a://b://example.net/en/", "http://É.net/\n/x"]
    hosts = ["net", "example.net", "m.example.net", "x.m.example.net", "notexample.net", "example.com", "a.org", "t", "a.t", "example.net:80", "a.net", ".net", "net."]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/ab', '/en', '/e', '/de/x', '/fr/y?z', '/EN/'])}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in ur.judge_urls(pages, ur.rule_table(spark, RULES)).collect()}
    assert found == {i: brute(u) for i, u in enumerate(urls)}


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "mine", "k")] * 3, "page_id long, url string, rule string, key string")
    rules = ur.rule_table(spark, RULES)
    found = ur.judge_urls(pages, rules)
    assert found.columns == ["page_id", "url", "key", "host", "path", "rule", "verdict"] and found.count() == 3
    assert ur.judge_urls(pages.limit(0), rules).count() == 0
    assert ur.judge_urls(pages, rules.limit(0)).first()["verdict"] == "allow"
