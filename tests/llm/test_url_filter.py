"""Addresses, rules and the model that judges what no rule names. All addresses are made up."""

from __future__ import annotations

from shiftbook.llm.url_filter import judge_addresses

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def judged(spark, addresses, rules=RULES, **options):
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id BIGINT, url STRING")
    return {r["page_id"]: r for r in judge_addresses(pages, rules, **options).collect()}


def test_the_longest_fitting_rule_decides(spark):
    cases = [
        ("https://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://example.net?q=/en/", "example.net", "", None),
        ("x://y.org/fr/://example.net/en/", "y.org", "/fr/://example.net/en/", "org/fr/"),
        ("http://www.example.com/de/a#b", "www.example.com", "/de/a", "example.com/de/"),
        ("example.net/en/", "", "", None),
        ("http:///en/", "", "/en/", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    found = judged(spark, [c[0] for c in cases])
    for k, (_, host, path, rule) in enumerate(cases):
        assert (found[k]["host"], found[k]["path"], found[k]["rule"]) == (host, path, rule)
        assert found[k]["verdict"] in ("allow", "block")
        if rule:
            assert found[k]["verdict"] == dict((r, v) for v, r in RULES)[rule]


def test_learns_what_blocked_addresses_look_like(spark):
    # Made-up spam has many digits and parameters; made-up articles have neither.
    spam = [f"http://x{k}9{k * 7919}.{{}}/p{k * 31}?a={k}&b={k * 3}&c=1" for k in range(120)]
    articles = [f"http://news{'abcdefgh'[k % 8]}.{{}}/story/{'abcdefgh'[k % 7] * 6}" for k in range(120)]
    known = [u.format("bad.example") for u in spam] + [u.format("good.example") for u in articles]
    new = [u.format("new.example") for u in spam + articles]
    rules = [("block", "bad.example/"), ("allow", "good.example/")]
    found = judged(spark, known + new, rules)
    right = sum(
        (found[len(known) + k]["verdict"] == "block") == (k < len(spam)) for k in range(len(new))
    )
    assert right >= 0.9 * len(new)


def test_nothing_to_learn_allows_the_rest(spark):
    found = judged(spark, ["http://a.net/", "http://a.org/", "http://a.org/"], [("block", "net/")])
    assert [found[k]["verdict"] for k in range(3)] == ["block", "allow", "allow"]
    assert judged(spark, [], []) == {}
    assert judged(spark, ["http://a.net/"], [])[0]["verdict"] == "allow"


def test_other_columns_do_not_clash(spark):
    pages = spark.sql(
        "SELECT 1L AS page_id, 'http://a.net/' AS url, 'x' AS host, 2 AS label, 3 AS features, 4 AS rule"
    )
    assert judge_addresses(pages, RULES).collect()[0].asDict() == {
        "page_id": 1, "host": "a.net", "path": "/", "rule": "net/", "verdict": "block",
    }


def test_very_long_addresses(spark):
    found = judged(spark, ["http://a.net/" + "b1/" * 100_000, "http://b.org/fr/", "http://c.com/" + "é" * 50_000])
    assert found[0]["rule"] == "net/" and found[1]["rule"] == "org/fr/" and found[2]["rule"] is None
