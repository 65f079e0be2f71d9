"""Test the URL rule index against brute-force matching. All URLs are synthetic."""

import random
import re

import pyarrow as pa

from sanmetrics.llm.queries import SITE_RULES
from sanmetrics.llm.url_rules import index_rules, classify_urls, create_rules_df
from tests.llm.rows import collect_by_id, get_physical_plan, table

PAGE_OPTIONS = {"columns": ("page_id", "url")}


def matches_rule(rule, host, path_and_query):
    wildcards = {"*": ".*", "^": "(?:[^a-zA-Z0-9]|^|$)"}
    regex = "".join(
        wildcards.get(char, re.escape(char)) for char in rule.removeprefix("||")
    )
    if not rule.startswith("||"):
        return re.search(regex, host + path_and_query, re.IGNORECASE)
    labels = host.split(".")
    return any(
        re.match(regex, ".".join(labels[n:]) + path_and_query)
        for n in range(len(labels))
    )


def test_site_rules(spark):
    long_path = "/de/" + "y" * 100_000
    cases = {
        "https://A.Example.ORG/es/1?q#f": (
            "a.example.org",
            "/es/1",
            "||example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "||example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "||org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "||org/", "allow"),
        "http://org/": ("org", "/", "||org/", "allow"),
        "http://a.org": ("a.org", "", None, "unsure"),
        "http://a.org:80/": ("a.org:80", "/", None, "unsure"),
        "http://a.net?b.org/": ("a.net", "", None, "unsure"),
        "http://É.net/x://b.com/de/": ("É.net", "/x://b.com/de/", None, "unsure"),
        f"x://a\n.com{long_path}": ("a\n.com", long_path, "||com/de/", "block"),
        "a.com/de/": ("", "", None, "unsure"),
        "": ("", "", None, "unsure"),
        None: ("", "", None, "unsure"),
    }
    pages = table(spark, list(enumerate(cases)), **PAGE_OPTIONS)
    classified = classify_urls(pages, create_rules_df(spark, SITE_RULES), "unsure")
    assert [
        row[1:] for _, row in sorted(collect_by_id(classified, "page_id").items())
    ] == list(cases.values())
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(classified)
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def join_random_words(separators, n_words):
        words = ["ad", "ads", "bad", "x", "x1"]
        parts = [rng.choice(words) + rng.choice(separators) for _ in range(n_words)]
        return "".join(parts)[: rng.choice([-1, None])]

    urls = [
        (
            join_random_words(".", 2) + "com",
            "/" + join_random_words("/-?=", 3).replace("b", "B"),
        )
        for _ in range(300)
    ]
    rules = [
        rng.choice(["", "^", "/"]) + join_random_words("/*^-.", rng.randint(2, 4))
        for _ in range(150)
    ]
    rules += [
        f"||{join_random_words('.', 1)}com/{join_random_words('/*^', rng.randint(1, 2))}"
        for _ in range(20)
    ]
    actions = {rule: rng.choice(["allow", "block"]) for rule in rules}
    pages = table(
        spark,
        [(n, "http://" + "".join(url)) for n, url in enumerate(urls)],
        **PAGE_OPTIONS,
    )
    rows_by_id = collect_by_id(
        classify_urls(pages, create_rules_df(spark, actions)), "page_id"
    )

    def precedence(rule):
        return rule.startswith("||"), len(rule), actions[rule] == "block", rule

    matches_per_url = [
        [rule for rule in rules if matches_rule(rule, *url)] for url in urls
    ]
    expected = [
        max(matches, key=precedence, default=None) for matches in matches_per_url
    ]
    assert len(set(expected)) > 20
    assert [rows_by_id[n].rule for n in range(300)] == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = create_rules_df(
        spark, dict.fromkeys(["||example.org/en/1", "/en/*/org/", "part*"], "block")
    )
    tokens = [[token] for token in ["example"] * 5 + ["org"] * 2 + ["en"] * 3]
    index = index_rules(rules, spark.createDataFrame(tokens, "token string"))
    token_by_rule = {row.rule: row.token for row in index.collect()}
    assert token_by_rule == {
        "||example.org/en/1": "org",
        "/en/*/org/": "org",
        "part*": "",
    }


def test_classify_urls_handles_null_duplicate_and_empty_inputs(spark):
    pages = table(
        spark,
        [(1, "x://a/"), (1, "x://a/"), (1, "x://b/"), (None, "x://a/")],
        **PAGE_OPTIONS,
    )
    rows = [
        ("||a/", "allow"),
        ("||a/", "block"),
        ("||a/", "block"),
        (None, "block"),
        ("b", None),
    ]
    rules = table(
        spark, [*rows, ("", "block")], ("rule", "action"), (pa.string(), pa.string())
    )
    verdicts = [row.verdict for row in classify_urls(pages, rules).collect()]
    assert sorted(verdicts) == ["allow"] + ["block"] * 3
    assert (
        classify_urls(pages, create_rules_df(spark, {}))
        .where("verdict = 'allow'")
        .count()
        == 4
    )
    assert classify_urls(table(spark, [], **PAGE_OPTIONS), rules).count() == 0
