import random
import re
from fnmatch import fnmatchcase

from codeweft.llm import queries, queries_sql
from codeweft.llm.urls import index_rules, classify_urls, create_rule_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_sorted,
    table,
    with_extra_columns,
)
from tests.support import to_multiset, get_physical_plan, to_sorted_rows, run_sql

PAGES = "page_id long, url string"
RULES = "rule string, verdict string, priority int"


def classify_url_reference(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = []
    for rule, verdict, priority in rules:
        host_pattern, slash, path_pattern = rule.replace("[", "[[]").partition("/")
        host_matches = any(
            fnmatchcase(host, prefix + host_pattern.lower()) for prefix in ("", "*.")
        )
        if host_matches and fnmatchcase(path, f"{slash}{path_pattern}*"):
            matching_rules.append((priority, len(rule), verdict, rule))
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_classifies_example_urls(spark):
    expected = {
        "https://Blog.EXAMPLE.org/es/1?x": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1"),
        "http://example.org/en/21": ("example.org", "/en/21", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://example.org?next=/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://a.net/x.com/de/": ("a.net", "/x.com/de/", None),
        "x://É.com/de/\n://b#c": ("É.com", "/de/\n://b", "com/de/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rules = create_rule_table(
        spark, [(*rule, 0) for rule in queries.SITE_RULES.items()]
    )
    classified_df = classify_urls(table(spark, PAGES, enumerate(expected)), rules)
    assert {
        row[0]: row[1:]
        for row in to_sorted_rows(classified_df, "url", "host", "path", "rule")
    } == expected
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_physical_plan(classified_df)
    )


def test_indexed_lookup_matches_brute_force(spark, many_partitions):
    rng = random.Random(1)

    def generate_host_and_path(parts: list[str]) -> str:
        host = ".".join(rng.choices(parts, k=rng.randint(1, 3)))
        return "/".join([host, *rng.choices([*parts, ""], k=rng.randint(0, 2))])

    parts = ["a", "ab", "a-b", "B", "c+(1)", "[x]"]
    urls = [f"http://{generate_host_and_path(parts)}" for _ in range(600)] + [
        "http://a/" + "ab/" * 100_000
    ]
    urls += [urls[0]] * 300 + [None, "a"]
    rules = [
        (
            generate_host_and_path([*parts, "*", "a*", "*b"]),
            rng.choice(["allow", "block"]),
            rng.randint(0, 1),
        )
        for _ in range(150)
    ]
    invalid_rules = [(None, "block", 9), ("*", None, 9)]
    pages = with_extra_columns(table(spark, PAGES, enumerate(urls)), "host", "Verdict")
    rows = collect_sorted(
        classify_urls(pages, table(spark, RULES, rules * 2 + invalid_rules)), "page_id"
    )
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        classify_url_reference(url, rules) for url in urls
    ]
    assert len({row["rule"] for row in rows}) > 20
    assert_extra_columns_preserved(rows)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    probes = table(
        spark, "token string", zip(["com"] * 5 + ["shop"] * 2 + ["cart"] * 3)
    )
    rules = create_rule_table(
        spark, [(rule, "block", 0) for rule in ("shop.com/cart/x", "s*.com", "*x")]
    )
    assert to_sorted_rows(index_rules(rules, probes), "rule", "token") == [
        ("*x", ""),
        ("s*.com", "com"),
        ("shop.com/cart/x", "shop"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        table(spark, PAGES, []), create_rule_table(spark, [("*", "block", 0)])
    ).isEmpty()
    classified_df = classify_urls(
        table(spark, PAGES, [(None, "x://a/")]), table(spark, RULES, []), "block"
    )
    assert to_sorted_rows(classified_df, "rule", "verdict") == [(None, "block")]


def test_url_verdicts_match_sql_on_sample_data(spark, sample):
    expected = run_sql(sample, queries_sql.URL_VERDICTS)
    assert to_multiset(queries.url_verdicts(spark, sample)) == to_multiset(expected)
