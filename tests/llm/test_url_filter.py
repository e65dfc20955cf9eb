"""Tests that the token index selects the same URL rule as a brute-force scan of all rules."""

import itertools

from kassebog.llm.queries import SITE_RULES
from kassebog.llm.url_filter import RULE_SCHEMA, index_rules, apply_url_rules
from kassebog.session import create_local_df
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns


def run_url_filter(spark, urls, rules):
    pages_df = with_conflicting_columns(
        create_local_df(spark, list(enumerate(urls)), "page_id bigint, url string")
    )
    return (
        apply_url_rules(pages_df, create_local_df(spark, rules, RULE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )


def test_parses_host_and_path_and_selects_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a\n.net/\n": ("a\n.net", "/\n", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://Æ.com/a.net/://b.net/": ("Æ.com", "/a.net/://b.net/", None, "allow"),
        "http://org/fr/"
        + "a." * 90_000: ("org", "/fr/" + "a." * 90_000, "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, cases, [(*rule, None) for rule in SITE_RULES])
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == list(
        cases.values()
    )


def test_handles_wildcards_boundaries_priorities_ties_and_invalid_rules(spark):
    rules = [
        ("*^bets^*", "", "block", 0),
        ("track*.io", None, "block", 0),
        (None, "/*.exe", "block", 0),
        ("SAFE.io", "/", "allow", 5),
        ("tie.io", "/(a)", "allow", 0),
        ("tie.io", "/(a)", "block", 0),
        ("tie.io", "/(a)", "block", 0),
        ("io", "/", "maybe", 9),
        ("io", "/", None, 9),
    ]
    cases = {
        "s://free-bets.io": "block",
        "s://alphabets.io/bets": "allow",
        "s://a.tracker.io/x": "block",
        "s://racetrack.io/x": "allow",
        "s://a.io/b/setup.exe2": "block",
        "s://bets.safe.io/setup.exe": "allow",
        "s://tie.io/(a)b": "block",
        "s://tie.io/a": "allow",
    }
    assert [row.verdict for row in run_url_filter(spark, cases, rules)] == list(
        cases.values()
    )


def test_large_rule_set_matches_brute_force(spark):
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product("abc", repeat=n)
    ]
    host_paths = list(itertools.product(hosts, ["", "/", "/a", "/ab", "/a/b", "/b/a/"]))
    rules = [
        (*host_path, ("allow", "block")[n % 2], 0)
        for n, host_path in enumerate(host_paths[3::7])
    ]
    actual = run_url_filter(
        spark, [f"s://{host}{path}" for host, path in host_paths], rules
    )
    for (host, path), row in zip(host_paths, actual, strict=True):
        matching_rules = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for domain, path_prefix, verdict, _ in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, "allow", None)
        )[1:]


def test_indexes_rule_by_rarest_complete_token(spark):
    rules = [("shop.com", "/en/sale", "block", 0), ("*x*", "/y", "block", 0)]
    counts = [("*", 90), ("com", 80), ("shop", 7), ("/en", 30), ("/sale", 1)]
    token_counts_df = create_local_df(spark, counts, "token string, count int")
    index_df = index_rules(create_local_df(spark, rules, RULE_SCHEMA), token_counts_df)
    assert to_sorted_tuples(index_df.select("rule", "token")) == [
        ("*x*/y", "*"),
        ("shop.com/en/sale", "shop"),
    ]


def test_handles_empty_inputs_and_duplicate_pages(spark):
    assert run_url_filter(spark, [], [("net", "/", "block", 0)]) == []
    pages_df = create_local_df(
        spark, [(None, "s://a.net/")] * 2, "page_id bigint, url string"
    )
    result_df = apply_url_rules(
        pages_df, create_local_df(spark, [], RULE_SCHEMA), default="block"
    )
    assert (
        to_sorted_tuples(result_df) == [(None, "a.net", "/", None, None, "block")] * 2
    )
