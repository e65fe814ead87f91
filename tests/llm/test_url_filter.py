import itertools
import random
import re

import pytest

from tests.llm.corpus import ascii_lower, create_test_df, sorted_tuples
from tidepanel.llm.queries import URL_RULES
from tidepanel.llm.url_filter import apply_url_rules
from tidepanel.scaling.tasks import create_local_dataframe


def run_url_filter(spark, pages, rules, **options):
    rules_df = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return apply_url_rules(
        create_test_df(spark, pages, "page_id long, url string"), rules_df, **options
    ).collect()


def brute_force_verdict(url, rules, default):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_example_urls_match_expected_rules(spark):
    # These URLs are synthetic.
    cases = {
        "https://WWW.Example.ORG/en/123?x=/": (
            "www.example.org",
            "/en/123",
            "example.org/en/1",
        ),
        "http://example.org/en/2#/es/": ("example.org", "/en/2", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "x://É.com/de/" + "p" * 10**5: ("É.com", "/de/" + "p" * 10**5, "com/de/"),
        "://com/de/://org/": ("com", "/de/://org/", "com/de/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES} | {
        None: "allow"
    }
    expected = [
        (n, *fields, verdicts[fields[2]]) for n, fields in enumerate(cases.values())
    ]
    assert sorted(run_url_filter(spark, enumerate(cases), URL_RULES)) == expected


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_large_rule_set_matches_brute_force_despite_prefix_collisions(
    spark, tiny_tasks, prefix_bytes
):
    rng = random.Random(4)
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product("abc", repeat=n)
    ]
    paths = [
        "/" + "".join(parts)
        for n in range(4)
        for parts in itertools.product("xy/", repeat=n)
    ]
    rules = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [(n, f"http://{rng.choice(hosts)}{rng.choice(paths)}") for n in range(300)]
    pages += [(n, pages[0][1]) for n in range(300, 450)] + [
        pages[1],
        (None, pages[2][1]),
    ]
    result = run_url_filter(
        spark, pages, rules, default="block", prefix_bytes=prefix_bytes
    )
    assert sorted_tuples(result) == sorted_tuples(
        (n, *brute_force_verdict(url, rules, "block")) for n, url in pages
    )


def test_handles_incomplete_and_invalid_rules(spark):
    rules = [
        ("A.b", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("c", "/", "maybe"),
    ]
    result = run_url_filter(
        spark, [(1, "http://a.b"), (2, "http://c/"), (3, None)], rules
    )
    assert [row[3:] for row in sorted(result)] == [
        ("a.b", "block"),
        *[(None, "allow")] * 2,
    ]


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, [(1, "http://a/b")], []) == [
        (1, "a", "/b", None, "allow")
    ]
