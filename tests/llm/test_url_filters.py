"""Test that the broadcast trie and its join fallback agree with brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import cluttered
from tests.support import assert_matches_sql, collect_sorted
from tests.test_plans import explain_plan
from yieldframe.llm import url_filters
from yieldframe.llm.jobs import URL_RULES, url_verdicts
from yieldframe.llm.jobs_sql import URL_VERDICTS
from yieldframe.llm.url_filters import UrlFilter
from yieldframe.runtime import create_small_df


@pytest.fixture(params=[url_filters.TRIE_BYTES, -1], ids=["broadcast", "joined"])
def judge(request, spark, monkeypatch):
    monkeypatch.setattr(url_filters, "TRIE_BYTES", request.param)

    def apply_rules(pages, rules, url_filter: UrlFilter = UrlFilter()) -> list[tuple]:
        rules_df = create_small_df(spark, rules, "rule string, verdict string")
        return collect_sorted(
            url_filter.judge(
                *map(
                    cluttered,
                    (
                        create_small_df(spark, pages, "page_id int, url string"),
                        rules_df,
                    ),
                )
            )
        )

    return apply_rules


def brute_force_verdict(url: str, rules: list[tuple[str, str]]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.encode().lower().decode()
    matches = [(-1, 0, "allow", None)]
    for rule, verdict in rules:
        domain = rule.partition("/")[0]
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(
            rule[len(domain) :]
        ):
            matches.append((len(rule), len(domain), verdict, rule))
    *_, verdict, rule = max(matches)
    return host, path, rule, verdict


def test_verdicts_match_brute_force_on_random_rules(judge):
    rng = random.Random(1)

    def generate_address(max_labels: int) -> str:
        host = ".".join(
            rng.choices(
                ["a", "b", "ab", "é", ""], [4, 4, 2, 1, 1], k=rng.randint(0, max_labels)
            )
        )
        return host + "".join(
            rng.choices(
                ["/", "/a", "/ab", "/b.a", "/😀"], k=rng.randint(0 if host else 2, 3)
            )
        )

    rules = [(generate_address(3), rng.choice(["allow", "block"])) for _ in range(120)]
    urls = [
        f"http://{generate_address(5)}{rng.choice(['', '?a/b', '#/a'])}"
        for _ in range(2000)
    ]
    expected = [
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert len({row[3] for row in expected}) > 50 and any(
        row[3] is None for row in expected
    )
    assert judge(enumerate(urls), rules) == expected


def test_parses_and_classifies_example_urls(judge):
    cases = {
        "https://WWW.Example.org/en/15?to=://x.com/de/": (
            "www.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://example.org/es": ("example.org", "/es", "org/", "allow"),
        "https://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "https://example.org#/es/": ("example.org", "", None, "allow"),
        "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
    }
    assert [row[1:] for row in judge(enumerate(cases), URL_RULES.items())] == list(
        cases.values()
    )


def test_ties_prefer_longer_host_then_block(judge):
    rules = [
        ("org/xy", "block"),
        ("A.org/", "allow"),
        ("net", "allow"),
        ("NET", "block"),
        ("net", "allow"),
    ]
    actual = judge(enumerate(["x://a.org/xy", "x://a.net"]), rules)
    assert [row[3:] for row in actual] == [("a.org/", "allow"), ("net", "block")]


def test_bare_hosts_with_default_block(judge):
    urls = [
        "x://good.org@user:8@Bad.org.:8080/",
        "x://bad.org@good.org/",
        "x://good.org.evil.net/",
    ]
    actual = judge(
        enumerate(urls), [("good.org", "allow")], UrlFilter("block", bare_hosts=True)
    )
    assert {row[1]: row[4] for row in actual} == {
        "bad.org": "block",
        "good.org": "allow",
        "good.org.evil.net": "block",
    }


def test_edge_case_rows_empty_inputs_and_invalid_verdicts(judge):
    host = "a." * 500 + "com"
    path = "/de/" + "x/" * 20_000
    pages = [(1, None), (2, ""), *[(3, f"x://{host}{path}")] * 2, (None, "x://com/de/")]
    assert judge(pages, [("com/de/", "block"), (None, "block"), ("", "block")]) == [
        (None, "com", "/de/", "com/de/", "block"),
        *[(page_id, "", "", None, "allow") for page_id in (1, 2)],
        *[(3, host, path, "com/de/", "block")] * 2,
    ]
    assert (
        judge(pages[-1:], []) == [(None, "com", "/de/", None, "allow")]
        and judge([], URL_RULES.items()) == []
    )
    for verdict in ("deny", None):
        with pytest.raises(ValueError, match="verdict"):
            judge(pages, [("com", verdict)])


def test_url_verdicts_avoids_shuffle_and_prunes_html_column(spark, small_data):
    verdicts_df = url_verdicts(spark, small_data)
    assert (
        not re.search("Exchange|html", explain_plan(verdicts_df))
        and explain_plan(verdicts_df).count("ArrowEvalPython") == 1
    )
    assert_matches_sql(verdicts_df, URL_VERDICTS, small_data)
