"""Test URL allow/block verdicts against a brute-force evaluation of every rule."""

import random

import pytest

from tests.builders import make_df, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, read_stored_rows
from tillroll.llm import queries
from tillroll.llm.url_rules import judge_urls

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/#top",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://É.org/\n\U0010ffff",
    "a://example.org/en/1?next=b://com/de/",
    "http://example.org/en/1" + "x" * 100_000,
]


def apply_url_rules(spark, urls, rules):
    rows = [(None if n % 9 == 0 else n // 2, url) for n, url in enumerate(urls)]
    pages_df = documents(spark, rows, "page_id int, url string")
    return judge_urls(
        pages_df, make_df(spark, rules, "verdict string, host string, path string")
    )


def assert_verdicts(result_df, urls, rules):
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert to_multiset(actual) == to_multiset(
        (url, *brute_force.evaluate_url(url, rules)) for url in urls
    )


def test_deeply_nested_and_tied_rules_match_brute_force(large_scale):
    rng = random.Random(0)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "b"], k=rng.randint(1, max_length))
        return ".".join(labels), "/" + "".join(
            rng.choices("x/é", k=rng.randint(0, max_length))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ] + list(queries.URL_POLICY)
    urls = (
        ["http://" + "".join(generate_host_and_path(5)) for _ in range(1000)]
        + ["http://a.b/x"] * 500
        + EDGE_CASE_URLS
    )
    result_df = apply_url_rules(large_scale, urls, rules)
    assert_verdicts(result_df, urls, rules)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_invalid_rules_are_ignored_and_null_path_matches_any_path(spark):
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", "/"),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    assert_verdicts(
        apply_url_rules(
            spark, EDGE_CASE_URLS, [*invalid_rules, ("block", "ORG", None)]
        ),
        EDGE_CASE_URLS,
        [("block", "org", "")],
    )


@pytest.mark.parametrize(
    ("urls", "rules"),
    [([], queries.URL_POLICY), (EDGE_CASE_URLS, [])],
    ids=["no pages", "no rules"],
)
def test_handles_empty_pages_or_rules(spark, urls, rules):
    assert_verdicts(apply_url_rules(spark, urls, rules), urls, rules)


def test_query_matches_brute_force(spark, data_root):
    pages = read_stored_rows(data_root / "sf0.01", "pages", "page_id", "url")
    expected = [
        (page_id, *brute_force.evaluate_url(url, queries.URL_POLICY))
        for page_id, url in pages
    ]
    assert to_multiset(
        queries.url_verdicts(spark, str(data_root / "sf0.01")).collect()
    ) == to_multiset(expected)
