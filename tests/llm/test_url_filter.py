"""Tests for URL rules and learned path templates. All hosts are synthetic test data."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from aeromart.llm.queries import URL_RULES, url_verdicts
from aeromart.llm.url_filter import Rule, filter_urls
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import stored_rows, table

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "spam": pa.bool_()})
NAMES = [first + second for first in "ghjkmn" for second in "pqrstuvwxy"]


def apply_reference_rules(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def assert_matches_rules(verdicts_df, rows):
    assert {verdict for (verdict,) in rows_of(verdicts_df, "verdict")} <= {
        "allow",
        "block",
    }
    actual = [(*row[:4], row[3] and row[4]) for row in rows_of(verdicts_df)]
    assert_same_rows(actual, [(key, *apply_reference_rules(url)) for key, url in rows])


def test_applies_rules_to_edge_case_urls(spark, either_size):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://notorg/x",
        ],
        *[
            "HTTP://WWW.Example.ORG/en/12?x#y",
            "http://example.org/EN/1",
            "http://example.org/es",
        ],
        *[
            "http://myexample.org/es/1",
            "http://a.com?/de/",
            "http://a.com:80/de/",
            "x://É.com/de/",
        ],
        *[
            "http://a.com/fr/\n://b.org/",
            "a://b://c.org/",
            "http://a.net" + "/x//" * 20_000,
        ],
    ]
    rows = [*enumerate(urls), (None, urls[7]), (7, urls[7])]
    assert_matches_rules(filter_urls(table(spark, rows, PAGES), URL_RULES), rows)


def test_templates_generalise_to_unlabelled_pages(spark, either_size):
    expected_by_pattern = {
        "a.test/u/{name}/ads/{number}": ("/u/*/ads/{n}", "block"),
        "a.test/u/{name}/posts/{number}": ("/u/*/posts/{n}", "allow"),
        "b.test/u/{name}/ads/{number}": ("/u/*/ads/{n}", "allow"),
    }
    cases = [
        (
            pattern.format(name=name, number=n),
            None if n % 2 else "block" in expected,
            expected,
        )
        for pattern, expected in expected_by_pattern.items()
        for n, name in enumerate(NAMES)
    ]
    # Each shop has too few labels to be blocked on its own. The help pages are unlabelled.
    cases += [
        (f"c.test/{shop}/{number}", number < 2 or None, ("/~/{n}", "block"))
        for shop in NAMES[:8]
        for number in range(6)
    ]
    cases += [
        (f"c.test/help/{number}", None, ("/help/{n}", "allow")) for number in range(6)
    ]
    cases += [("d.test/only", True, ("/*", "allow")), ("d.test", None, ("/", "allow"))]
    rows = [(key, f"http://{url}", spam) for key, (url, spam, _) in enumerate(cases)]
    verdicts_df = filter_urls(table(spark, rows, PAGES), is_bad=col("spam"))
    result = rows_of(verdicts_df, "page_id", "template", "verdict", "purity")
    assert [row[1:3] for row in result] == [case[2] for case in cases]
    assert result[0][3] == pytest.approx((30 + 1) / (30 + 4))


def test_distinguishes_spam_path_from_clean_sibling_at_any_depth(spark):
    prefixes = {"a.test": "/a/b/c", "b.test": "/x" * 300}
    cases = [
        (
            f"{host}{prefix}/{name}/{section}/{n}",
            n % 2,
            (f"{prefix}/*/{section}/{{n}}", verdict),
        )
        for host, prefix in prefixes.items()
        for section, verdict in (("ads", "block"), ("posts", "allow"))
        for n, name in enumerate(NAMES)
    ]
    rows = [
        (key, f"http://{url}", None if unlabelled else "block" in expected)
        for key, (url, unlabelled, expected) in enumerate(cases)
    ]
    verdicts_df = filter_urls(table(spark, rows, PAGES), is_bad=col("spam"))
    result = rows_of(verdicts_df, "page_id", "template", "verdict")
    assert [row[1:] for row in result] == [case[2] for case in cases]


def test_rules_propagate_to_sibling_urls_and_override_templates(spark):
    rules = [Rule("block", "a.test", "/item/1"), Rule("allow", "a.test", "/item/100")]
    pages_df = table(
        spark, [(key, f"http://a.test/item/{key}") for key in range(99, 140)], PAGES
    )
    result = rows_of(filter_urls(pages_df, rules), "page_id", "rule", "verdict")
    assert result[:2] == [(99, None, "block"), (100, "a.test/item/100", "allow")]


def test_empty_table(spark):
    assert rows_of(filter_urls(table(spark, [], PAGES), URL_RULES)) == []


def test_query_matches_reference_rules(spark, large_sample_dir):
    rows = stored_rows(large_sample_dir, "pages", "page_id", "url")
    assert_matches_rules(url_verdicts(spark, large_sample_dir), rows)
