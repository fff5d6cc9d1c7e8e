"""Test indexed URL rule matching against a brute-force check of every rule on every URL."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from gatewind.llm.queries import SITE_RULES
from gatewind.llm.url_rules import (
    ALLOW,
    BLOCK,
    default_patterns,
    host_pattern,
    path_pattern,
    rule_table,
    site_rule,
    site_rule_table,
)
from gatewind.llm.urls import index_rules, apply_url_rules
from gatewind.operators import hints
from tests.llm.corpora import read_shared_rows, with_clashing_columns
from tests.support import assert_same_rows, create_df, values


# All URLs in this module are synthetic test data.
def pages(spark, rows):
    return with_clashing_columns(create_df(spark, "page_id long, url string", rows))


def brute_force_url_filter(page_id, url, sites):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(site), verdict, site)
        for verdict, site in sites
        for domain, slash, path_prefix in [site.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    _, verdict, site = max(matching_rules, default=(0, ALLOW, None))
    return page_id, host, path, site, verdict, None


@pytest.fixture(params=["short list", "table too long to broadcast"])
def compile_sites(spark, request, monkeypatch):
    if request.param == "short list":
        return lambda sites: rule_table(spark, [site_rule(*site) for site in sites])
    monkeypatch.setattr(hints, "BROADCAST_ROW_LIMIT", 0)
    blank_sites = [(BLOCK, None), (BLOCK, "")]
    return lambda sites: site_rule_table(
        create_df(spark, "verdict string, site string", sites * 2 + blank_sites)
    )


def test_longest_matching_site_rule_takes_precedence(spark, compile_sites):
    rng = random.Random(0)
    sites = [
        *SITE_RULES,
        (BLOCK, "a.org/e"),
        (ALLOW, "a.org/en-"),
        (BLOCK, "é.org/"),
        (ALLOW, "é.org/"),
        (BLOCK, "b.a.org"),
    ]
    sites.append((BLOCK, "a.org/c++(\\E$"))
    hosts = [
        "com",
        "example.com",
        "WWW.Example.COM",
        "badexample.com",
        "example.com:80",
        "example.com.org",
        "x.net",
        "net",
    ]
    hosts += ["a.org", "b.a.org", "é.org", "É.org", "", "example.com\n"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/x?q=/fr/",
        "?/en/",
        "#/es/",
        "/es/a#b",
        "/fr/",
        "/x/en/",
        "/en-gb",
    ]
    urls = [
        f"{rng.choice(['http', 'x', ''])}://{host}{path}"
        for host in hosts
        for path in paths
    ]
    urls += ["http://a.org/c++(\\E$/x", "http://a.org/cc(", "http://a-org/e"]
    urls += [
        None,
        "",
        "example.com/en/",
        "a?b://x.net/es/://y",
        f"https://x.net/fr/{'long/' * 40_000}",
    ]
    rows = read_shared_rows("pages", "page_id", "url") + list(enumerate(urls, 500))
    rows += [
        (None, "http://x.net/es/"),
        (None, None),
        (9, "http://x.net/fr/"),
        (9, "http://x.net/fr/"),
    ]
    verdicts_df = apply_url_rules(pages(spark, rows), compile_sites(sites))
    assert_same_rows(verdicts_df, [brute_force_url_filter(*row, sites) for row in rows])


def test_falls_back_to_patterns_when_no_site_rule_matches(spark):
    rules = [
        site_rule(ALLOW, "com/"),
        *default_patterns(),
        host_pattern(BLOCK, "*track*"),
        path_pattern(BLOCK, "/ad*.gif"),
    ]
    expected = {
        "http://free-bets.example.com/": (ALLOW, "host:bets"),
        "http://free-bets.example.org/": (BLOCK, "host:bets"),
        "http://alphabets.example.org/bets": (ALLOW, None),
        "http://mytracker.example.org/": (BLOCK, "host:*track*"),
        "http://example.org/x/ADVERT1.GIF": (BLOCK, "path:/ad*.gif"),
        "http://example.org/x/advert.gifts": (ALLOW, None),
    }
    verdicts_df = apply_url_rules(
        pages(spark, enumerate(expected)), rule_table(spark, rules)
    )
    assert [
        row[1:] for row in values(verdicts_df, "page_id", "verdict", "pattern")
    ] == list(expected.values())


def test_rule_is_indexed_by_rarest_token(spark):
    tokens_df = create_df(
        spark, "token string", [("com",)] * 3 + [("example",)] * 2 + [("en",)]
    )
    rules_df = rule_table(
        spark,
        [
            site_rule(BLOCK, site)
            for site in ("example.com/en/", "example.com/en", "new.com/")
        ],
    )
    assert dict(values(index_rules(rules_df, tokens_df), "name", "token")) == {
        "example.com/en/": "en",
        "example.com/en": "example",
        "new.com/": "new",
    }


def test_site_rule_table_rejects_unknown_verdict(spark):
    with pytest.raises(SparkRuntimeException, match="must allow or block, not 'maybe'"):
        site_rule_table(
            create_df(spark, "verdict string, site string", [("maybe", "a.org/")])
        ).collect()


def test_empty_input_returns_no_rows_and_empty_rules_use_default_verdict(spark):
    assert (
        apply_url_rules(
            pages(spark, []), rule_table(spark, default_patterns())
        ).collect()
        == []
    )
    assert values(
        apply_url_rules(pages(spark, [(1, "http://a/")]), rule_table(spark, []), BLOCK),
        "verdict",
    ) == [BLOCK]
