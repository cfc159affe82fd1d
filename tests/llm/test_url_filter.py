"""Tests for URL filtering against a brute-force rule matcher. All hosts are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from postbag.llm import plans
from postbag.llm.url_filter import index_rules, apply_url_rules
from tests.llm.corpora import query_pages, with_conflicting_columns
from tests.support import make_arrow_table, to_multiset, make_df

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "pattern string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://com/",
    "http://com",
    "http://a.com?x=/",
    "HTTP://WWW.Example.COM/en/a",
    "http://www.example.com/EN/",
    "http://xwww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://a.org/b.net/es/?c.net/fr/#net/es/",
    "http://a.org?b.net/es/",
    "http://É\n.net/fr/\nx",
    "a://b://example.com/en/",
    f"http://{'a.' * 20000}net/es/{'x' * 100000}",
]


def matches_pattern(pattern, url):
    start, body, end = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", pattern).groups()
    wildcards = {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}
    anchor = {"||": r"\A(?:[^/?]*\.)?", "|": r"\A", "": ""}[start]
    body_regex = "".join(wildcards.get(char) or re.escape(char) for char in body)
    return re.search(
        anchor + body_regex + (r"\Z" if end else ""), url, re.ASCII | re.DOTALL
    )


@pytest.mark.parametrize("large", [False, True])
def test_indexed_lookup_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    words = ["ads", "ad", "shop", "a1", "net", "bet"]

    def join_random_words(separators, max_words):
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, max_words))
        )

    urls = [
        f"{join_random_words('.-', 3)}net/{join_random_words([*'/?=+(', ''], 4)}"
        for _ in range(300)
    ]
    anchors = ["", "", "|", "||"]
    separators = [*"./*^=+(", ""]
    patterns = [
        rng.choice(anchors) + join_random_words(separators, 3) + rng.choice(anchors[:3])
        for _ in range(150)
    ]
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in patterns]

    def find_longest_match(url):
        matches = [
            (len(p.strip("|")), verdict, p)
            for p, verdict in rules
            if matches_pattern(p, url)
        ]
        return max(matches, default=(0, "unknown", None))[1:]

    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, f"https://{url}") for n, url in enumerate(urls)]
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, rules), default="unknown"
    )
    expected = Counter((n, *find_longest_match(url)) for n, url in enumerate(urls))
    assert to_multiset(verdicts_df, "page_id", "verdict", "pattern") == expected
    assert len({pattern for *_, pattern in expected}) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = make_df(
        spark, "token string", [(t,) for t in ["", "com", "ads"] * 3 + ["shop", ""]]
    )
    expected = {
        "||shop.com/ads/": "shop",
        "shop.com/": "com",
        "/ads/shop*": "ads",
        "casino": "",
    }
    rules_df = make_df(
        spark, RULES_SCHEMA, [(pattern, "block") for pattern in expected]
    )
    assert to_multiset(index_rules(rules_df, tokens_df), "pattern", "token") == Counter(
        expected.items()
    )


def test_handles_duplicates_nulls_conflicting_columns_and_empty_input(spark):
    rows = [(1, "http://a.net/x"), (1, "http://a.net/x"), (None, None)]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [("||net^", "block")] * 2 + [(None, "block"), ("a.net/x", None)],
    )
    expected = {
        (1, "a.net", "/x", "||net^", "block"): 2,
        (None, "", "", None, "allow"): 1,
    }
    assert to_multiset(apply_url_rules(pages_df, rules_df)) == Counter(expected)
    assert to_multiset(
        apply_url_rules(pages_df, rules_df.limit(0)), "verdict"
    ) == Counter({("allow",): 3})
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []


def test_plan_matches_reference_sql(spark, sample_folder, tmp_path):
    pq.write_table(
        make_arrow_table(PAGES_SCHEMA, list(enumerate(EDGE_CASE_URLS))),
        tmp_path / "pages.parquet",
    )
    for folder in (sample_folder, str(tmp_path)):
        expected = Counter(query_pages(plans.URL_VERDICTS_SQL, folder))
        assert to_multiset(plans.url_verdicts(spark, folder)) == expected
