import random
import re
from collections import Counter
from itertools import combinations

import pytest

from haulcast.llm import jobs, jobs_sql
from haulcast.llm.urls import ALLOW, BLOCK, RuleMiner, classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, get_physical_plan, rows

LABELLED_SCHEMA = "url string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def generate_labelled_urls(seed: int, num_urls: int) -> list[tuple[str, str]]:
    """Generate synthetic URLs where only host "free" with path "prize" predicts BLOCK, so no single token suffices."""
    rng, urls = random.Random(seed), []
    for i in range(num_urls):
        host = rng.choice(["free", "news", "shop"])
        section = rng.choice(["prize", "story", "help"])
        is_blocked = ((host, section) == ("free", "prize")) != (rng.random() < 0.02)
        urls.append(
            (
                f"https://{host}.example.test/{section}/{seed}x{i}",
                BLOCK if is_blocked else ALLOW,
            )
        )
    return urls


def tokens(url: str) -> set[str]:
    host, _, path = url.partition("://")[2].partition("/")
    return {f"host:{label}" for label in host.split(".")} | {
        f"path:{segment}" for segment in path.split("/")
    }


@pytest.fixture(scope="module")
def mined(table):
    edge_case_rows = [
        (None, BLOCK),
        ("https://a.test/", None),
        ("https://a.test/", "unsure"),
        ("", ALLOW),
    ]
    labelled_df = with_conflicting_columns(
        table(generate_labelled_urls(1, 900) * 2 + edge_case_rows, LABELLED_SCHEMA)
    )
    return RuleMiner(min_support=0.02, min_confidence=0.8).mine(labelled_df)


def test_mined_rules_are_frequent_confident_and_non_redundant(mined):
    counts = Counter(
        (itemset, verdict)
        for url, verdict in generate_labelled_urls(1, 900)
        for size in range(1, 6)
        for itemset in combinations(sorted(tokens(url)), size)
    )
    confidence = {
        (itemset, verdict): n / (counts[itemset, ALLOW] + counts[itemset, BLOCK])
        for (itemset, verdict), n in counts.items()
    }
    strong_rules = {
        itemset: verdict
        for (itemset, verdict), n in counts.items()
        if n >= 19 and confidence[itemset, verdict] >= 0.8
    }
    expected = [
        (list(itemset), verdict, counts[itemset, verdict], confidence[itemset, verdict])
        for itemset, verdict in strong_rules.items()
        if {
            strong_rules[subset]
            for subset in combinations(itemset, len(itemset) - 1)
            if subset in strong_rules
        }
        != {verdict}
    ]
    assert rows(mined.drop("anchor")) == sorted((*rule, []) for rule in expected)
    assert [rule.tokens for rule in mined.collect() if rule.verdict == BLOCK] == [
        ["host:free", "path:prize"]
    ]


def test_indexed_rule_lookup_matches_full_scan(table, mined, without_broadcasts):
    urls = [url for url, _ in generate_labelled_urls(2, 200)]
    rules = mined.collect()
    for page in classify_urls(
        table(enumerate(urls), PAGES_SCHEMA), {}, mined
    ).collect():
        matching_rules = [
            rule for rule in rules if set(rule.tokens) <= tokens(urls[page.page_id])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r.tokens), r.confidence, r.support, r.verdict, r.tokens),
        )
        assert page.mined_rule == " & ".join(best_rule.tokens)
        assert page.verdict == (
            BLOCK if "free.example.test/prize/" in urls[page.page_id] else ALLOW
        )


def test_listed_rules_take_precedence_and_edge_case_urls_are_handled(table, mined):
    listed_rules = {**jobs.LISTED_URL_RULES, "free.test/prize/ours": ALLOW}
    cases = {
        None: ("", "", None, ALLOW),
        "a.net/en/": ("", "", None, ALLOW),
        "://": ("", "", None, ALLOW),
        "HTTP://WWW.Example.NET/en/X?u=http://b.net/": (
            "www.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://É.internet/a\nb#/c": ("É.internet", "/a\nb", None, ALLOW),
        "http://a.net?x=/": ("a.net", "", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://free.test/prize/ours": (
            "free.test",
            "/prize/ours",
            "free.test/prize/ours",
            ALLOW,
        ),
        f"http://free.test/{'x/' * 50_000}prize": (
            "free.test",
            f"/{'x/' * 50_000}prize",
            None,
            BLOCK,
        ),
    }
    pages_df = with_conflicting_columns(
        table([(None, None), (None, None), *enumerate(cases)], PAGES_SCHEMA)
    )
    actual = rows(
        classify_urls(pages_df, listed_rules, mined)[
            "page_id", "host", "path", "rule", "verdict"
        ]
    )
    assert [row[1:] for row in actual] == [cases[None], cases[None], *cases.values()]


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(table):
    path = "/".join(f"part{n}" for n in range(60))
    labelled_urls = [(f"http://a.test/{path}/{n}", BLOCK) for n in range(30)]
    labelled_urls += [(f"http://b.test/{n}", ALLOW) for n in range(30)]
    rules_df = RuleMiner().mine(table(labelled_urls, LABELLED_SCHEMA))
    assert (
        classify_urls(table([(1, f"http://c.test/{path}")], PAGES_SCHEMA), {}, rules_df)
        .first()
        .verdict
        == BLOCK
    )


def test_highly_correlated_tokens_avoid_combinatorial_explosion(table):
    # Synthetic data: each of the first 30 URLs omits a different token, and a few URLs have the opposite verdict.
    paths = [
        "/".join(f"part{segment}" for segment in range(30) if segment != n)
        for n in range(40)
    ]
    labelled_urls = [
        (f"http://a.test/{path}/{n}", BLOCK if n % 10 else ALLOW)
        for n, path in enumerate(paths)
    ]
    labelled_urls += [(f"http://b.test/{n}", ALLOW) for n in range(100)]
    block_itemsets = [
        rule.tokens
        for rule in RuleMiner().mine(table(labelled_urls, LABELLED_SCHEMA)).collect()
        if rule.verdict == BLOCK
    ]
    predictive_tokens = ["host:a", *(f"path:part{segment}" for segment in range(30))]
    assert sorted(block_itemsets) == sorted(
        sorted([token, *shared_tokens])
        for token in predictive_tokens
        for shared_tokens in ([], ["host:test"])
    )


@pytest.mark.parametrize("min_confidence", [0.7, 0.4])
def test_rules_and_verdicts_match_brute_force_on_long_urls(table, min_confidence):
    # Synthetic data: URLs with up to eleven frequent tokens, some of which always co-occur.
    rng, labelled_urls = random.Random(3), []
    for i in range(150):
        segments = [
            segment
            for segment in ("a/b/c", "d/e", "f", "g", "h", "i")
            if rng.random() < 0.75
        ]
        is_blocked = ({"a/b/c", "d/e", "f"} <= set(segments) and i % 4 == 0) != (
            rng.random() < 0.05
        )
        host = "free" if i % 4 == 0 else "news"
        labelled_urls.append(
            (
                f"http://{host}.test/{'/'.join([*segments, str(i)])}",
                BLOCK if is_blocked else ALLOW,
            )
        )
    counts = Counter(
        (itemset, verdict)
        for url, verdict in labelled_urls
        for n in range(1, 12)
        for itemset in combinations(sorted(tokens(url)), n)
    )
    rule_metrics = {
        (itemset, v): (n, n / (counts[itemset, ALLOW] + counts[itemset, BLOCK]))
        for (itemset, v), n in counts.items()
        if n >= 5
    }
    strong_rules = {
        rule
        for rule, (_, confidence) in rule_metrics.items()
        if confidence >= min_confidence
    }
    expected = {
        (itemset, verdict, *rule_metrics[itemset, verdict])
        for itemset, verdict in strong_rules
        if {
            v
            for subset in combinations(itemset, len(itemset) - 1)
            for v in (ALLOW, BLOCK)
            if (subset, v) in strong_rules
        }
        != {verdict}
    }
    rules_df = RuleMiner(min_confidence=min_confidence).mine(
        table(labelled_urls, LABELLED_SCHEMA)
    )

    urls = [url for url, _ in labelled_urls] + [
        url.replace("/b/", "/").replace("/d/", "/") for url, _ in labelled_urls
    ]
    for page in classify_urls(
        table(enumerate(urls), PAGES_SCHEMA), {}, rules_df
    ).collect():
        url_tokens = tokens(urls[page.page_id])
        _, confidence, _, verdict, best_itemset = max(
            (len(itemset), p, n, v, itemset)
            for itemset, v, n, p in expected
            if url_tokens.issuperset(itemset)
        )
        assert (page.verdict, page.mined_rule, page.confidence) == (
            verdict,
            " & ".join(best_itemset),
            confidence,
        )
    assert expected == {
        (
            tuple(sorted([*rule.tokens, *extra_tokens])),
            rule.verdict,
            rule.support,
            rule.confidence,
        )
        for rule in rules_df.collect()
        for size in range(len(rule.companions) + 1)
        for extra_tokens in combinations(rule.companions, size)
    }


def test_empty_input_returns_no_rules_or_verdicts(table):
    rules_df = RuleMiner().mine(table([], LABELLED_SCHEMA))
    assert (
        rules_df.count()
        == 0
        == classify_urls(table([], PAGES_SCHEMA), {}, rules_df).count()
    )
    assert (
        classify_urls(table([(1, "http://a.test/")], PAGES_SCHEMA), {}, rules_df)
        .first()
        .verdict
        == ALLOW
    )


def test_job_matches_reference_sql_for_listed_rules_without_python_udfs(
    spark, corpus, stored_plans
):
    verdicts_df = jobs.url_verdicts(spark, corpus)
    listed_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(listed_verdicts_df, jobs_sql.LISTED_URL_VERDICTS, corpus)
    assert rows(verdicts_df.select("verdict").distinct()) == [(ALLOW,), (BLOCK,)]
    assert verdicts_df.where("mined_rule IS NOT NULL").count() > 0
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*stored_plans, get_physical_plan(verdicts_df)])
    )
