"""Test URL filtering: listed rules against explicit cases, mined rules against brute force."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest

from tests.llm.support import table
from tests.support import index_by_key, get_physical_plan, collect_records
from tillwatch.llm import jobs, url_filter
from tillwatch.llm.jobs import LISTED_RULES

PAGE_SCHEMA = "page_id long, url string"
SETTINGS = url_filter.MiningSettings(min_support=0.05, min_confidence=0.9)


def reference_url_tokens(host, path):
    parts = {"host": host, "path": path}
    return sorted(
        {
            f"{k}:{word}"
            for k, text in parts.items()
            for word in re.findall("[a-z]+", text)
        }
    )


@pytest.fixture(scope="module")
def labelled():
    """Generate labelled URLs, blocking "casino", "free" with "prize", and 2% of the rest."""
    rng, rows = random.Random(4), []
    for _ in range(400):
        site = rng.choice(["casino", "free", "news", "shop"])
        folder = rng.choice(["prize", "blog", "faq"])
        is_blocked = (
            site == "casino"
            or (site, folder) == ("free", "prize")
            or rng.random() < 0.02
        )
        host = f"{site}.{rng.choice(['org', 'info'])}"
        path = f"/{folder}/{rng.randrange(99)}"
        rows.append((host, path, "block" if is_blocked else "allow"))
    return rows


@pytest.fixture(scope="module")
def mined(spark, labelled):
    labelled_df = spark.createDataFrame(
        [*labelled, ("casino.org", "/", None)], ["host", "path", "verdict"]
    )
    return url_filter.mine_block_rules(labelled_df, SETTINGS)


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://M.Example.COM/en/A?q=/#": (
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://b.www.example.com/en/": (
            "b.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "://net/fr/\n://x/": ("net", "/fr/\n://x/", "net/fr/", "block"),
        "http://É.net/ES/": ("É.net", "/ES/", None, None),
        "http://a.com?/": ("a.com", "", None, None),
        "http://a.com:80/": ("a.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = url_filter.with_listed_verdicts(
        table(spark, enumerate(cases), PAGE_SCHEMA), LISTED_RULES
    )
    assert [row[1:] for row in sorted(result_df.collect())] == list(cases.values())


@pytest.mark.parametrize("long_basket", [2, 10])
def test_mined_rules_match_brute_force_itemset_counts(spark, labelled, long_basket):
    labelled_df = spark.createDataFrame(labelled, ["host", "path", "verdict"])
    mined_rules = url_filter.mine_block_rules(
        labelled_df, replace(SETTINGS, long_basket=long_basket)
    )
    total_counts = Counter()
    blocked_counts = Counter()
    for host, path, verdict in labelled:
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(reference_url_tokens(host, path), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if verdict == "block" else [])
    min_count = SETTINGS.min_support * sum(
        verdict == "block" for *_, verdict in labelled
    )
    strong_rules = {
        p: n / total_counts[p]
        for p, n in blocked_counts.items()
        if n >= min_count and n / total_counts[p] >= 0.9
    }
    minimal_rules = {
        p: confidence
        for p, confidence in strong_rules.items()
        if not any(set(q) < set(p) for q in strong_rules)
    }
    assert set(minimal_rules) == {("host:casino",), ("host:free", "path:prize")}
    assert {
        tuple(sorted(rule["tokens"])): rule["confidence"]
        for rule in collect_records(mined_rules)
    } == minimal_rules


def test_mined_rules_apply_when_no_listed_rule_matches(spark, mined):
    cases = [
        (
            1,
            "http://free-gifts.io/" + "deep/" * 50_000 + "PRIZE",
            "block",
            "host:free path:prize",
        ),
        (2, "http://free.io/faq", "allow", None),
        (3, "http://casino.com/", "allow", "host:casino"),
        (4, "http://free.casino.io/prize", "block", "host:casino"),
        (4, "http://free.casino.io/prize", "block", "host:casino"),
        (None, None, "allow", None),
    ]
    pages = table(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    result_df = url_filter.filter_urls(pages, LISTED_RULES, mined).select(
        "page_id", "verdict", "mined_rule"
    )
    assert Counter(result_df.collect()) == Counter(
        (case[0], *case[2:]) for case in cases
    )
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_rules_mined_from_blocklist_block_similar_paths_but_not_entire_host(spark):
    listed_rules = [url_filter.ListedRule("block", "shop.io", "/bets/")]
    urls = [
        "http://shop.io/bets/1",
        "http://shop.io/toys/1",
        "http://news.org/bets/1",
    ] * 40
    pages = table(
        spark, list(enumerate([*urls, "http://shop.io/old/bets/"])), PAGE_SCHEMA
    )
    mined_rules = url_filter.mine_block_rules(
        url_filter.labels_from_list(pages, listed_rules)
    )
    unlisted_df = url_filter.filter_urls(pages, listed_rules, mined_rules).where(
        "rule IS NULL"
    )
    assert unlisted_df.where("verdict = 'block'").select("path").collect() == [
        ("/old/bets/",)
    ]


def test_repeated_long_url_does_not_cause_combinatorial_explosion(spark):
    path = "/".join("".join(pair) for pair in combinations("abcdefghijkl", 2))
    labelled_df = spark.createDataFrame(
        [("", path, "block")] * 10, ["host", "path", "verdict"]
    )
    assert url_filter.mine_block_rules(labelled_df).count() == len(path.split("/"))


def test_empty_input_produces_no_rules_or_rows(spark):
    pages = table(spark, [], PAGE_SCHEMA)
    mined_rules = url_filter.mine_block_rules(
        url_filter.with_listed_verdicts(pages, [])
    )
    assert (
        mined_rules.collect()
        == url_filter.filter_urls(pages, [], mined_rules).collect()
        == []
    )


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    pages_by_id = index_by_key(jobs.judge_urls(spark, sample_dir), "page_id")
    verdicts_by_rule = {rule.name: rule.verdict for rule in LISTED_RULES}
    assert len(pages_by_id) == jobs.read_input(spark, sample_dir, "pages").count()
    for page in pages_by_id.values():
        assert page["verdict"] == verdicts_by_rule.get(
            page["rule"], "block" if page["mined_rule"] else "allow"
        )
        assert set((page["mined_rule"] or "").split()) <= set(
            reference_url_tokens(page["host"], page["path"])
        )
