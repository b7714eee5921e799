"""URL filtering using manual allowlists and blocklists, and association rules mined from labels.

Each URL is treated as a basket of host and path tokens. FP-growth finds the itemsets that are
frequent among blocked URLs. Those with enough support and confidence over all labelled URLs become
rules, which are matched through an inverted index from token to rule. Only DataFrame functions and
Spark's built-in FP-growth are used.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.relational import skew_aware_left_join
from tillwatch.workspace import Scratch, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

MAX_BROADCAST_RULES = 1_000_000


class ListedRule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and the path prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule has at most ``max_tokens`` tokens. It must match at least ``min_blocked`` blocked URLs and
    at least a ``min_support`` fraction of all blocked URLs. At least a ``min_confidence`` fraction
    of its matches must be blocked.

    FP-growth has no limit on itemset length, so a single long, repeated URL would yield every
    subset of its tokens. For URLs with more than ``long_basket`` frequent tokens, itemsets of up to
    ``max_tokens`` tokens are therefore counted directly. Both strategies produce the same rules.
    """

    min_support: float = 0.02
    min_blocked: int = 5
    min_confidence: float = 0.95
    max_tokens: int = 3
    long_basket: int = 10


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, 2)


def tokenize_url(host: Column, path: Column) -> Column:
    """Return the distinct host and path words, prefixed as in ``host:casino`` and ``path:en``."""

    def tokenize_with_prefix(text: Column, prefix: str) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_union(
        tokenize_with_prefix(host, "host:"), tokenize_with_prefix(path, "path:")
    )


def with_listed_verdicts(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` using the longest matching listed rule.

    Block rules win ties. ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            listed_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    url = F.col("url")
    return (
        pages.select(
            "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .withColumn("winner", best_match)
        .select("page_id", "host", "path", "winner.*")
    )


def labels_from_list(pages: DataFrame, listed_rules: Sequence[ListedRule]) -> DataFrame:
    """Derive rule-mining labels from listed rules alone, treating unmatched pages as allowed.

    If unmatched pages were excluded, a list that only blocks one section of a site would turn the
    site's hostname into a block rule with 100% confidence.
    """
    return with_listed_verdicts(pages, listed_rules).fillna({"verdict": ALLOW})


def mine_block_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine a materialized ``(tokens, support, confidence)`` table from ``(host, path, verdict)``.

    Each rule lists its rarest token first. A rule is dropped if a proper subset of its tokens is
    already a rule. Rows with a null verdict are ignored and duplicate rows are counted. The result
    is empty if no rows are blocked.
    """
    basket = tokenize_url(F.col("host"), F.col("path")).alias("basket")
    is_blocked = (F.col("verdict") == BLOCK).alias("blocked")
    rows = labelled_urls.select(
        F.monotonically_increasing_id().alias("row"), basket, is_blocked
    )
    count_aggs = [F.count_if("blocked").alias("blocked"), F.count("*").alias("urls")]
    sum_aggs = [F.sum(name).alias(name) for name in ("blocked", "urls")]
    confidence = (F.col("blocked") / F.col("urls")).alias("confidence")
    with Scratch() as scratch:
        baskets = scratch.store(rows.dropna())
        num_blocked = baskets.filter("blocked").count()
        min_count = max(settings.min_blocked, settings.min_support * num_blocked, 1)
        basket_counts = scratch.store(baskets.groupBy("basket").agg(*count_aggs))
        token_counts = (
            basket_counts.withColumn("token", F.explode("basket"))
            .groupBy("token")
            .agg(*sum_aggs)
        )
        frequent_tokens = _broadcast_if_small(
            scratch.store(token_counts.filter(F.col("blocked") >= min_count))
        )
        # Exclude tokens that are rules by themselves; longer rules containing them are redundant.
        ambiguous_tokens = frequent_tokens.filter(confidence < settings.min_confidence)
        filtered_baskets = scratch.store(
            _filter_basket_items(baskets.filter("blocked"), ambiguous_tokens)
        )
        candidates = frequent_tokens.select(F.array("token").alias("tokens"))
        for itemsets in _mine_frequent_itemsets(
            filtered_baskets, min_count / max(num_blocked, min_count), settings
        ):
            candidates = candidates.union(
                _sort_tokens_by_rarity(itemsets, ambiguous_tokens)
            )
        rules = scratch.store(
            _match_rules(basket_counts, scratch.store(candidates.distinct()))
            .groupBy("tokens")
            .agg(*sum_aggs)
            .filter(
                (F.col("blocked") >= min_count)
                & (confidence >= settings.min_confidence)
            )
            .select(
                "tokens", (F.col("blocked") / num_blocked).alias("support"), confidence
            )
        )
        return materialize_to_parquet(_drop_redundant_rules(rules, settings.max_tokens))


def filter_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``(page_id, url)`` row by listed rules, falling back to mined block rules.

    Returns ``(page_id, host, path, rule, verdict, mined_rule, confidence)``. The matching mined rule
    with the highest confidence is reported even when a listed rule takes precedence; ties are broken
    by higher support, then by tokens. Null or malformed URLs have no tokens and are allowed. URLs
    are never truncated, rows with null or duplicate IDs are preserved, and other columns are ignored.
    """
    basket = tokenize_url(F.col("host"), F.col("path"))
    basket_hash = F.unhex(F.md5(F.array_join(basket, " ")))
    listed_verdicts = materialize_to_parquet(
        with_listed_verdicts(pages, listed_rules).withColumn("kind", basket_hash)
    )
    basket_counts = listed_verdicts.groupBy("kind", basket.alias("basket")).agg(
        F.count("*").alias("uses")
    )
    rule = F.struct(
        F.array_join(F.sort_array("tokens"), " ").alias("mined_rule"), "confidence"
    )
    sort_key = F.struct(-F.col("confidence"), -F.col("support"), "tokens")
    # Include unmatched baskets, since they can also be hot keys in the skew-aware join.
    best_matches = (
        _match_rules(basket_counts, mined_rules)
        .unionByName(basket_counts, allowMissingColumns=True)
        .groupBy("kind", "uses")
        .agg(F.min_by(rule, F.when(F.col("tokens").isNotNull(), sort_key)).alias("by"))
    )
    joined = skew_aware_left_join(
        listed_verdicts,
        materialize_to_parquet(best_matches.select("kind", "uses", "by.*")),
        "kind",
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return joined.withColumn("verdict", F.coalesce("verdict", mined_verdict)).drop(
        "kind"
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def _filter_basket_items(baskets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each basket's sorted ``items`` restricted to ``tokens``, dropping empty baskets."""
    return (
        baskets.select("row", F.explode("basket").alias("token"))
        .join(tokens, "token")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("token")).alias("items"))
        .drop("row")
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support: float, settings: MiningSettings
) -> Iterator[DataFrame]:
    """Yield frequent itemsets, mining short and long baskets separately.

    An itemset that meets ``min_support`` overall must meet it in at least one of the two groups.
    """
    # Lower the threshold slightly so that rounding does not drop itemsets exactly at the boundary.
    min_support *= 1 - 1e-9
    is_long = F.size("items") > settings.long_basket
    num_short, num_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
    if num_short:
        itemsets = (
            FPGrowth(minSupport=min_support).fit(baskets.filter(~is_long)).freqItemsets
        )
        yield itemsets.filter(F.size("items") <= settings.max_tokens)
    if num_long:
        subsets = baskets.filter(is_long).groupBy(F.col("items").alias("rest")).count()
        subsets = subsets.withColumn("items", F.array().cast("array<string>"))
        for _ in range(settings.max_tokens):
            subsets = subsets.select(
                "*", F.posexplode("rest").alias("place", "token")
            ).select(
                "count",
                F.array_append("items", F.col("token")).alias("items"),
                F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            )
            itemset_counts = subsets.groupBy("items").agg(F.sum("count").alias("freq"))
            yield itemset_counts.filter(F.col("freq") >= min_support * num_long)


def _sort_tokens_by_rarity(itemsets: DataFrame, tokens: DataFrame) -> DataFrame:
    return (
        itemsets.select("items", F.explode("items").alias("token"))
        .join(tokens, "token")
        .groupBy("items")
        .agg(
            F.sort_array(F.collect_list(F.struct("urls", "token")))["token"].alias(
                "tokens"
            )
        )
        .drop("items")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules whose ``tokens`` are a subset of it.

    The inverted index keys each rule by its rarest token only, limiting fan-out on common tokens.
    """
    inverted_index = _broadcast_if_small(rules).withColumn("token", F.col("tokens")[0])
    return (
        baskets.withColumn("token", F.explode("basket"))
        .join(inverted_index, "token")
        .filter(F.size(F.array_except("tokens", "basket")) == 0)
    )


def _drop_redundant_rules(rules: DataFrame, max_tokens: int) -> DataFrame:
    subset_indices = [
        indices
        for size in range(1, max_tokens)
        for indices in combinations(range(max_tokens), size)
    ]
    if not subset_indices:
        return rules
    subsets = [
        F.array_compact(F.array([F.get("tokens", i) for i in indices]))
        for indices in subset_indices
    ]
    redundant = (
        rules.select("tokens", F.explode(F.array(subsets)).alias("part"))
        .filter(F.col("part") != F.col("tokens"))
        .join(rules.select(F.col("tokens").alias("part")), "part", "left_semi")
    )
    return rules.join(redundant, "tokens", "left_anti")


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_RULES
        else materialized_df
    )
