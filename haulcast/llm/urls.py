"""URL filtering by a curated list, and by association rules mined from labelled URLs. No Python runs on executors."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from haulcast.functions.values import as_column
from haulcast.llm.frames import store
from haulcast.runtime import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Cartesian product of the bundles: every combination of one token from each.
_TOKEN_COMBINATIONS_SQL = """aggregate(
    bundles,
    array(CAST(array() AS ARRAY<STRING>)),
    (choices, bundle) -> flatten(transform(choices, chosen -> transform(bundle, token -> array_append(chosen, token))))
)"""


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if absent."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``. Empty if absent."""
    return _part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase alphanumeric tokens, prefixed with ``host:``, ``path:`` or ``query:``."""

    def extract_prefixed_tokens(prefix: str, group: int) -> Column:
        words = regexp_extract_all(lower(_part(url, group)), lit(_TOKEN_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            extract_prefixed_tokens("host", 1),
            extract_prefixed_tokens("path", 2),
            extract_prefixed_tokens("query", 3),
        )
    )


def match_listed_rule(url: Column, listed_rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest ``rule`` matching a URL and its ``verdict``, or null if none matches.

    ``listed_rules`` maps rules such as ``example.org/shop/`` to verdicts. A rule matches its host and all
    subdomains, if the URL's path starts with the rule's path. Ties in length are broken in lexicographic order.
    """
    dotted_host = concat(lit("."), extract_host(url))
    path = extract_path(url)
    matches = []
    for rule in sorted(listed_rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path_prefix = rule.partition("/")
        rule_struct = struct(
            lit(rule).alias("rule"), lit(listed_rules[rule]).alias("verdict")
        )
        matches.append(
            when(
                dotted_host.endswith(f".{host}") & path.startswith(slash + path_prefix),
                rule_struct,
            )
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules from URL tokens to verdicts, using Spark's FP-growth.

    A rule must be supported by a ``min_support`` fraction of the labelled URLs and by at least ``min_count`` of
    them, and must reach ``min_confidence`` on the URLs it matches. All tokens of every URL are used. A frequent URL
    with n tokens has 2^n frequent itemsets, so two optimizations avoid enumerating most of them without changing
    any support or confidence:

    - Tokens that occur in exactly the same labelled URLs are mined as a single item, called a bundle.
    - A token is ``settled`` if it is a rule by itself and has too few URLs of the other verdict to support a rule.
      No larger itemset can then change its verdict, so it is never combined with another settled token.

    The number of itemsets can still be large for tokens that are frequent under both verdicts.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.7

    def mine(
        self, labelled_df: DataFrame, url_col: str = "url", verdict_col: str = "verdict"
    ) -> DataFrame:
        """Return rules with ``tokens``, ``verdict``, ``support``, ``confidence`` and their rarest token as ``anchor``.

        A rule also represents the longer rules that add any of its ``companions``, which have the same metrics.
        Verdicts other than allow and block are ignored, and examples are deduplicated by URL and verdict. The
        result is empty if there are no labelled URLs.
        """
        examples = labelled_df.select(
            as_column(url_col).alias("url"), as_column(verdict_col).alias("verdict")
        )
        examples = store(
            examples.filter(
                col("verdict").isin(ALLOW, BLOCK) & isnotnull("url")
            ).distinct()
        )
        min_support_count = max(
            self.min_count, math.ceil(self.min_support * examples.count())
        )

        occurrences = examples.select(
            "url", "verdict", explode(tokenize_url(col("url"))).alias("token")
        )
        # A 128-bit fingerprint of the set of examples in which a token occurs.
        fingerprint = array(
            *(bit_xor(xxhash64(lit(salt), "url", "verdict")) for salt in range(2))
        )
        majority_count = greatest(
            *(count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK))
        )
        is_rule = (majority_count >= min_support_count) & (
            majority_count / count("*") >= self.min_confidence
        )
        is_settled = (
            is_rule & (count("*") - majority_count < min_support_count)
        ).alias("settled")
        token_stats = occurrences.groupBy("token").agg(
            count("*").alias("urls"), fingerprint.alias("seen_in"), is_settled
        )
        frequent_tokens = store(token_stats.filter(col("urls") >= min_support_count))
        bundle_aggs = F.min("token").alias("token"), collect_list("token").alias(
            "bundle"
        )
        bundles = store(
            frequent_tokens.groupBy("urls", "seen_in", "settled")
            .agg(*bundle_aggs)
            .drop("urls", "seen_in")
        )
        rules = self._confident_rules(
            store(_build_baskets(occurrences.join(bundles, "token"))), min_support_count
        )
        return store(
            _add_anchor_tokens(
                _expand_token_bundles(_prune_redundant_rules(rules), bundles),
                frequent_tokens,
            )
        )

    def _confident_rules(self, baskets: DataFrame, min_support_count: int) -> DataFrame:
        """Derive rules by comparing each itemset's count with and without a verdict. Only verdicts are consequents."""
        min_support = min(1.0, (min_support_count - 0.5) / max(baskets.count(), 1))
        fp_growth = FPGrowth(
            minSupport=min_support,
            numPartitions=get_shuffle_partitions(baskets.sparkSession),
        )
        names_expr = "array_remove(array_distinct(flatten(transform(items, item -> split(item, ' ')))), '') AS names"
        verdicts_expr = f"array('{ALLOW}', '{BLOCK}')"
        return store(
            fp_growth.fit(baskets)
            .freqItemsets.selectExpr(names_expr, "freq")
            .selectExpr(
                f"sort_array(array_except(names, {verdicts_expr})) AS tokens", "*"
            )
            .withColumn(
                "verdict", expr(f"get(array_intersect(names, {verdicts_expr}), 0)")
            )
            .groupBy("tokens")
            .agg(
                F.max("freq").alias("urls"),
                collect_set(struct("verdict", "freq")).alias("counts"),
            )
            .selectExpr("tokens", "urls", "inline(counts)")
            .selectExpr(
                "tokens", "verdict", "freq AS support", "freq / urls AS confidence"
            )
            .filter(
                isnotnull("verdict")
                & (size("tokens") > 0)
                & (col("confidence") >= self.min_confidence)
            )
        )


def classify_urls(
    pages: DataFrame,
    listed_rules: Mapping[str, str],
    mined_rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, listed ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    Listed rules take precedence. Otherwise mined rules are ranked by token count, then confidence, then support;
    ties resolve to block. A URL that matches no rule is allowed. Mined rules are looked up in an inverted index
    keyed by their rarest token, so a URL is only compared with the rules that are likely to match.

    Edge cases: a null URL or one without ``://`` has an empty host and path and is allowed. URLs are never
    truncated. Duplicate rows and null ids are classified like any other row, an empty input gives an empty result,
    and other columns are ignored.
    """
    url = col("url")
    urls = pages.select(as_column(id_col).alias("id"), as_column(url_col).alias("url"))
    urls = urls.withColumn("listed", match_listed_rule(url, listed_rules))
    unlisted_urls = (
        urls.filter(isnull("listed"))
        .select("url")
        .distinct()
        .withColumn("own", tokenize_url(url))
    )
    candidates = unlisted_urls.select("*", explode("own").alias("anchor")).join(
        mined_rules, "anchor"
    )
    matched_tokens = sort_array(concat("tokens", array_intersect("companions", "own")))
    rank_key = struct(
        size(matched_tokens).alias("size"),
        "confidence",
        "support",
        "verdict",
        matched_tokens.alias("tokens"),
    )
    best_matches = (
        candidates.filter("size(array_except(tokens, own)) = 0")
        .groupBy("url")
        .agg(F.max(rank_key).alias("mined"))
    )
    return urls.join(store(best_matches), "url", "left").select(
        col("id").alias(id_col),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "listed.rule",
        coalesce("listed.verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        array_join("mined.tokens", " & ").alias("mined_rule"),
        "mined.confidence",
    )


def _build_baskets(occurrences: DataFrame) -> DataFrame:
    """Build ``items`` baskets of each URL's verdict and unsettled tokens: one base basket, plus one per settled token.

    Every item is prefixed with its basket's settled token and a space, so a single FP-growth run mines the URLs of
    each settled token independently.
    """
    token_lists = (
        collect_list(when(col("settled") == is_settled, col("token")))
        for is_settled in (True, False)
    )
    urls = (
        occurrences.groupBy("url", "verdict")
        .agg(*token_lists)
        .toDF("url", "verdict", "settled", "open")
    )
    items_expr = "transform(array_remove(concat(open, array(verdict, tag)), ''), name -> concat(tag, ' ', name)) AS items"
    return urls.selectExpr("*", "explode(array_append(settled, '')) AS tag").selectExpr(
        items_expr
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if it has parent rules (with one token fewer) and they all give the same verdict as it does.

    A rule that overrides a parent is emitted once per ``decisive`` token, the token that the parent lacks.
    If the same tokens give both verdicts, the rule is also emitted as ``contested``: with a second token from one
    of its bundles, it overrides the other verdict.
    """
    parents = rules.select(
        col("tokens").alias("shorter"), col("verdict").alias("inherited")
    )
    exploded_rules = rules.select("*", explode("tokens").alias("decisive"))
    with_parents = exploded_rules.withColumn(
        "shorter", expr("array_remove(tokens, decisive)")
    ).join(parents, "shorter")
    root_rules = rules.join(
        with_parents.select("tokens", "verdict"), ["tokens", "verdict"], "anti"
    )
    overriding_rules = with_parents.filter("verdict != inherited").select(
        *rules.columns, "decisive"
    )
    contested_rules = rules.join(
        parents, expr("tokens = shorter AND verdict != inherited"), "semi"
    )
    retained_rules = root_rules.unionByName(
        overriding_rules, allowMissingColumns=True
    ).withColumn("contested", lit(False))
    return retained_rules.unionByName(
        contested_rules.withColumn("contested", lit(True)), allowMissingColumns=True
    )


def _expand_token_bundles(rules: DataFrame, bundles: DataFrame) -> DataFrame:
    """Expand each rule into one rule per combination of one token from each of its bundles.

    A rule still overrides its parent if both gain more tokens from their bundles. Those tokens are its ``companions``.
    """
    postings = rules.select("*", explode("tokens").alias("token")).join(
        bundles, "token"
    )
    companion_candidates = expr(
        "flatten(collect_list(if(contested OR token != decisive, bundle, NULL))) AS spare"
    )
    return (
        postings.groupBy(*rules.columns)
        .agg(collect_list("bundle").alias("bundles"), companion_candidates)
        .selectExpr("*", f"explode({_TOKEN_COMBINATIONS_SQL}) AS chosen")
        .selectExpr(
            "*",
            "explode(if(contested, array_except(spare, chosen), slice(chosen, 1, 1))) AS required",
        )
        .withColumn("tokens", sort_array(array_union("chosen", array("required"))))
        .withColumn("companions", sort_array(array_except("spare", "tokens")))
        .select("tokens", "verdict", "support", "confidence", "companions")
    )


def _add_anchor_tokens(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    postings = rules.select("*", explode("tokens").alias("token")).join(
        frequent_tokens, "token"
    )
    return postings.groupBy(*rules.columns).agg(
        min_by("token", struct("urls", "token")).alias("anchor")
    )


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))
