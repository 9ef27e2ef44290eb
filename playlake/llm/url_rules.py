"""URL filtering with an explicit allow/block list and association rules, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import zero_if_null
from playlake.llm.corpus import join_annotations, ascii_lower
from playlake.operators.frames import get_shuffle_partitions, union_all
from playlake.operators.joins import lookup
from playlake.operators.ranking import keep_first
from playlake.storage.workspace import materialize, materialized

# Host keywords that indicate advertising, gambling, pharmacy spam, lending or adult content.
SPAM_HOST_WORDS = (
    "ads",
    "adserver",
    "bets",
    "betting",
    "casino",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens, tagged by URL component: ``host:shop``, ``path:cart``, ``query:id``."""

    def extract_tagged_tokens(tag: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{tag}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                extract_tagged_tokens("host", 1),
                extract_tagged_tokens("path", 2),
                extract_tagged_tokens("query", 3),
            )
        )
    )


def label_by_host_keywords(
    pages: DataFrame, host_words: Sequence[str] = SPAM_HOST_WORDS
) -> DataFrame:
    """Weakly label an unreviewed crawl: a ``url`` is ``blocked`` if any host token is in ``host_words``.

    Rules mined from these labels extend the list to tokens that co-occur with the keywords.
    """
    keyword_tokens = F.lit([f"host:{word}" for word in host_words]).cast(
        "array<string>"
    )
    return pages.select(
        "url",
        F.arrays_overlap(url_tokens(F.col("url")), keyword_tokens).alias("blocked"),
    )


@materialized
def mine_rules(
    labelled: DataFrame,
    min_confidence: float = 0.9,
    min_support: float = 0.005,
    min_urls: int = 3,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine association rules "a URL with all these ``tokens`` is blocked" from ``url`` and ``blocked`` rows.

    A rule may have any number of tokens. Its ``support`` is the number of blocked URLs it matches,
    which must reach both ``min_urls`` and the fraction ``min_support`` of all blocked URLs. Its
    ``confidence`` is the fraction of matching URLs that are blocked. Supersets of other rules are
    excluded. ``token`` is the rule's rarest token and serves as its index key.

    FP-growth enumerates every subset of a frequent basket, so itemsets from URLs with more than
    ``basket_tokens`` frequent tokens are extended one token at a time instead. This limit does not
    affect the result. Rows are deduplicated, null labels are ignored, and no rules are returned if
    no URL is blocked.
    """
    deduplicated = (
        labelled.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    baskets = materialize(
        deduplicated.groupBy(url_tokens(F.col("url")).alias("basket"))
        .agg(F.count_if("blocked").alias("blocked"), F.count("*").alias("urls"))
        .withColumn("basket_id", F.monotonically_increasing_id())
    )
    min_count = max(
        min_urls,
        math.ceil(min_support * baskets.agg(zero_if_null(F.sum("blocked"))).first()[0]),
        1,
    )
    count_aggs = F.sum("blocked").alias("support"), F.sum("urls").alias("spread")
    postings = baskets.select(
        F.explode("basket").alias("token"), "basket_id", "blocked", "urls"
    )
    token_counts = (
        postings.groupBy("token").agg(*count_aggs).where(F.col("support") >= min_count)
    )
    frequent_tokens = materialize(
        token_counts.select("token", F.col("spread").alias("token_spread"))
    )
    transactions = materialize(
        lookup(postings.where(F.col("blocked") > 0), frequent_tokens, ["token"])
        .groupBy("basket_id", "blocked")
        .agg(F.collect_list("token").alias("basket"))
    )

    def score_itemsets(itemsets: DataFrame) -> DataFrame:
        by_token = lookup(
            itemsets.withColumn("token", F.explode("tokens")),
            frequent_tokens,
            ["token"],
        )
        indexed = materialize(
            keep_first(by_token, ["tokens"], ["token_spread", "token"])
        )
        itemset_counts = (
            _match_rules(baskets, indexed)
            .groupBy(*indexed.columns)
            .agg(*count_aggs)
            .where(F.col("support") >= min_count)
        )
        return materialize(
            itemset_counts.withColumn("confidence", F.col("support") / F.col("spread"))
        )

    is_short = F.size("basket") <= basket_tokens
    is_confident = F.col("confidence") >= min_confidence
    fp_itemsets = materialize(
        _mine_frequent_itemsets(transactions.where(is_short), min_count)
    )
    long_baskets = transactions.where(~is_short)
    # A token that excludes no allowed URL cannot raise the confidence of any superset, so no minimal rule contains it.
    excludes_more_allowed = F.col("spread") - F.col("support") < F.col("subset_allowed")
    levels = [score_itemsets(frequent_tokens.select(F.array("token").alias("tokens")))]
    frontier = levels[0].where(~is_confident)
    while not frontier.isEmpty():
        candidates = fp_itemsets.where(F.size("tokens") == len(levels) + 1).union(
            _extend_itemsets(long_baskets, frontier)
        )
        level = score_itemsets(
            _prune_candidate_itemsets(candidates.distinct(), frontier)
        )
        levels.append(level.drop("subset_allowed"))
        frontier = level.where(~is_confident & excludes_more_allowed)
    return (
        union_all(levels)
        .where(is_confident)
        .select("tokens", "token", "support", "confidence")
    )


def classify_urls(pages: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` for each row's ``url``.

    ``listed`` has columns ``host``, ``path`` and ``verdict`` (allow or block). A listed rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest match wins, with
    ties broken by longer host, then block over allow. If no listed rule matches, the URL is blocked when
    a ``mined`` rule does. ``mined_rule`` is the highest-confidence match, even if a listed rule overrides it.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Listed rules without
    a host or verdict are ignored, and a null path matches every path. All rows are preserved, and input
    columns with the same names as the outputs are overwritten.
    """
    return join_annotations(
        pages, F.coalesce("url", F.lit("")), _compute_verdicts(pages, listed, mined)
    )


@materialized
def _compute_verdicts(
    pages: DataFrame, listed: DataFrame, mined: DataFrame
) -> DataFrame:
    url = F.col("key")
    urls = materialize(
        pages.select(F.coalesce("url", F.lit("")).alias("key"))
        .distinct()
        .withColumns(
            {"host": url_host(url), "path": url_path(url), "basket": url_tokens(url)}
        )
    )
    matches = _match_rules(urls, mined).select(
        "key", F.array_join("tokens", " ").alias("mined_rule"), "confidence", "support"
    )
    best_matches = keep_first(
        matches, ["key"], [F.desc("confidence"), F.desc("support"), "mined_rule"]
    )
    urls_with_rules = urls.join(_apply_listed_rules(urls, listed), "key", "left").join(
        best_matches, "key", "left"
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    )
    return urls_with_rules.select(
        "key",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "mined_rule",
        "confidence",
    )


def _apply_listed_rules(urls: DataFrame, listed: DataFrame) -> DataFrame:
    rules = listed.where(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    matches = (
        lookup(urls.withColumn("domain", F.explode(domains)), rules, ["domain"])
        .where(F.startswith("path", "prefix"))
        .select("key", "domain", F.concat("domain", "prefix").alias("rule"), "verdict")
    )
    return keep_first(
        matches,
        ["key"],
        [F.length("rule").desc(), F.length("domain").desc(), F.desc("verdict")],
    )


def _mine_frequent_itemsets(transactions: DataFrame, min_count: int) -> DataFrame:
    """Run FP-growth to find the itemsets (sorted ``tokens``) in at least ``min_count`` of these blocked URLs."""
    # Cap replication at min_count, since further copies of a basket cannot change which itemsets are frequent.
    replicated = transactions.select(
        F.explode(F.sequence(F.lit(1), F.least("blocked", F.lit(min_count)))), "basket"
    )
    min_support = (min_count - 0.5) / max(replicated.count(), min_count)
    model = FPGrowth(
        itemsCol="basket",
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(replicated),
    ).fit(replicated)
    return model.freqItemsets.select(F.sort_array("items").alias("tokens"))


def _extend_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset's ``tokens`` with a later-sorting token of a matching ``basket``."""
    later_tokens = F.filter("basket", lambda token: token > F.element_at("tokens", -1))
    candidates = F.transform(
        later_tokens, lambda token: F.array_append("tokens", token)
    )
    return _match_rules(baskets, itemsets).select(F.explode(candidates).alias("tokens"))


def _prune_candidate_itemsets(candidates: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Apply Apriori pruning: keep candidates of k ``tokens`` whose (k-1)-subsets are all in ``itemsets``.

    ``subset_allowed`` is the minimum number of allowed URLs matched by any of those subsets.
    """
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    allowed_counts = itemsets.select(
        F.col("tokens").alias("subset"),
        (F.col("spread") - F.col("support")).alias("allowed"),
    )
    return (
        lookup(
            candidates.withColumn("subset", F.explode(subsets)),
            allowed_counts,
            ["subset"],
        )
        .groupBy("tokens")
        .agg(F.count("*").alias("subsets"), F.min("allowed").alias("subset_allowed"))
        .where(F.col("subsets") == F.size("tokens"))
        .drop("subsets")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules it fully contains, using each rule's index token as the join key."""
    candidates = lookup(
        baskets.withColumn("token", F.explode("basket")), rules, ["token"]
    )
    return candidates.where(
        F.forall("tokens", lambda token: F.array_contains("basket", token))
    )


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
