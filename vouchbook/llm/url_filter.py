"""URL allowlist and blocklist filtering that propagates blocks to aliases. No Python code runs on executors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.columns import prevent_inlining, unique_column_name
from vouchbook.llm.star_components import find_connected_components
from vouchbook.llm.urls import (
    normalize_url,
    ascii_lower,
    extract_alias_urls,
    extract_host,
    extract_path,
    resolve_url,
)
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Rules are matched against both ends of a link, in both raw and normalized form.
_URL_COLUMN_PAIRS = (
    ("url", "address"),
    ("address", "address"),
    ("alias", "target"),
    ("target", "target"),
)


def create_rule_table(
    spark: SparkSession, *, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Create a DataFrame of ``rule`` and ``action`` from short lists of rules such as ``example.com/ads/``."""
    rule_actions = [
        (rule, action)
        for action, rules in ((ALLOW, allow), (BLOCK, block))
        for rule in rules
    ]
    rules = F.array(*(F.struct(*map(F.lit, pair)) for pair in rule_actions))
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(rules.cast("array<struct<rule string, action string>>"))
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_by`` to pages with a ``url``.

    A page that matches a rule gets that rule's action, so an explicit allow overrides blocked aliases. An unmatched
    page is allowed unless it has a blocked alias, the smallest of which is reported in ``blocked_by``. With
    ``allow_covers_aliases``, one explicitly allowed alias prevents blocks from propagating within its group.

    Aliases are URLs with the same normalized form, plus all URLs connected in either direction by canonical links and
    meta refresh redirects in the optional ``html`` column, or by crawler ``redirects`` from ``url`` to ``location``.
    Aliases need not have been crawled. ``alias_group`` is the smallest normalized URL in the group.

    Null, empty and malformed URLs are allowed, with an empty host and path and no aliases. Null HTML has no links,
    and long HTML is not truncated. Duplicate rows are preserved and get the same verdict. Other columns pass through
    unless an added column has the same name. Empty ``rules`` allow everything, and empty ``pages`` return no rows.
    """
    url = F.col("url")
    html = F.col("html") if "html" in pages.columns else F.lit("")
    links = pages.select(url, extract_alias_urls(html, url).alias("aliases"))
    if redirects is not None:
        links = links.union(
            redirects.select(url, F.array(resolve_url(F.col("location"), url)))
        )
    links = links.select(url, F.explode_outer("aliases").alias("alias"))
    links = materialize(
        links.withColumns(
            {"address": normalize_url(url), "target": normalize_url(F.col("alias"))}
        )
    )

    url_variants = (
        F.struct(F.col(url_col).alias("url"), F.col(normalized_col).alias("address"))
        for url_col, normalized_col in _URL_COLUMN_PAIRS
    )
    urls = materialize(
        links.select(F.inline(F.array(*url_variants))).where(url.isNotNull()).distinct()
    )
    components = find_connected_components(links.select("address", "target")).toDF(
        "address", "component"
    )
    url_actions = lookup_join(
        lookup_join(urls, match_url_rules(urls, rules), "url"), components, "address"
    )
    url_actions = materialize(
        url_actions.select(
            url,
            "rule",
            "action",
            F.coalesce("component", "address").alias("alias_group"),
        )
    )

    decision_col = unique_column_name(pages, "decision")
    decisions = lookup_join(
        url_actions,
        _find_blocked_groups(url_actions, allow_covers_aliases),
        "alias_group",
    )
    decision = F.col(decision_col)
    inherited_block = F.when(decision["action"].isNull(), decision["blocked_by"])
    new_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": decision["rule"],
        "verdict": F.coalesce(
            decision["action"], F.when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
        ),
        "alias_group": decision["alias_group"],
        "blocked_by": inherited_block,
    }
    # Avoid ``lookup_join``, which would read the HTML to salt null URLs. Spark can still split a skewed URL key here.
    joined = pages.join(
        decisions.select(F.struct("*").alias(decision_col)),
        url == decision["url"],
        "left",
    )
    return joined.withColumns(new_columns).drop(decision_col)


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` that matches a rule, with the longest matching ``rule`` and its ``action``.

    A rule is a host plus a path prefix, and matches that host and all its subdomains. Ties on length prefer allow,
    then the lexicographically first rule. Null and empty rules are ignored. An unknown action raises ``ValueError``.

    There may be millions of rules, even for one host. Instead of comparing a URL with every rule for its host, its
    path is truncated to each distinct rule path length, and the resulting prefixes are used as join keys.
    """
    rule = F.col("rule")
    host = F.substring_index("rule", "/", 1)
    path = F.substr(rule, F.length(host) + 1)
    rules, metrics = materialize_with_metrics(
        rules.where(host != "").select(
            ascii_lower(host).alias("host"), path.alias("path"), "action"
        ),
        labels=F.max(F.size(F.split("host", r"\."))),
        unknown=F.count_if(
            ~F.coalesce(F.col("action").isin(ALLOW, BLOCK), F.lit(False))
        ),
    )
    if metrics["unknown"]:
        raise ValueError(
            f"{metrics['unknown']} rules have an action other than {ALLOW!r} or {BLOCK!r}."
        )
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    rule_actions = rules.groupBy(F.concat("host", "path").alias("rule")).agg(
        F.min("action").alias("action")
    )

    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split("own", r"\.")), F.lit(metrics["labels"] or 1))
    )
    domains = F.transform(
        label_counts,
        lambda n_labels: F.call_function(
            "substring_index", F.col("own"), F.lit("."), -n_labels
        ),
    )
    url_hosts = urls.withColumn("own", prevent_inlining(extract_host(F.col("url"))))
    prefixes = (
        lookup_join(
            url_hosts.select("url", F.explode(domains).alias("host")),
            path_lengths,
            "host",
            "inner",
        )
        .withColumn("length", F.explode("lengths"))
        .select(
            "url",
            F.concat("host", F.left(extract_path(F.col("url")), "length")).alias(
                "rule"
            ),
        )
    )
    best_match = F.min(F.struct(-F.length("rule"), "action", "rule")).alias("best")
    matches = lookup_join(prefixes, rule_actions, "rule", "inner")
    return (
        matches.groupBy("url").agg(best_match).select("url", "best.rule", "best.action")
    )


def _find_blocked_groups(
    url_actions: DataFrame, allow_covers_aliases: bool
) -> DataFrame:
    is_blocked = F.col("action") == BLOCK
    matched_urls = url_actions.where(
        F.col("action").isNotNull() if allow_covers_aliases else is_blocked
    )
    groups = matched_urls.groupBy("alias_group").agg(
        F.min("url").alias("blocked_by"), F.every(is_blocked).alias("spreads")
    )
    return groups.where("spreads").drop("spreads")
