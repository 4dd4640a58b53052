"""Allow or block pages using URL rules, falling back to host scores from the link graph when no rule matches.

Trust propagates from trusted hosts along outbound links (TrustRank). Distrust propagates backwards from
blocked hosts to the hosts that link to them (Anti-TrustRank). Both are forms of personalised PageRank.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.documents import unique_column_name
from fleetwright.operators.common.joins import lookup_join
from fleetwright.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor's absolute or scheme-relative URL. Relative URLs point to the page's own host.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'<>\s]+)"""
)


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    threshold: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Assign a ``verdict``, allow or block, to each row of ``pages`` (``url``, ``html``).

    A rule (``host``, ``path``, ``verdict``) matches pages on its host and all subdomains by path prefix. The
    longest matching rule applies, and block takes precedence in a tie. If no rule matches, a page is blocked
    when its host's distrust exceeds its trust by at least ``threshold``, where seeds start with a score of 1.
    ``seeds`` (``host``, ``verdict``) defaults to the hosts where the rules give most pages the same verdict.

    Adds ``host`` (with A-Z lowercased), ``path``, ``rule`` (host and path, or null), ``trust``, ``distrust`` and
    ``verdict``. A null URL, or one without ``://``, gets an empty host and path, is excluded from the graph
    and is allowed. Null HTML has no links, and pages are never truncated. Duplicate rows are preserved, and
    duplicate links count once. Rules and seeds without a host or a valid verdict are ignored, and a null
    rule path matches every path. Existing columns with the output names are overwritten.
    """
    parsed_df = pages.withColumns(
        {"host": _ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    candidates_col = unique_column_name(parsed_df, "candidates")
    host_rules_df = _collect_rules_by_host(
        parsed_df.select("host").distinct(), rules
    ).withColumnRenamed("rules", candidates_col)
    matching_rules = F.filter(
        candidates_col, lambda rule: F.col("path").startswith(rule["path"])
    )
    rule_verdicts_df = _join_on_host(
        parsed_df, materialize(host_rules_df, "host-rules")
    ).withColumn(candidates_col, F.array_max(matching_rules))
    rule_verdicts_df = rule_verdicts_df.withColumns(
        {name: F.col(candidates_col)[name] for name in ("rule", "verdict")}
    ).drop(candidates_col)

    host_scores_df = compute_host_scores(
        extract_host_links(pages),
        _derive_majority_seeds(rule_verdicts_df) if seeds is None else seeds,
        damping,
        tolerance,
    )
    scored_df = _join_on_host(
        rule_verdicts_df, materialize(host_scores_df, "host-scores")
    )
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    graph_verdict = F.when(distrust - trust >= threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumns(
        {
            "trust": trust,
            "distrust": distrust,
            "verdict": F.coalesce("verdict", graph_verdict),
        }
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) links between hosts, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    links_df = pages.select(
        _ascii_lower(_extract_url_part(1)).alias("source"),
        F.explode(targets).alias("target"),
    )
    links_df = links_df.withColumn("target", _ascii_lower(F.col("target")))
    return links_df.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def compute_host_scores(
    links_df: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed.

    Each seed starts with a mass of 1. In each iteration, every host scales the mass it just received by
    ``damping`` and splits it evenly among its neighbours, until no host receives more than ``tolerance``. The
    totals are proportional to personalised PageRank but don't shrink as the graph grows, so the same
    threshold works for any graph size.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and the tolerance above 0")
    directed_edges = F.stack(
        F.lit(2), F.lit(ALLOW), "source", "target", F.lit(BLOCK), "target", "source"
    )
    edges_df = materialize(
        links_df.select(directed_edges.alias("verdict", "host", "next")), "host-links"
    )
    degrees_df = materialize(
        edges_df.groupBy("verdict", "host").agg(F.count("*").alias("degree")),
        "host-degrees",
    )

    mass_dfs = [
        materialize(
            _clean_host_rows(seeds)
            .select("verdict", "host", F.lit(1.0).alias("mass"))
            .distinct(),
            "seeds",
        )
    ]
    while (mass_dfs[-1].agg(F.max("mass")).first()[0] or 0) > tolerance:
        frontier_df = mass_dfs[-1].join(degrees_df, ["verdict", "host"])
        contributions_by_host = lookup_join(
            edges_df, frontier_df, ["verdict", "host"]
        ).groupBy("verdict", F.col("next").alias("host"))
        mass_dfs.append(
            materialize(
                contributions_by_host.agg(
                    F.sum(F.col("mass") * damping / F.col("degree")).alias("mass")
                ),
                "rank",
            )
        )
    score_aggs = (
        F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0)).alias(
            name
        )
        for verdict, name in ((ALLOW, "trust"), (BLOCK, "distrust"))
    )
    return reduce(DataFrame.unionByName, mass_dfs).groupBy("host").agg(*score_aggs)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _clean_host_rows(df: DataFrame) -> DataFrame:
    valid_df = df.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    return valid_df.withColumn("host", _ascii_lower(F.col("host")))


def _join_on_host(pages: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, which has one row per host. Adaptive query execution handles skewed hosts."""
    return pages.drop(*set(lookup_df.columns) - {"host"}).join(
        lookup_df, "host", "left"
    )


def _collect_rules_by_host(hosts_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each ``host`` and its parent domains, as structs that sort by precedence."""
    label_counts = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    domains_df = hosts_df.select(
        "host", F.explode(label_counts).alias("labels")
    ).withColumn("domain", F.expr("substring_index(host, '.', -labels)"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat("host", path)
    rule = F.struct(
        F.length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
        path.alias("path"),
    )
    domain_rules_df = _clean_host_rows(rules).select(
        F.col("host").alias("domain"), rule.alias("rule")
    )
    return (
        lookup_join(domains_df, domain_rules_df, ["domain"])
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _derive_majority_seeds(rule_verdicts_df: DataFrame) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) * 2 > F.count("*")

    return rule_verdicts_df.groupBy("host").agg(
        F.when(has_majority(ALLOW), ALLOW)
        .when(has_majority(BLOCK), BLOCK)
        .alias("verdict")
    )
