"""Filter URLs by explicit rules, falling back to an empirical Bayes host reputation when no rule matches.

Labelled pages provide a count of bad outcomes per host. The model is hierarchical: a host's true rate has a beta
prior centred on its registered domain's rate, the domain's on its public suffix's rate, and the suffix's on the
global rate. The prior strength at each level is estimated from the data. A host with few labels therefore shrinks
towards its domain's rate, and is blocked only if the lower quantile of its posterior exceeds the threshold.

Only built-in Spark SQL functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    struct,
    when,
)

from fareguard.llm.beta import beta_quantile
from fareguard.llm.documents import lower_ascii, unnest_documents
from fareguard.llm.public_suffixes import default_suffix_rules, with_domains
from fareguard.llm.storage import scratch_tables, store
from fareguard.operators.lookup import lookup_join

ALLOW, BLOCK = "allow", "block"

LEVELS = ("suffix", "domain", "host")

# Bounds on the prior strength, in pages, and the default used when there is too little data to estimate it.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

# Rounding can produce a rate of exactly 0 or 1, but beta shape parameters must be positive.
MIN_SHAPE = 1e-12


class UrlRule(NamedTuple):
    """Rule matching ``host`` (case-insensitive) and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked when its bad page rate exceeds ``max_bad_rate`` with probability ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95


def extract_url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
    suffix_rules_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to rows with a ``url``.

    ``outcomes_df`` has a ``url`` and a boolean ``bad`` per labelled page. The longest matching rule applies, and block
    rules win ties. A null URL or one without ``://`` gets an empty host, which is treated like any other host.
    Null outcomes are ignored and duplicates are counted each time; with no outcomes, only rules can block. Every row
    is returned regardless of URL length, and the new columns overwrite existing columns of the same name. Empty input
    produces empty output.
    """
    url = col("url").cast("string")
    parsed_df = pages_df.select(
        struct("*").alias("row"),
        extract_url_host(url).alias("host"),
        extract_url_path(url).alias("path"),
    )
    reputation_df = compute_host_reputation(
        pages_df, outcomes_df, settings, suffix_rules_df
    ).select("host", "bad_rate", "bad_rate_bound")
    matched_df = lookup_join(parsed_df, reputation_df, ["host"], "left").withColumn(
        "fitting", _match_longest_rule(rules)
    )
    reputation_verdict = when(
        col("bad_rate_bound") > settings.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return unnest_documents(
        matched_df,
        host=col("host"),
        path=col("path"),
        rule=col("fitting.rule"),
        verdict=coalesce("fitting.verdict", reputation_verdict),
        bad_rate=col("bad_rate"),
        bad_rate_bound=col("bad_rate_bound"),
    )


def compute_host_reputation(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
    suffix_rules_df: DataFrame | None = None,
) -> DataFrame:
    """Return each host's ``domain``, ``suffix``, ``labelled`` and ``bad`` counts, ``bad_rate`` and its lower bound.

    ``bad_rate`` is the mean of the beta posterior and ``bad_rate_bound`` is its lower quantile. ``suffix_rules_df``
    holds rules as defined in :mod:`fareguard.llm.public_suffixes` and defaults to the common ones.
    """
    host = extract_url_host(col("url").cast("string")).alias("host")
    is_bad = col("bad").cast("boolean")
    observations_df = outcomes_df.select(host, is_bad).unionByName(
        pages_df.select(host), allowMissingColumns=True
    )
    counts_df = observations_df.groupBy("host").agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    with scratch_tables(pages_df.sparkSession) as materialize:
        domains_df = with_domains(
            materialize(counts_df),
            (
                default_suffix_rules(pages_df.sparkSession)
                if suffix_rules_df is None
                else suffix_rules_df
            ),
        )
        hosts_df = materialize(domains_df.withColumn("root", lit("")))
        totals = F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
        global_rate = (col("bad") + 0.5) / (col("labelled") + 1)
        level_df, key_cols = hosts_df.groupBy("root").agg(*totals).withColumn(
            "bad_rate", global_rate
        ), ["root"]
        for level in LEVELS:
            parent_cols = [
                col(field).alias(f"parent_{field}")
                for field in ("labelled", "bad", "bad_rate")
            ]
            parents_df = level_df.select(*key_cols, *parent_cols)
            nodes_df = materialize(
                lookup_join(
                    hosts_df.groupBy(*key_cols, level).agg(*totals),
                    parents_df,
                    key_cols,
                )
            )
            level_df, key_cols = _with_posterior(
                nodes_df, _estimate_prior_strength(nodes_df)
            ), [*key_cols, level]
        rates = col("bad_rate"), 1 - col("bad_rate")
        shape_params = [
            greatest(col("weight") * rate, lit(MIN_SHAPE)) for rate in rates
        ]
        lower_bound = beta_quantile(*shape_params, 1 - settings.confidence)
        return store(
            level_df.select(
                *reversed(LEVELS),
                "labelled",
                "bad",
                "bad_rate",
                lower_bound.alias("bad_rate_bound"),
            )
        )


def _estimate_prior_strength(nodes_df: DataFrame) -> float:
    """Estimate the beta prior strength, in pages, from overdispersion among sibling nodes (method of moments)."""
    page_count = col("labelled")
    parent_count = col("parent_labelled")
    pooled_rate = col("parent_bad") / parent_count
    sibling_share = 1 - page_count / parent_count
    informative_df = nodes_df.filter(
        (page_count > 0) & (col("parent_bad") > 0) & (col("parent_bad") < parent_count)
    )
    chi_square = F.pow(col("bad") - page_count * pooled_rate, 2) / (
        page_count * pooled_rate * (1 - pooled_rate)
    )
    excess, scale = informative_df.agg(
        F.sum(chi_square - sibling_share), F.sum((page_count - 1) * sibling_share)
    ).first()
    if not scale:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def _with_posterior(nodes_df: DataFrame, prior_strength: float) -> DataFrame:
    """Add the beta-binomial posterior mean as ``bad_rate`` and its effective sample size in pages as ``weight``."""
    weight = col("labelled") + prior_strength
    return nodes_df.withColumns(
        {
            "bad_rate": (col("bad") + prior_strength * col("parent_bad_rate")) / weight,
            "weight": weight,
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest rule matching a row's host and path, or null if none does."""
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {verdict}")
        is_match = concat(lit("."), "host").endswith(
            lower_ascii(lit(f".{host}"))
        ) & col("path").startswith(path)
        candidates.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )
