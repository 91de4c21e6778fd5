"""Extract a host's public suffix and registered domain using a table of rules in Public Suffix List format.

A ``rule`` is a suffix such as ``co.uk``, a wildcard such as ``*.ck``, or a wildcard exception such as ``!www.ck``.
Exceptions take precedence, followed by the longest matching rule. If none match, the suffix is the host's last label.
"""

from __future__ import annotations

from itertools import product
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    when,
)

from fareguard.llm.documents import lower_ascii
from fareguard.operators.columns import create_small_dataframe
from fareguard.operators.lookup import lookup_join

# Common second-level domains under country-code TLDs, and hosting services that give each customer a subdomain.
SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "govt",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
HOSTING_SUFFIXES = (
    "appspot.com",
    "azurewebsites.net",
    "blogspot.com",
    "cloudfront.net",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "vercel.app",
    "web.app",
)


def default_suffix_rules(spark: SparkSession) -> DataFrame:
    """Return fallback rules: common second-level domains under every two-letter TLD, plus hosting services."""
    cctld_rules = [
        f"{label}.{a}{b}"
        for label, a, b in product(
            SECOND_LEVEL_DOMAINS, ascii_lowercase, ascii_lowercase
        )
    ]
    return create_small_dataframe(
        spark,
        [{"rule": rule} for rule in [*cctld_rules, *HOSTING_SUFFIXES]],
        "rule string",
    )


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one rule per line from a text file, skipping blank lines and ``//`` comments."""
    rules = spark.read.text(path).select(
        regexp_extract("value", r"^\S*", 0).alias("rule")
    )
    return rules.filter((col("rule") != "") & ~col("rule").startswith("//"))


def with_domains(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suffix`` and ``domain`` to a DataFrame with one row per ``host``, ignoring any userinfo and port.

    A host that is itself a public suffix is its own domain. An IP address is also its own domain, with an empty suffix.
    """
    rule_suffix = regexp_replace(lower_ascii(col("rule")), "^!", "").alias("ending")
    rule_lookup = rules.groupBy(rule_suffix).agg(
        F.max(col("rule").startswith("!")).alias("is_exception")
    )
    max_labels = rule_lookup.agg(F.max(size(split("ending", r"\.")))).first()[0] or 1

    hostname = regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    parsed = hosts.withColumns({"name": hostname, "labels": split(hostname, r"\.")})
    length = col("length")
    suffixes = array(_last_labels(length), concat(lit("*."), _last_labels(length - 1)))
    candidates = parsed.withColumn(
        "length", explode(sequence(lit(1), least(size("labels"), lit(max_labels))))
    )
    matches = lookup_join(
        candidates.select("host", length, explode(suffixes).alias("ending")),
        rule_lookup,
        ["ending"],
    )
    suffix_length = coalesce(
        F.max(when(col("is_exception"), length - 1)), F.max(length)
    ).alias("length")

    is_ip_address = col("name").rlike(r"^(\[.*\]|[0-9.]+)\z")
    return (
        parsed.join(
            matches.groupBy("host").agg(suffix_length).hint("merge"), "host", "left"
        )
        .fillna(1, ["length"])
        .select(
            *hosts.columns,
            when(is_ip_address, "").otherwise(_last_labels(length)).alias("suffix"),
            when(is_ip_address, col("name"))
            .otherwise(_last_labels(length + 1))
            .alias("domain"),
        )
    )


def _last_labels(count: Column) -> Column:
    return call_function("substring_index", col("name"), lit("."), -count)
