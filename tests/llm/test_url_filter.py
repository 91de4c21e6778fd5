import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from fareguard.llm import jobs, jobs_sql
from fareguard.llm.beta import beta_quantile
from fareguard.llm.public_suffixes import (
    default_suffix_rules,
    read_suffix_list,
    with_domains,
)
from fareguard.llm.url_filter import UrlRule, filter_urls, compute_host_reputation
from tests.llm.corpora import create_dataframe, query_duckdb, write_table
from tests.support import assert_same_rows, get_physical_plan

# All URLs are synthetic.
URL_RULE_CASES = {
    "HTTPS://WWW.Example.COM/en/A?x=/y#z": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
    "http://a.example.com/EN/1": ("a.example.com", "/EN/1", "com/", "allow"),
    "http://É.net/fr/#a://b": ("É.net", "/fr/", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "http://a.com?next=/en/": ("a.com", "", None, "allow"),
    "://net/es/\nx": ("net", "/es/\nx", "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://{'a.' * 5000}org/{'p' * 50_000}": (
        f"{'a.' * 5000}org",
        f"/{'p' * 50_000}",
        None,
        "allow",
    ),
}


def create_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for i in range(n_pages)
    ]
    return spark.createDataFrame(
        [*rows, ("http://new.spam.test/", None)], "url string, bad boolean"
    )


def reference_beta_quantile(a, b, probability):
    """Compute a beta quantile by bisection, expanding the CDF as a power series around the nearer endpoint."""

    def beta_cdf(x, a, b):
        if x > 0.5:
            return 1 - beta_cdf(1 - x, b, a)
        log_first_term = (
            a * math.log(x)
            + b * math.log1p(-x)
            + math.lgamma(a + b)
            - math.lgamma(a + 1)
            - math.lgamma(b)
        )
        k = np.arange(100 + 3 * (a + b))
        return (
            math.exp(log_first_term)
            + np.exp(
                log_first_term + np.log(x * (a + b + k) / (a + 1 + k)).cumsum()
            ).sum()
        )

    low, high = 0, 1
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if beta_cdf(mid, a, b) < probability else (low, mid)
    return low


def reference_reputation(counts):
    """Compute the posterior mean and lower bound of the bad rate for three-label hostnames, without Spark."""
    totals = {}
    for host, host_counts in counts.items():
        for depth in range(4):
            node = tuple(host.split(".")[::-1][:depth])
            totals[node] = np.add(totals.get(node, 0), host_counts)
    rates = {(): (totals[()][0] + 0.5) / (totals[()][1] + 1)}
    weights = {}
    for depth in (1, 2, 3):
        nodes, excess_variance, scale = (
            [node for node in totals if len(node) == depth],
            0,
            0,
        )
        for (n_bad, n_pages), (parent_bad, parent_pages) in (
            (totals[node], totals[node[:-1]]) for node in nodes
        ):
            if n_pages and 0 < parent_bad < parent_pages:
                pooled_rate = parent_bad / parent_pages
                sibling_fraction = 1 - n_pages / parent_pages
                excess_variance += (
                    n_pages
                    * (n_bad / n_pages - pooled_rate) ** 2
                    / (pooled_rate * (1 - pooled_rate))
                    - sibling_fraction
                )
                scale += (n_pages - 1) * sibling_fraction
        prior_strength = (
            np.clip(scale / excess_variance - 1, 1, 1000)
            if excess_variance > 0
            else 1000
        )
        for node in nodes:
            weights[node] = totals[node][1] + prior_strength
            rates[node] = (
                totals[node][0] + prior_strength * rates[node[:-1]]
            ) / weights[node]
    shapes = {
        node: (weights[node] * rates[node], weights[node] * (1 - rates[node]))
        for node in nodes
    }
    return {
        ".".join(node[::-1]): (
            rates[node],
            reference_beta_quantile(*shapes[node], 0.05),
        )
        for node in nodes
    }


@pytest.mark.parametrize("share", [0.001, 0.05, 0.4])
def test_beta_quantiles_match_reference(spark, share):
    shapes = [
        (a, b)
        for a in (1e-9, 0.01, 0.5, 2.5, 30.0, 2000.0)
        for b in (1e-9, 0.02, 0.5, 1.0, 7.0, 3000.0)
    ]
    shapes_df = spark.createDataFrame([*shapes, (3e8, 7e8)], "a double, b double")
    actual = [
        value
        for (value,) in shapes_df.select(
            beta_quantile(col("a"), col("b"), share)
        ).collect()
    ]
    assert actual[:-1] == pytest.approx(
        [reference_beta_quantile(a, b, share) for a, b in shapes], abs=1e-7
    )
    assert actual[-1] == pytest.approx(0.3, abs=1e-4)


def test_posterior_of_sparsely_labeled_hosts_matches_reference(spark):
    rng, counts = random.Random(4), {}
    for suffix, mean_rate in (("test", 0.2), ("example", 0.5), ("invalid", 0.8)):
        for site, site_rate in enumerate(
            rng.betavariate(4 * mean_rate, 4 - 4 * mean_rate) for _ in range(12)
        ):
            for pages in range(6):
                rate = rng.betavariate(3 * site_rate + 0.01, 3.01 - 3 * site_rate)
                counts[f"h{pages}.s{site}.{suffix}"] = (
                    sum(rng.random() < rate for _ in range(pages)),
                    pages,
                )
    pages = spark.createDataFrame(
        [(f"http://{host}/",) for host in counts], "url string"
    )
    verdicts = filter_urls(pages, create_outcomes_df(spark, counts)).collect()
    expected = reference_reputation(counts)
    for row in verdicts:
        assert (row.bad_rate, row.bad_rate_bound) == pytest.approx(
            expected[row.host], abs=1e-7
        )
        assert (row.verdict == "block") == (expected[row.host][1] > 0.5)
    assert 20 < sum(row.verdict == "block" for row in verdicts) < 150


def test_suffix_rules_resolve_registered_domains(spark, tmp_path):
    (tmp_path / "list").write_text(
        "// A comment\n\nshops.test\n*.city.test\n!www.city.test\nA.B.shops.test remark\n"
    )
    custom_cases = {
        "x.y.shops.test": ("shops.test", "y.shops.test"),
        "x.y.a.b.shops.test": ("a.b.shops.test", "y.a.b.shops.test"),
        "x.y.north.city.test": ("north.city.test", "y.north.city.test"),
        "x.www.city.test": ("city.test", "www.city.test"),
        "x.other.test.": ("test", "other.test"),
        "": ("", ""),
    }
    default_cases = {
        "www.a.gov.uk": ("gov.uk", "a.gov.uk"),
        "www.b.gov.uk": ("gov.uk", "b.gov.uk"),
        "a.github.io": ("github.io", "a.github.io"),
    }
    for rules, expected in (
        (read_suffix_list(spark, f"{tmp_path}/list"), custom_cases),
        (default_suffix_rules(spark), default_cases),
    ):
        hosts_df = spark.createDataFrame([(host,) for host in expected], "host string")
        assert {
            row.host: row[1:] for row in with_domains(hosts_df, rules).collect()
        } == expected


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    pages = [*enumerate(URL_RULE_CASES), (None, ""), (2, "http://example.com/en/1")]
    write_table(
        tmp_path, "labels", [(1, 1, None), (1, 1, 0), (None, 0, 1), (2, None, None)]
    )
    verdicts_df = jobs.url_verdicts(spark, write_table(tmp_path, "pages", pages))
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(verdicts_df))
    assert_same_rows(
        [row[:5] for row in verdicts_df.collect()],
        [(page_id, *URL_RULE_CASES[url]) for page_id, url in pages],
    )


def test_rule_host_is_case_insensitive_and_path_is_case_sensitive(spark, tmp_path):
    pages_df = create_dataframe(
        spark,
        tmp_path,
        [(1, "http://www.spam.test/Ads"), (2, "http://spam.test/ads")],
        "pages",
    )
    verdicts_df = filter_urls(
        pages_df, create_outcomes_df(spark, {}), [UrlRule("block", "Spam.TEST", "/Ads")]
    )
    assert {row.page_id: row.verdict for row in verdicts_df.collect()} == {
        1: "block",
        2: "allow",
    }


def test_sample_pages_match_sql(spark, small_dir):
    verdicts = jobs.url_verdicts(spark, small_dir).collect()
    assert_same_rows(
        [row[:4] for row in verdicts],
        query_duckdb(small_dir, jobs_sql.URL_RULE_MATCHES),
    )
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 0.5 for row in verdicts)


def test_reputation_propagates_from_suffix_to_domain_to_host(
    spark, tmp_path, broadcasting
):
    counts = {f"h{n}.site{n // 3}.test": (n % 3, 20) for n in range(60)}
    counts |= {f"h{n}.spam.test": (19, 20) for n in range(4)} | {
        f"site{n}.invalid": (18, 20) for n in range(12)
    }
    counts |= {"unlucky.site1.test": (1, 1), "hacked.site2.test": (60, 60)}
    expected = {
        "new.spam.test/": "block",
        "new.spam.test/appeal": "allow",
        "unheard-of.invalid/": "block",
        "hacked.site2.test/": "block",
        "h6.site2.test/": "allow",
        "unlucky.site1.test/": "allow",
        "unheard-of.test/": "allow",
    }
    pages_df = create_dataframe(
        spark, tmp_path, [(1, f"http://{address}") for address in expected], "pages"
    )
    verdicts_df = filter_urls(
        pages_df,
        create_outcomes_df(spark, counts),
        [UrlRule("allow", "spam.test", "/appeal")],
    )
    assert {
        row.host + row.path: row.verdict for row in verdicts_df.collect()
    } == expected


def test_single_host_uses_default_prior_for_all_three_shrinkage_levels(spark):
    hosts = [
        "a.b.shop.co.uk",
        "user@www.shop.test:8080",
        "10.0.0.1:80",
        "localhost",
        "co.uk",
    ]
    pages_df = spark.createDataFrame(
        [(f"http://{host}/",) for host in hosts], "url string"
    )
    actual = {
        row.host: row
        for row in compute_host_reputation(
            pages_df, create_outcomes_df(spark, {hosts[0]: (3, 4)})
        ).collect()
    }
    assert [(actual[host].domain, actual[host].suffix) for host in hosts] == [
        ("shop.co.uk", "co.uk"),
        ("shop.test", "test"),
        ("10.0.0.1", ""),
        ("localhost", "localhost"),
        ("co.uk", "co.uk"),
    ]
    rate = 3.5 / 5
    assert actual["localhost"].bad_rate == pytest.approx(rate)
    for _ in range(3):
        rate = (3 + 10 * rate) / 14
    assert actual[hosts[0]].bad_rate == pytest.approx(rate)
    assert actual[hosts[0]].bad_rate_bound == pytest.approx(
        reference_beta_quantile(14 * rate, 14 * (1 - rate), 0.05)
    )
