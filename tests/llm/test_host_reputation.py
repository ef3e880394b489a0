"""Tests for URL rules and host reputation. All hosts are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbsight.llm.host_reputation import beta_quantile, filter_urls, host_reputation
from curbsight.llm.queries import URL_RULES, url_verdicts
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def expected_rule_match(page_id, url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        page_id,
        host,
        path,
        *max(matches, key=lambda x: len(x[0]), default=(None, "allow")),
    )


def make_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, total) in counts.items()
        for i in range(total)
    ]
    return spark.createDataFrame(rows, OUTCOMES_SCHEMA)


def test_sample_verdicts_follow_rules_then_reputation(sample):
    pages = sample.rows("pages")
    expected = {
        row["page_id"]: expected_rule_match(row["page_id"], row["url"]) for row in pages
    }
    actual = sample.run(url_verdicts).collect()
    assert_same_rows(
        [row[:4] for row in actual], [row[:4] for row in expected.values()]
    )
    for row in actual:
        reputation_verdict = "block" if row.bad_rate_bound > 0.3 else "allow"
        assert row.verdict == (
            expected[row.page_id][4] if row.rule else reputation_verdict
        )
    assert any(0 < row.n_bad < row.n_labelled for row in actual)


def test_handles_edge_case_urls_without_outcomes(spark, nothing_fits_broadcast):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://?a",
        "http://com",
        "http://com/",
        "a://xcom/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a?b#c",
        "h://a.www.example.com/en/",
        "h://example.com/EN/",
    ]
    urls += ["h://awww.example.com/en/", "h://example.com/en", "h://example.com:80/en/"]
    urls += [
        "h://a.net#/fr/",
        "?u=h://a.net/fr/://b.com/",
        "h://a\n.net/fr/\n",
        "h://[::1]:80/",
    ]
    urls += ["h://É.NET/es/", "h://" + "a." * 50_000 + "net/es/" + "x" * 100_000]
    rows = [*enumerate(urls), (8, urls[8]), (None, urls[9])]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    actual = filter_urls(pages, make_outcomes_df(spark, {}), URL_RULES)
    assert_same_rows(
        actual.select(actual.columns[:5]), [expected_rule_match(*row) for row in rows]
    )


def test_hosts_with_few_outcomes_inherit_domain_reputation(spark):
    counts = {
        f"h{n}.{name}.test": (2, 60)
        for n in range(6)
        for name in ("fine", "nice", "good")
    }
    counts |= {f"h{n}.junk.test": (55, 60) for n in range(6)}
    counts |= {"unlucky.fine.test": (1, 1), "reformed.junk.test": (0, 90)}
    counts |= {"hacked.nice.test": (60, 90)}
    expected = {
        "new.junk.test": "block",
        "new.fine.test": "allow",
        "unlucky.fine.test": "allow",
        "reformed.junk.test": "allow",
        "hacked.nice.test": "block",
        "unheard.example": "allow",
    }
    pages = spark.createDataFrame(
        [(1, f"h://{h}") for h in expected], "page_id long, url string"
    )
    actual = filter_urls(pages, make_outcomes_df(spark, counts), max_bad_rate=0.2)
    assert_same_rows(actual.select("host", "verdict"), expected.items())


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(3, 6, 30), 12)
    rates = rng.beta(25 * domain_rates, 25 * (1 - domain_rates))
    true_rates = {f"h{n}.d{n // 12}.test": rate for n, rate in enumerate(rates)}
    counts = {
        host: (int(rng.binomial(8, rate)), 8) for host, rate in true_rates.items()
    }
    rows = host_reputation(make_outcomes_df(spark, counts)).collect()
    estimates = np.array(
        [[row.bad_rate, row.n_bad / 8, row.bad_rate_bound] for row in rows]
    )
    errors = estimates - [[true_rates[row.host]] for row in rows]
    assert np.square(errors[:, 0]).mean() < 0.5 * np.square(errors[:, 1]).mean()
    assert (errors[:, 2] < 0).mean() == pytest.approx(0.95, abs=0.07)


def test_extracts_registered_domains_and_suffixes(spark):
    expected = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me@www.site.test.:8080", "site.test", "test"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.7", "192.0.2.7", ""),
        ("", "", ""),
    ]
    actual = host_reputation(
        make_outcomes_df(spark, {row[0]: (0, 1) for row in expected})
    )
    assert_same_rows(actual.select("host", "domain", "suffix"), expected)


def test_beta_quantiles_match_simulation(spark):
    shapes = [
        (a, b) for a in (0.01, 0.5, 1.0, 4.0, 300.0) for b in (1.0, 2.0, 30.0, 5000.0)
    ]
    df = spark.createDataFrame(shapes, "a double, b double")
    for a, b, actual in df.select(
        "*", beta_quantile(F.col("a"), F.col("b"), 0.05)
    ).collect():
        simulated = np.quantile(np.random.default_rng(0).beta(a, b, 100_000), 0.05)
        assert actual == pytest.approx(simulated, abs=0.01)
