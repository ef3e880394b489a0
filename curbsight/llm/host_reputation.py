"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

A host's bad-page rate is estimated by empirical Bayes. At each level of the hierarchy (host,
registered domain, suffix, all pages), rates follow a beta distribution centred on the parent's
rate, with a concentration fitted per level by the method of moments. A host with many labelled
pages is scored mostly on its own data; one with few or none shrinks towards its domain's rate,
which in turn shrinks towards its suffix's.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.operators.skew import lookup
from curbsight.workspace import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
_LEVELS = ["suffix", "domain", "host"]
# Bounds on the strength of the parent's prior, as a pseudo-count of labelled pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0
# Integration grid in standard deviations: dense near the mode and extending far into the tails.
_QUADRATURE_NODES = np.sinh(np.linspace(-4.5, 4.5, 161)) / 3


class UrlRule(NamedTuple):
    """A ``verdict`` for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z.

    Returns an empty string if the URL is null or has no host.
    """
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL is null or has no host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each page's ``url``, given ``outcomes_df`` with ``url`` and ``bad`` columns.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is
    blocked when its host's bad-page rate exceeds ``max_bad_rate`` with the given posterior
    ``confidence``. For each input row, including duplicates, returns ``page_id``, ``host``,
    ``path``, ``rule`` (null if none matches), ``verdict`` and the remaining columns of
    :func:`host_reputation`.

    Null and malformed URLs are grouped under the empty host. With no labelled outcomes, only rules
    block pages. Other columns are ignored.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed_df = pages_df.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    unlabelled_df = pages_df.select("url", F.lit(None).cast("boolean"))
    all_urls_df = outcomes_df.select("url", F.col("bad").cast("boolean")).union(
        unlabelled_df
    )
    reputation_df = materialize(host_reputation(all_urls_df, confidence, suffixes))

    def build_decision(rule: Column, verdict: Column) -> Column:
        return F.struct(rule.cast("string").alias("rule"), verdict.alias("verdict"))

    rule_decisions = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            build_decision(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    fallback_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    decision = F.coalesce(
        *rule_decisions, build_decision(F.lit(None), fallback_verdict)
    )
    return (
        lookup(parsed_df, reputation_df, "host")
        .withColumn("decided", decision)
        .select("page_id", "host", "path", "decided.*", *reputation_df.columns[1:])
    )


def host_reputation(
    outcomes_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate per host in ``outcomes_df``, where a null ``bad`` is unlabelled.

    Returns ``host``, ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, the posterior mean
    ``bad_rate``, and ``bad_rate_bound``, the lower credible bound at the given ``confidence``.
    """
    by_host = outcomes_df.groupBy(url_host(F.col("url")).alias("host"))
    counts_df = by_host.agg(
        F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad")
    )
    hosts_df = materialize(
        counts_df.withColumns(_domain_and_suffix(F.col("host"), suffixes))
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_labelled", "n_bad")
    ]
    n_labelled, n_bad = hosts_df.agg(*sum_exprs).first()

    posterior_df = None
    for depth in range(len(_LEVELS)):
        groups_df = hosts_df.groupBy(*_LEVELS[: depth + 1]).agg(*sum_exprs)
        if posterior_df is None:
            groups_df = groups_df.withColumn(
                "prior", F.lit((n_bad + 1) / (n_labelled + 2))
            )
        else:
            parents_df = posterior_df.select(
                *_LEVELS[:depth], F.col("bad_rate").alias("prior")
            )
            groups_df = lookup(groups_df, parents_df, _LEVELS[:depth])
        groups_df = materialize(groups_df)
        prior_strength = _estimate_prior_strength(groups_df)
        alpha = prior_strength * F.col("prior") + F.col("n_bad")
        concentration = prior_strength + F.col("n_labelled")
        posterior_df = groups_df.withColumn("bad_rate", alpha / concentration)
    lower_bound = beta_quantile(alpha, concentration - alpha, 1 - confidence).alias(
        "bad_rate_bound"
    )
    return posterior_df.select(
        *reversed(_LEVELS), "n_labelled", "n_bad", "bad_rate", lower_bound
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Compute the quantile of each row's beta distribution at ``probability``.

    The density is integrated in log-odds space, where it is smooth and unimodal for any shape.
    """

    @F.arrow_udf("double")
    def quantile(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        a = alphas.to_numpy()[:, None]
        b = betas.to_numpy()[:, None]
        rows = np.arange(len(alphas))
        edges = np.log(a / b) + _QUADRATURE_NODES * np.sqrt(
            1 / a + 1 / a**2 + 1 / b + 1 / b**2
        )
        midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
        log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
        mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(
            edges
        )
        excess_mass = mass.cumsum(axis=1) - probability * mass.sum(
            axis=1, keepdims=True
        )
        bin_idx = rows, (excess_mass >= 0).argmax(axis=1)
        log_odds = (
            edges[:, 1:][bin_idx]
            - np.diff(edges)[bin_idx] * excess_mass[bin_idx] / mass[bin_idx]
        )
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)

    return quantile(alpha, beta)


def _domain_and_suffix(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the registered domain and public suffix. An IP address is its own domain."""
    hostname = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    suffix_pattern = "|".join([*map(re.escape, suffixes), "[^.]*"])
    is_ip = hostname.rlike(r"^([\d.]+|\[.*\])$")
    domain = F.regexp_extract(
        hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))$", 1
    )
    return {
        "domain": F.when(is_ip, hostname).otherwise(domain),
        "suffix": F.when(is_ip, "").otherwise(
            F.regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})$", 1)
        ),
    }


def _estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate the beta prior's concentration from overdispersion relative to a binomial."""
    n = F.col("n_labelled").cast("double")
    prior = F.col("prior")
    overdispersion = (F.col("n_bad") - n * prior) ** 2 / (n * prior * (1 - prior)) - 1
    moments_df = groups_df.filter(n > 1).agg(
        F.try_divide(F.sum(overdispersion), F.sum(n - 1))
    )
    correlation = moments_df.first()[0]
    if correlation is None:
        return _WEAKEST_PRIOR
    return max(_WEAKEST_PRIOR, 1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1)
