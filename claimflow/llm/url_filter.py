"""URL filter: explicit rules, then an empirical-Bayes reputation of the host.

Pages that a rule judges are the labelled outcomes. Each host's share of blocked pages is
shrunk towards that of its registered domain, the domain's towards that of its suffix, and
the suffix's towards that of all pages, by beta-binomial priors whose strength is estimated
from how much the groups differ. A page without a rule is blocked when its host's share is
above one half with a safe margin, so hosts about which little is known are let through.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tokens import LOWER, UPPER
from claimflow.operators.graph import checkpointed

# Standard deviations between a host's mean share and the bound that decides.
MARGIN = 1.645
BLOCKED_SHARE = 0.5

# Suffixes of several labels under which sites are registered; all others have one label.
SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "uk.com", "us.com", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.il", "co.id",
    "ac.jp", "co.jp", "ne.jp", "or.jp", "co.kr", "com.cn", "com.hk", "com.tw", "com.sg", "com.my", "com.ph", "com.vn", "co.th",
    "com.ar", "com.br", "com.co", "com.mx", "com.pe", "com.tr", "com.ua", "com.pl", "com.eg", "com.ng", "com.pk", "com.sa",
)


class Rule(NamedTuple):
    verdict: str  # allow or block
    pattern: str  # host and the beginning of a path


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def url_part(url: str, part: int) -> Column:
    """Host (1) or path (2) of a URL; empty for null and for texts without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def _fits(rule: Rule) -> Column:
    host, slash, path = rule.pattern.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)


def _first_fit(rules: tuple[Rule, ...], field: str) -> Column:
    """That field of the longest rule that fits host and path, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r.pattern))
    return F.coalesce(*(F.when(_fits(r), F.lit(getattr(r, field))) for r in longest_first), F.lit(None).cast("string"))


def _shrunk(groups: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Add ``a`` and ``b`` of each group's beta posterior, given its parent's ``mean``.

    The prior's mean is the parent's; its strength comes from the method of moments over
    all groups that have outcomes.
    """
    near = groups.join(parent, key, "left").withColumn("m", F.least(F.greatest("mean", F.lit(1e-4)), F.lit(1 - 1e-4))).drop("mean")
    spread = F.pow(F.col("blocked") - F.col("n") * F.col("m"), F.lit(2)) / (F.col("n") * F.col("m") * (1 - F.col("m")))
    known = near.where("n > 0").agg(F.sum(spread).alias("s"), F.count("*").alias("g"), F.sum("n").alias("total"))
    # With correlation r within groups, the sum's mean is g + r (total - g).
    correlation = F.when(F.col("total") > F.col("g"), (F.col("s") - F.col("g")) / (F.col("total") - F.col("g")))
    bounded = F.least(F.greatest(F.coalesce(correlation, F.lit(0.5)), F.lit(0.01)), F.lit(0.9))
    strength = known.select(1 / bounded - 1).first()[0]
    return near.withColumn("k", F.lit(strength)).select(
        *groups.columns, (F.col("k") * F.col("m") + F.col("blocked")).alias("a"), (F.col("k") * (1 - F.col("m")) + F.col("n") - F.col("blocked")).alias("b")
    )


def _last_labels(n: int) -> Column:
    return F.substring_index("host", ".", -n)


def _site(suffixes: tuple[str, ...]) -> tuple[Column, Column]:
    """Registered domain and suffix of ``host``, by the longest of the suffixes that it ends in."""
    domain, suffix = _last_labels(2), _last_labels(1)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        fits = _last_labels(n).isin(*(s for s in suffixes if s.count(".") + 1 == n))
        domain, suffix = F.when(fits, _last_labels(n + 1)).otherwise(domain), F.when(fits, _last_labels(n)).otherwise(suffix)
    return domain, suffix


def host_reputation(judged: DataFrame, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """Posterior of each host's blocked share from pages ``(host, verdict)``; null verdicts are unlabelled.

    Returns ``host``, ``blocked_share`` (posterior mean) and ``blocked_bound`` (mean less
    ``MARGIN`` standard deviations). A host's registered domain is one label more than the one of
    ``suffixes`` that it ends in, or else its last two labels.
    """
    domain, suffix = _site(suffixes)
    counts = [F.count("verdict").alias("n"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")]
    # All levels are estimated from these counts, so that the pages are read for them once.
    hosts = checkpointed(judged.groupBy("host").agg(*counts))
    hosts = hosts.withColumn("domain", domain).withColumn("suffix", suffix)
    sums = [F.sum("n").alias("n"), F.sum("blocked").alias("blocked")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums).withColumn("everything", F.lit(1))
    mean = (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")
    top = suffixes.groupBy("everything").agg(((F.sum("blocked") + 0.5) / (F.sum("n") + 1)).alias("mean"))
    by_suffix = _shrunk(suffixes, top, "everything").select("suffix", mean)
    by_domain = _shrunk(domains, by_suffix, "suffix").select("domain", mean)
    total = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    return _shrunk(hosts, by_domain, "domain").select(
        "host", (F.col("a") / total).alias("blocked_share"), (F.col("a") / total - MARGIN * deviation).alias("blocked_bound")
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """Allow or block every page of ``(page_id, url, ...)`` by its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (pattern of the longest rule that fits,
    else null), ``verdict`` and, for pages without a rule, the host's ``blocked_bound``. A rule
    holds for its host and all subdomains. Null and malformed URLs have an empty host and path
    and are judged like pages of one unknown host. Repeated rows stay. ``suffixes`` are those of
    several labels, such as co.uk, under which sites are registered.
    """
    parts = pages.select("page_id", F.translate(url_part("url", 1), UPPER, LOWER).alias("host"), url_part("url", 2).alias("path"))
    judged = parts.withColumn("rule", _first_fit(rules, "pattern")).withColumn("verdict", _first_fit(rules, "verdict"))
    reputation = host_reputation(judged, suffixes).select("host", "blocked_bound")
    by_host = F.when(F.col("blocked_bound") > BLOCKED_SHARE, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_bound")).alias("blocked_bound"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
