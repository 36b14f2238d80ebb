"""Judge urls by rules, and else by the reputation of their host.

A host's reputation is the share of its labelled pages that turned out bad. Most hosts have few labelled pages, so
their share is shrunk towards that of their registered domain, which is shrunk towards its suffix, and that towards the
share of all pages (empirical Bayes). At each level the counts follow a beta-binomial distribution; how strongly groups are
shrunk follows from how much they differ from one another. A url is blocked when even a low bound of its host's
posterior share is above a limit, so hosts about which little is known are let through.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import stored


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # this host and all its subdomains
    path: str  # the beginning of the path


#: Suffixes of two parts under which domains are registered, if no table of them is given; all others have one part.
TWO_PART_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": part(2)})


def _longest_rule(rules: Sequence[Rule]) -> F.Column:
    """A struct of the longest fitting rule's text and verdict, or null. Of equally long ones the first in order counts."""
    cases = [F.when((F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength(groups: DataFrame, prior: str) -> F.Column:
    """How many labelled pages the prior is worth, from how much the groups' shares differ (by moments)."""
    m, n = F.col(prior), F.col("n")
    inside = (m > 0) & (m < 1) & (n > 0)
    spread = F.coalesce(F.sum(F.when(inside, F.try_divide(n * F.pow(F.try_divide(F.col("bad"), n) - m, 2), m * (1 - m)))), F.lit(0.0))
    count = F.count_if(n > 0) - 1
    related = F.try_divide(spread - count, F.sum("n") - F.try_divide(F.sum(n * n), F.sum("n")) - count)
    strength = F.try_divide(F.lit(1.0), related) - 1
    return groups.agg(F.coalesce(F.when(related > 0, F.least(F.greatest(strength, F.lit(1.0)), F.lit(1000.0))), F.lit(1000.0))).scalar()


def host_reputation(outcomes: DataFrame, bound: float = 1.645, suffixes: DataFrame | None = None) -> DataFrame:
    """The posterior share of bad pages of each host in ``outcomes (host, bad)``.

    ``bad`` is a boolean, or null for a page without a label. Returns ``host, n, share, low``, where ``low`` lies
    ``bound`` standard deviations below the posterior mean ``share``. ``suffixes (suffix)`` holds the suffixes of two parts. Null hosts count as empty. Without any label all shares are 0.
    """
    hosts = outcomes.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(
        F.count("bad").cast("double").alias("n"), F.count_if("bad").cast("double").alias("bad"))
    two = F.substring_index("host", ".", -2)
    if suffixes is None:
        known = two.isin(*TWO_PART_SUFFIXES)
    else:
        hosts = hosts.join(suffixes.select(F.col("suffix").alias("_two")).distinct(), two == F.col("_two"), "left")
        known = F.col("_two").isNotNull()
    hosts = hosts.withColumn("suffix", F.when(known, two).otherwise(F.substring_index("host", ".", -1)))
    hosts = hosts.withColumn("domain", F.when(two == F.col("suffix"), F.substring_index("host", ".", -3)).otherwise(two))
    # each level is written once, since the next one reads it several times
    hosts = stored(hosts.select("host", "n", "bad", "suffix", "domain"), "hosts")
    total = lambda by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("n")), F.lit(0.0))).scalar()

    def shrunk(groups: DataFrame, prior: str) -> DataFrame:
        groups = groups.withColumn("strength", _strength(groups, prior))
        return groups.withColumn("share", (F.col("bad") + F.col("strength") * F.col(prior)) / (F.col("n") + F.col("strength")))

    by_suffix = shrunk(total(["suffix"]).withColumn("prior", overall), "prior").select("suffix", F.col("share").alias("prior"))
    by_suffix = stored(by_suffix, "suffixes")
    domains = shrunk(total(["suffix", "domain"]).join(by_suffix, "suffix"), "prior").select("domain", F.col("share").alias("prior"))
    domains = stored(domains, "domains")
    judged = shrunk(hosts.join(domains, "domain"), "prior")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    return judged.select("host", F.col("n").cast("long").alias("n"), "share", F.greatest(F.lit(0.0), F.col("share") - bound * deviation).alias("low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), limit: float = 0.5, bound: float = 1.645,
               suffixes: DataFrame | None = None) -> DataFrame:
    """Allow or block each row of ``pages (page_id, url)``.

    ``outcomes (url, bad)`` are pages with a known outcome (null: unknown). A rule fits its host and all subdomains if the path
    starts with the rule's; the longest decides. Where none fits, a url is blocked if the low bound of its host's share of
    bad pages is above ``limit``. Returns ``page_id, host, path, rule, verdict``, and ``share`` and ``low`` of the host (null if no
    outcome names it; it is allowed then). Repeated rows and null ids are kept; other columns are ignored.
    """
    hosts = host_reputation(with_url_parts(outcomes.select("url", "bad")), bound, suffixes).drop("n")
    judged = with_url_parts(pages.select("page_id", "url")).join(hosts, "host", "left").withColumn("fits", _longest_rule(rules))
    by_host = F.when(F.col("low") > limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", by_host).alias("verdict"), "share", "low")
