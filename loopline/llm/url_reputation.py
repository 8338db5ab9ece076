"""Judge page addresses by rules first, then by how pages of the same host turned out.

Pages with known outcomes (bad or not) are counted per host.  Few outcomes say
little about a host, so its rate is shrunk towards its registered domain's, that
one towards the public suffix's, and that one towards the overall rate.  How far
is learned from the counts: at each level a beta-binomial's concentration is
matched to how much the rates really differ.  A host is blocked when even the
lower bound of its posterior rate of bad pages exceeds a limit.

Defined results for odd input: an address that is null or has no ``://`` has an
empty host and path and is judged by the overall rate; hosts without outcomes
are judged by their domain, suffix or the overall rate; without any outcome
every host is allowed; repeated rows are judged alike; other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common public suffixes of several labels, as a default; pass a full list to be exact about the rest.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp",
                 "ne.jp", "or.jp", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.za")
BROADCAST_HOSTS = 500_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that covers an address, as a struct; null if none does.

    A rule covers its host and all subdomains, for paths that start with its own.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        covered = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(covered, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))) \
            .otherwise(found)
    return found


def _levels(host: Column, long_suffixes: Sequence[str]) -> list[Column]:
    """Public suffix and registered domain of a host, its port left out."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    suffix, domain = F.substring_index(name, ".", -1), F.substring_index(name, ".", -2)
    for n in sorted({s.count(".") + 1 for s in long_suffixes}):
        fits = F.substring_index(name, ".", -n).isin(*[s for s in long_suffixes if s.count(".") + 1 == n])
        suffix = F.when(fits, F.substring_index(name, ".", -n)).otherwise(suffix)
        domain = F.when(fits, F.substring_index(name, ".", -n - 1)).otherwise(domain)
    return [suffix.alias("suffix"), domain.alias("domain")]


def _shrunk(counts: DataFrame, prior: Column) -> DataFrame:
    """Add posterior counts ``a`` (bad) and ``b`` (good) under a beta prior around ``prior``.

    The pairwise correlation of outcomes within a group, matched to the squared
    deviations from the prior, gives the prior's weight in pages.
    """
    c = counts.withColumn("m", prior)
    spread = F.col("m") * (1 - F.col("m"))
    excess = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("m"), 2) - F.col("n") * spread)
    fit = c.agg(F.try_divide(excess, F.sum(F.col("n") * (F.col("n") - 1.0) * spread)).alias("rho")).first()
    rho = min(max(fit["rho"] or 0.0, 1e-3), 0.999)
    weight = 1.0 / rho - 1.0
    return c.withColumn("a", F.col("m") * weight + F.col("bad")) \
        .withColumn("b", (1 - F.col("m")) * weight + F.col("n") - F.col("bad")), weight


def host_reputation(hosts: DataFrame, outcomes: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Posterior rate of bad pages per host: host, bad_rate, bad_rate_sd.

    ``hosts`` has a column host, ``outcomes`` has host and bad (0 or 1; null is left out).
    """
    known = outcomes.where("bad is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")).select("host", *_levels(F.col("host"), long_suffixes), "n", "bad").checkpoint()
    total = known.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    overall = (total["bad"] + 0.5) / (total["n"] + 1.0) if total["n"] else 0.0
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    rate = F.col("a") / (F.col("a") + F.col("b"))
    suffixes, _ = _shrunk(known.groupBy("suffix").agg(*sums), F.lit(overall))
    suffixes = suffixes.select("suffix", rate.alias("suffix_rate"))
    domains, _ = _shrunk(known.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix"), F.col("suffix_rate"))
    domains = domains.select("domain", rate.alias("domain_rate"))
    seen, weight = _shrunk(known.join(domains, "domain"), F.col("domain_rate"))
    every = hosts.select("host").distinct().select("host", *_levels(F.col("host"), long_suffixes)) \
        .join(suffixes, "suffix", "left").join(domains, "domain", "left").join(seen.select("host", "a", "b"), "host", "left")
    mean = F.coalesce("domain_rate", "suffix_rate", F.lit(overall))
    a, b = F.coalesce("a", mean * weight), F.coalesce("b", (1 - mean) * weight)
    return every.select("host", (a / (a + b)).alias("bad_rate"),
                        F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))).alias("bad_rate_sd"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = (),
               page_id: str = "page_id", url: str = "url", most_bad: float = 0.5, deviations: float = 1.645,
               long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), bad_rate, bad_rate_bound.

    ``outcomes`` has the columns url and bad.  Without a rule a page is blocked
    if its host's posterior rate less ``deviations`` standard deviations is above ``most_bad``.
    """
    host, path = host_and_path(F.col(url))
    split = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    known = outcomes.select(host_and_path(F.col("url"))[0].alias("host"), F.col("bad").cast("long").alias("bad"))
    hosts = host_reputation(split, known, long_suffixes).checkpoint()
    # A short list goes to the pages, so those of one large host needn't meet in one task.
    hosts = F.broadcast(hosts) if hosts.count() <= BROADCAST_HOSTS else hosts
    judged = split.join(hosts, "host", "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    bound = F.greatest(F.lit(0.0), F.col("bad_rate") - deviations * F.col("bad_rate_sd"))
    return judged.select("page_id", "host", "path", rule["rule"].alias("rule"), F.coalesce(
        rule["verdict"], F.when(bound > most_bad, "block").otherwise("allow")).alias("verdict"),
        "bad_rate", bound.alias("bad_rate_bound"))
