"""URL filtering by written rules and, where none fits, by the reputation of the host.

Pages that a rule allows or blocks are labelled outcomes.  A host's share of
blocked pages is shrunk towards that of its registered domain, the domain's
towards its suffix, and the suffix's towards all pages.  Each level's prior is
a beta distribution whose strength follows from how much the members of that
level differ (beta-binomial moments), so a host with few labelled pages leans
on its domain.  A host is blocked only if the lower posterior bound of its
blocked share exceeds a threshold.

Everything is DataFrame work: a few grouped sums and one join by host.

Defined cases: a null url, or one without ``://``, has an empty host and path
and is judged like any host.  Without labelled outcomes all pages are allowed.
Repeated rows get equal verdicts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and starts the path, else null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        on_host = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fitting.append(F.when(on_host & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("string")


def suffix_of(host: Column, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*long_suffixes), last_two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> Column:
    """The registered domain: the suffix and the label before it."""
    long = F.substring_index(host, ".", -2).isin(*long_suffixes)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def strength() -> Column:
    """Prior strength of a level from its members' ``bad`` of ``seen`` outcomes, by beta-binomial moments.

    The between-member variance above what sampling explains gives the
    correlation ``rho`` of outcomes within a member; the prior then weighs
    ``(1 - rho) / rho`` outcomes.
    """
    seen, bad = F.sum("seen"), F.sum("bad")
    members = F.sum((F.col("seen") > 0).cast("double")) - 1
    share = F.try_divide(bad, seen)
    # Sum of seen * (bad / seen - share)^2, written with sums only.
    spread = F.sum(F.when(F.col("seen") > 0, F.col("bad") * F.col("bad") / F.col("seen"))) - bad * share
    room = seen - F.try_divide(F.sum(F.col("seen") * F.col("seen")), seen) - members
    noise = share * (1 - share)
    rho = F.when((noise > 0) & (room > 0), (spread - noise * members) / (noise * room))
    held = F.least(F.greatest(F.coalesce(rho, F.lit(0.1)), F.lit(0.001)), F.lit(0.999))
    return ((1 - held) / held).alias("strength")


def reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """``host, risk, lowest_risk``: posterior blocked share and its lower bound, from rows of ``host, bad, seen``.

    ``seen`` is 1 for a labelled page and 0 for another, ``bad`` is 1 for a
    blocked one.  Every host gets a row, labelled or not.
    """
    sums = [F.sum("seen").cast("double").alias("seen"), F.sum("bad").cast("double").alias("bad")]
    hosts = outcomes.groupBy("host").agg(*sums).withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))})
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("seen")), F.lit(0.0)).alias("risk")).first()["risk"]
    by_host, by_domain, by_suffix = (level.agg(strength()).first()["strength"] or 1.0 for level in (hosts, domains, suffixes))

    def posterior(prior: Column, weight: float) -> Column:
        return (F.col("bad") + prior * weight) / (F.col("seen") + weight)

    top = suffixes.select("suffix", posterior(F.lit(overall), by_suffix).alias("above"))
    middle = domains.join(top, "suffix").select("domain", posterior(F.col("above"), by_domain).alias("above"))
    risk = posterior(F.col("above"), by_host)
    deviation = F.sqrt(F.col("risk") * (1 - F.col("risk")) / (F.col("seen") + by_host + 1))
    return (
        hosts.join(middle, "domain")
        .withColumn("risk", risk)
        .select("host", "risk", F.greatest(F.col("risk") - deviations * deviation, F.lit(0.0)).alias("lowest_risk"))
    )


def judge(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, risk`` of every page; ``rules`` map a rule to allow or block."""
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    by_rule = F.when(F.col("rule").isin(*blocking), "block").when(F.col("rule").isNotNull(), "allow")
    seen = F.col("rule").isNotNull().cast("int")
    bad = F.coalesce((by_rule == "block").cast("int"), F.lit(0))
    known = reputation(ruled.select("host", bad.alias("bad"), seen.alias("seen")))
    by_host = F.when(F.col("lowest_risk") > threshold, "block").otherwise("allow")
    return ruled.join(known, "host").select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "risk")
