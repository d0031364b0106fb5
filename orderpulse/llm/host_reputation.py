"""Which web pages to keep, by rules and by the reputation of their hosts.

Labelled pages say how often a host's pages are good. Few hosts have many, so
their shares are shrunk by beta-binomial priors: from the suffix to the
registered domain, and from there to the host. A host is blocked only when even
the upper bound of its posterior is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.blocks import stored

LEAST_GOOD = 0.5
DEVIATIONS = 1.64
#: Second-level names below which country domains register their customers.
SHARED_NAMES = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
SUFFIX = rf"(?:(?:{'|'.join(SHARED_NAMES)})\.[a-z]{{2}}|[^.]+)$"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``; A-Z are lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def sources_of_documents(pages: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Which document each page became, and the host and first part of the path it was fetched from.

    The last number in a page's path is the id of the document made from it;
    pages without one are left out. Columns: the page's id, ``doc_id``,
    ``host`` and ``path``.
    """
    path = path_of(F.col(url_column))
    number = F.try_to_number(F.regexp_extract(path, r"/([0-9]{1,18})[^0-9]*$", 1), F.lit("9" * 18)).cast("bigint")
    return pages.select(id_column, number.alias("doc_id"), host_of(F.col(url_column)).alias("host"), F.regexp_extract(path, "^/([^/]*)/", 1).alias("path")).where("doc_id IS NOT NULL")


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url", least_good: float = LEAST_GOOD) -> DataFrame:
    """A verdict for each page: ``allow`` or ``block``.

    ``outcomes`` holds page ids and ``good`` (1 or 0). ``rules`` maps a host
    with a path, like ``example.com/en/``, to a verdict for that host and its
    subdomains where the url's path starts with the rule's; the longest rule
    that fits wins over the reputation. Columns: the id, ``host``, ``path``,
    ``rule`` (NULL if none fits), ``verdict``, ``reputation`` (posterior mean
    of the host) and ``labelled`` (its labelled pages). A NULL url, or one
    without ``://``, has an empty host and path. Repeated pages are judged each
    time; outcomes with NULLs are ignored, and of several for a page the worst
    counts.
    """
    located = pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    known = outcomes.select(F.col(id_column).alias("id"), F.col("good")).dropna().groupBy("id").agg(F.min("good").alias("good"))
    hosts = located.join(known, "id", "left").groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good"))
    reputation = host_reputation(stored(hosts, "hosts"))
    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        rule = F.when(_fits(name), F.lit(name)).otherwise(rule)
    said = F.lit(None).cast("string")
    for name, verdict in rules.items():
        said = F.when(F.col("rule") == name, verdict).otherwise(said)
    blocked = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return (
        located.withColumn("rule", rule)
        .join(reputation, "host", "left")
        .select("id", "host", "path", "rule", F.coalesce(said, blocked).alias("verdict"), "reputation", F.col("n").alias("labelled"))
        .withColumnRenamed("id", id_column)
    )


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain that somebody registered, and the suffix below which they did.

    The suffix is the last label, or the last two where a country has shared
    names, as in ``co.uk``. Users, ports and a final dot don't count. A numeric
    address is its own domain and has no suffix.
    """
    bare = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    bare = F.regexp_replace(bare, r"\.$", "")
    numeric = bare.rlike(r"^(?:[0-9.]+|\[.*)$")
    domain = F.when(numeric, bare).otherwise(F.regexp_extract(bare, rf"(?:^|\.)((?:[^.]+\.)?{SUFFIX})", 1))
    return domain, F.when(numeric, "").otherwise(F.regexp_extract(bare, rf"(?:^|\.)({SUFFIX})", 1))


def host_reputation(hosts: DataFrame) -> DataFrame:
    """Posterior share of good pages for each host, and its upper bound.

    ``hosts`` has one row for each host, with ``n`` labelled pages of which
    ``good`` are good. It is read several times, so it should be a stored table.
    """
    domain, suffix = registered_domain(F.col("host"))
    named = hosts.withColumn("domain", domain).withColumn("suffix", suffix)
    domains = named.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = F.lit(((total["good"] or 0.0) + 1) / ((total["n"] or 0) + 2))
    suffixes, _ = _posterior(suffixes, overall, "suffix_mean")
    domains, _ = _posterior(domains.join(suffixes.select("suffix", "suffix_mean"), "suffix"), F.col("suffix_mean"), "domain_mean")
    judged, strength = _posterior(named.join(domains.select("domain", "domain_mean"), "domain"), F.col("domain_mean"), "reputation")
    deviation = F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("n") + strength + 1))
    return judged.select("host", "n", "reputation", (F.col("reputation") + DEVIATIONS * deviation).alias("upper"))


def _posterior(groups: DataFrame, parent: Column, name: str) -> tuple[DataFrame, float]:
    """Means under a beta prior around the parent's, as strong as the groups are alike."""
    chi = F.pow(F.col("good") - F.col("n") * parent, 2) / (F.col("n") * parent * (1 - parent))
    seen = groups.where("n > 0").agg(F.sum(chi).alias("chi"), F.count("*").alias("groups"), F.sum("n").alias("n")).first()
    alike = ((seen["chi"] or 0.0) - seen["groups"]) / max((seen["n"] or 0) - seen["groups"], 1)
    strength = min(max(1 / alike - 1, 2.0), 1000.0) if alike > 0 else 1000.0
    return groups.withColumn(name, (parent * strength + F.col("good")) / (strength + F.col("n"))), strength
