"""URL filtering by rules and by the reputation of hosts.

A host's share of good pages is uncertain when few of its pages are labelled. It is
therefore shrunk towards its registered domain's share, that one towards its suffix's, and
that one towards the overall share. How strongly each level pulls is estimated from how
much the shares of that level differ (beta-binomial priors fitted by moments). A host is
blocked once even the upper bound of its share lies below what is asked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import stored

#: (verdict, host, path); the longest rule that fits decides.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = [
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "com.br", "com.cn", "co.in", "co.jp", "co.kr",
    "com.mx", "co.nz", "com.tr", "co.za",
]

#: Least share of good pages, and the width of its bound in standard deviations.
MIN_GOOD, BOUND = 0.5, 1.645
#: Limits of a prior's weight, in pages.
LEAST_PRIOR, MOST_PRIOR = 1.0, 1000.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, NULL without one.

    A rule fits its host and all hosts below it where the path starts with its path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def prior_weight(groups: DataFrame) -> float:
    """How many pages the parent's share counts for, from groups with ``good`` and ``n``.

    The more the groups' shares differ beyond what chance explains, the less it is.
    """
    pages, good, groups_seen, squares, fit = (
        groups.where("n > 0")
        .agg(F.sum("n"), F.sum("good"), F.count("*"), F.sum(F.col("n") ** 2), F.sum(F.col("good") ** 2 / F.col("n")))
        .first()
    )
    if not pages or squares == pages**2:
        return MOST_PRIOR
    mean = good / pages
    chance = mean * (1 - mean)
    between = (fit / pages - mean**2 - chance * groups_seen / pages) / (1 - squares / pages**2)
    return max(LEAST_PRIOR, min(MOST_PRIOR, chance / between - 1)) if between > 0 else MOST_PRIOR


def host_reputation(pages: DataFrame) -> DataFrame:
    """(host, n_labelled, good_share, upper_bound) for every host of ``pages``.

    ``pages`` has ``host`` and ``good``: 1, 0 or NULL for a page without a label. Hosts without
    labelled pages get their domain's, suffix's or the overall share; that is 0.5 without any.
    """
    hosts = pages.groupBy("host").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n"))
    hosts = stored(hosts.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}), "host-outcomes")
    counts = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    good, labelled = suffixes.agg(F.sum("good"), F.sum("n")).first()
    overall = good / labelled if labelled else 0.5

    def shrunk(weight: float, parent: Column) -> Column:
        return (F.col("good") + weight * parent) / (F.col("n") + weight)

    suffix_shares = suffixes.select("suffix", shrunk(prior_weight(suffixes), F.lit(overall)).alias("suffix_share"))
    domain_shares = domains.join(suffix_shares, "suffix").select(
        "domain", shrunk(prior_weight(domains), F.col("suffix_share")).alias("domain_share")
    )
    weight = prior_weight(hosts)
    shares = hosts.join(domain_shares, "domain").withColumn("good_share", shrunk(weight, F.col("domain_share")))
    deviation = F.sqrt(F.col("good_share") * (1 - F.col("good_share")) / (F.col("n") + weight + 1))
    return shares.select(
        "host", F.col("n").alias("n_labelled"), "good_share", (F.col("good_share") + BOUND * deviation).alias("upper_bound")
    )


def filter_urls(
    pages: DataFrame, key: str = "page_id", url: str = "url", good: str = "good",
    rules: Sequence[tuple[str, str, str]] = RULES, min_good: float = MIN_GOOD,
) -> DataFrame:
    """A verdict for every row of ``pages``: allow or block.

    Returns the key, ``host``, ``path``, ``rule`` (the longest that fits, else NULL), ``verdict``
    (the rule's, else by reputation), ``good_share`` and ``upper_bound``. ``good`` is the column
    of labelled outcomes. A NULL URL or one without ``://`` has an empty host and path. Repeated
    rows and NULL keys stay, further columns are ignored and an empty table gives no rows.
    """
    parts = pages.select(pages[key].alias("key"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"), pages[good].alias("good"))
    judged = parts.join(host_reputation(parts), "host").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_reputation = F.when(F.col("upper_bound") < min_good, "block").otherwise("allow")
    return judged.select(
        F.col("key").alias(key), "host", "path", "found.rule", F.coalesce("found.verdict", by_reputation).alias("verdict"),
        "good_share", "upper_bound",
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page's URL.

    A page's path ends in the number of the document it shows; that document's quality
    label is the page's outcome.
    """
    pages, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("pages", "labels"))
    number = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1) as bigint)")
    outcomes = labels.groupBy(F.col("doc_id").alias("shown")).agg(F.min("quality").alias("good"))
    return filter_urls(pages.select("page_id", "url", number.alias("shown")).join(outcomes, "shown", "left"))
