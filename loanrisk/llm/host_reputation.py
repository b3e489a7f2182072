"""Filter urls by hand-written rules and the reputation of their hosts.

A host's share of good pages is estimated by empirical Bayes: the pages of a
public suffix set the prior of its registered domains, those of a domain the
prior of its hosts. Hosts with few labelled pages stay close to their domain.
A host is blocked if even a cautious bound of its share is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import texts

#: Verdicts by host and path; they hold for all subdomains and all paths that begin so, and the longest wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Public suffixes of two labels; any other suffix is the last label.
SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "org.uk")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, "^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))
    return texts.lower_ascii(host), path


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host."""
    two = F.substring_index(host, ".", -2)
    suffix = F.when(two.isin(*SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))
    labels = F.size(F.split(suffix, "\\.")) + 1
    domain = F.when(labels == 3, F.substring_index(host, ".", -3)).otherwise(two)
    return domain, suffix


def _prior_weight(groups: DataFrame) -> float:
    """How many pages the parent's share counts for, by the method of moments.

    The spread of the groups' shares around ``prior`` beyond chance gives the correlation of pages in a group.
    """
    expected = F.col("n") * F.col("prior")
    chance = expected * (1 - F.col("prior"))
    beyond, pairs = groups.agg(
        F.sum((F.col("good") - expected) ** 2 - chance), F.sum(chance * (F.col("n") - 1))
    ).first()
    correlation = beyond / pairs if pairs else 0.0
    return min(1000.0, max(1.0, 1 / correlation - 1)) if correlation > 0 else 1000.0


def host_reputation(outcomes: DataFrame, caution: float = 1.645) -> DataFrame:
    """``host``, ``n`` labelled pages, ``share`` (posterior mean of good pages) and ``bound`` below it.

    ``outcomes`` has one row per page: ``host`` and ``good`` (0 or 1, null if nobody labelled the page). A host
    without labelled pages has the share of its domain, or else of its suffix or of all pages. The bound lies
    ``caution`` posterior standard deviations below the mean. Rows with a null host are left out.
    """
    counts = outcomes.where("host is not null").groupBy("host").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("n")
    )
    domain, suffix = _domain(F.col("host"))
    hosts = texts.stored(counts.withColumns({"domain": domain, "suffix": suffix}), "host_outcomes")
    good, n = hosts.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    above = hosts.select("suffix").distinct().withColumn("prior", F.lit((good + 1) / (n + 2)))
    for name, parent in (("suffix", "suffix"), ("domain", "suffix"), ("host", "domain")):
        groups = hosts.groupBy(*{name, parent}).agg(F.sum("good").alias("good"), F.sum("n").alias("n")).join(above, parent)
        weight = _prior_weight(groups)
        share = (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)
        groups = groups.withColumn("share", share)
        above = groups.select(name, F.col("share").alias("prior"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1))
    return groups.select("host", "n", "share", (F.col("share") - caution * spread).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, least: float = 0.5, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bound`` and ``verdict`` to pages (replacing columns of these names).

    ``outcomes`` holds the labelled pages (``host``, ``good``). ``verdict`` is the rule's, else ``allow`` if the
    host's bound reaches ``least`` and ``block`` if not. Null and broken urls have an empty host, judged like any.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).drop("bound")
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    every = outcomes.select("host", F.col("good").cast("long").alias("good")).unionByName(pages.select(host.alias("host"), F.lit(None).cast("long").alias("good")))
    judged = judged.join(texts.stored(host_reputation(every).select("host", "bound"), "host_reputation"), "host", "left")
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("bound") >= least, "allow").otherwise("block")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    The number that ends a page's path is the id of the document taken from it, whose quality label is the
    page's outcome.
    """
    pages = texts.read(spark, tables_dir, "pages").select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    document = F.regexp_extract(path, "/([0-9]{1,18})(?:[./][a-z]*)?$", 1)
    labels = texts.read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    outcomes = pages.select(host.alias("host"), document.try_cast("long").alias("doc_id"))
    return judge_urls(pages, outcomes.join(labels, "doc_id").select("host", "good")).select("page_id", "host", "path", "rule", "verdict", "bound")
