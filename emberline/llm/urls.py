"""Url filtering by rules, and by trust and distrust that spread over links between hosts.

Pages that a rule judges make their host a seed of trust or of distrust.  Trust
follows links: who is linked from trusted hosts gains it.  Distrust goes against
them: who links to blocked hosts gains it.  Both are personalised PageRanks; a
host whose distrust outweighs its trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import free_names, stored
from emberline.sources.tables import read_table

#: Verdict and rule: a domain with all its subdomains, and the start of a path.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]

LINKED_HOST = r"(?i)href\s*=\s*[\"']?\s*(?:[a-z][a-z0-9+.\-]*:)?//([^/?#\"'\s>]+)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)``: pages of one host that link to another host."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)), lower_ascii))
    return (pages.select(host_of(F.col("url")).alias("source"), F.explode(targets).alias("target"))
            .where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("links")))


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, rounds: int = 40) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds(host, trust, distrust)``.

    Ends when no host's value changes by more than ``tolerance``, or after
    ``rounds`` rounds, when what is still to come is below ``damping ** rounds``.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("host"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links"))
    total = both.groupBy("kind", "giver").agg(F.sum("links").alias("total"))
    shares = stored(both.join(total, ["kind", "giver"]).select("kind", "giver", "host", (F.col("links") / F.col("total")).alias("share")), "shares")
    base = stored(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "value"))
                  .where("value > 0").withColumn("value", F.col("value") * (1 - damping)), "seeds")
    now = base
    for _ in range(0 if shares.isEmpty() else rounds):
        given = (now.withColumnRenamed("host", "giver").join(shares, ["kind", "giver"])
                 .select("host", "kind", (F.col("value") * F.col("share") * damping).alias("value"), F.lit(0.0).alias("was")))
        own = base.withColumn("was", F.lit(0.0)).unionByName(given).unionByName(
            now.select("host", "kind", F.lit(0.0).alias("value"), F.col("value").alias("was")))
        step = stored(own.groupBy("host", "kind").agg(F.sum("value").alias("value"), F.sum("was").alias("was")), "spread")
        now = step.drop("was")
        if step.agg(F.max(F.abs(F.col("value") - F.col("was")))).first()[0] <= tolerance:
            break
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], block_share: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides.  Without one, a page is blocked if distrust
    makes up more than ``block_share`` of its host's trust and distrust; hosts
    that neither reaches are allowed.  A null url, or one without ``://``, has an
    empty host and path and is allowed.  Columns of ``pages`` with the names of
    the result's columns are replaced.  The rules become one expression, which
    suits some hundreds of them.
    """
    if names := free_names(pages, ("spread_verdict",)):
        return judge_urls(pages.withColumnsRenamed(names), rules, block_share).withColumnsRenamed({new: c for c, new in names.items()})
    own = pages.drop("host", "path", "rule", "verdict")
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    judged = (own.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
              .withColumns({"rule": rule, "verdict": verdict}))
    share = lambda says: F.avg(F.when(F.col("verdict") == says, 1.0).otherwise(0.0))
    seeds = judged.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")).where("trust + distrust > 0")
    blocked = (spread(seeds, host_links(pages)).where(F.col("distrust") > block_share * (F.col("trust") + F.col("distrust")))
               .select("host", F.lit("block").alias("spread_verdict")))
    return (judged.join(blocked, "host", "left")
            .withColumn("verdict", F.coalesce("verdict", "spread_verdict", F.lit("allow")))
            .select(*own.columns, "host", "path", "rule", "verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
