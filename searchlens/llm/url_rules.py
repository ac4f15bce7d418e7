"""Allow and block rules for page addresses, carried over to their aliases."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.operators.components import connected_components
from searchlens.sources.staging import Staging, finish

# Host and start of the path, and what happens to pages that it fits.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, *_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def absolute(target: Column, url: Column) -> Column:
    """``target`` as a whole address, read as a link of the page at ``url``.

    Steps like ``../`` stay as written.
    """
    scheme = F.regexp_extract(url, r"^([^/?#]*?:)//", 1)
    site = F.regexp_extract(url, r"^[^/?#]*?://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"^[^/?#]*?://[^/?#]*(/(?:[^?#]*/)?)?", 1)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def html_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` of the canonical links and page refreshes in ``html``."""
    tag = r"""(?is)<(?:link|meta)\b[^>]*(?:rel=["']?canonical|http-equiv=["']?refresh)[^>]*>"""
    target = r"""(?i)(?:href=["']?|url=["']?)([^"'\s>]+)"""
    tags = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(tag), F.lit(0))).alias("tag"))
    found = tags.select("url", F.regexp_extract("tag", target, 1).alias("target")).where("target <> ''")
    return found.select("url", absolute(F.col("target"), F.col("url")).alias("target"))


def _fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, action)`` of each address's longest rule.

    An address looks up its host's suffixes, then only path starts as long as one
    of the paths known for the suffix, so a host with many rules is not compared
    with each of them.
    """
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    looked = addresses.select("host", "path", F.explode(suffixes).alias("rule_host")).join(lengths, "rule_host")
    looked = looked.select("host", "path", "rule_host", F.explode("lengths").alias("length"))
    looked = looked.where(F.length("path") >= F.col("length")).withColumn("rule_path", F.expr("left(path, length)"))
    fits = looked.join(rules, ["rule_host", "rule_path"])
    best = F.max(F.struct(F.length("rule"), F.length("rule_host"), F.col("action") == "allow", "rule", "action"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.action")


def judge_pages(pages: DataFrame, links: DataFrame, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, component)`` for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; ``links`` has ``url`` and ``target``,
    one row per redirect or canonical link. A rule is a host and the start of a
    path; it fits that host and its subdomains, and the longest fitting rule
    decides. A page that no rule fits takes the decision of the addresses that
    reach each other over links: allow if one of them is explicitly allowed, else
    block if one is blocked, else allow.

    A null address, or one without ``://``, has an empty host and path and no
    rule, and is allowed unless a link ties it to a blocked page. Null links are
    ignored; repeated pages are each judged; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    staging = Staging(spark, "url-rules")
    listed = spark.createDataFrame(list(rules), "rule string, action string").select(
        "rule", "action", F.regexp_extract("rule", "^([^/]*)", 1).alias("rule_host"),
        F.regexp_extract("rule", "^[^/]*(.*)$", 1).alias("rule_path"),
    )
    links = links.select(F.col("url").alias("a"), F.col("target").alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = staging.save(links)
    pages = staging.save(
        pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    )
    targets = links.select(F.col("a").alias("url")).union(links.select("b")).distinct()
    addresses = targets.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = pages.select("host", "path").union(addresses.select("host", "path")).distinct()
    decided = staging.save(_fitting_rules(known, listed))

    classes = staging.save(connected_components(links, staging))
    members = addresses.join(decided, ["host", "path"]).join(classes.withColumnRenamed("node", "url"), "url")
    shared = members.groupBy("component").agg(
        F.when(F.max((F.col("action") == "allow").cast("int")) == 1, "allow").otherwise("block").alias("shared")
    )
    aliases = classes.join(shared, "component", "left").withColumnRenamed("node", "url")
    result = pages.join(decided, ["host", "path"], "left").join(aliases, "url", "left")
    return finish(
        result.select(
            "page_id", "host", "path", "rule", F.coalesce("action", "shared", F.lit("allow")).alias("verdict"),
            "component",
        ),
        staging,
    )
