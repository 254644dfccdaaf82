"""URL filtering in which decisions also hold for aliases of a page.

Two addresses are aliases if a redirect or a canonical link leads from one to
the other, over any number of steps.  A block rule on one address then blocks
all its aliases, unless a rule allows one of them explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import connected_components, cut_lineage

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that track a visit and don't change the page.
TRACKING = r"(?:utm_\w+|fbclid|gclid|ref)=[^&]*"


@dataclass(frozen=True)
class UrlRule:
    """``block`` or ``allow`` for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for a null url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.  ``rules`` is a short list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def address(url: Column) -> Column:
    """One number for all spellings of an address: scheme, ``www.``, fragment, last slash and tracking don't count."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), TRACKING, "")
    return F.xxhash64(F.regexp_replace(host_of(url), r"^www\.|:(?:80|443)$", ""), F.regexp_replace(path_of(url), "/+$", ""),
                      F.regexp_replace(query, "^&+|&+$|&+(?=&)", ""))


def resolve(page: Column, target: Column) -> Column:
    """The full address that ``target`` means on ``page``; null if there is none, as for ``mailto:``."""
    site = F.regexp_extract(page, r"^([^:/?#]+://[^/?#]*)", 1)
    path, query = F.regexp_extract(page, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1), F.regexp_extract(page, r"^[^?#]*(\?[^#]*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, "[^/]*$", ""))
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), F.lit(None))
            .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^[^:]+:", 0), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path, target))
            .when(target.startswith("#"), F.concat(site, path, query, target))
            .otherwise(F.concat(site, folder, target)))
    # "." and ".." in the path
    steps = F.split(F.regexp_replace(F.regexp_extract(full, r"^[^:]+://[^/?#]*([^?#]*)", 1), r"/\.\.?$", "$0/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda way, step: F.when(step == ".", way).when(
        step == "..", F.slice(way, 1, F.greatest(F.size(way) - 1, F.lit(1)))).otherwise(F.concat(way, F.array(step))))
    return F.when(full.rlike(r"^[^:]+://[^?#]*/\.\.?(?:[/?#]|$)"), F.concat(
        F.regexp_extract(full, r"^[^:]+://[^/?#]*", 0), F.array_join(walked, "/"), F.regexp_extract(full, r"[?#].*$", 0))).otherwise(full)


#: How markup writes the characters of an address; the ampersand comes last, since it starts the others.
ENTITIES = {"/": "sol|#47|#x2f", ":": "colon|#58|#x3a", "?": "quest|#63|#x3f", "=": "equals|#61|#x3d", "%": "percnt|#37|#x25",
            "'": "apos|#39|#x27", "#": "num|#35|#x23", "&": "amp|#38|#x26"}


def plain_address(written: Column) -> Column:
    """An address as markup writes it, with its entities decoded."""
    plain = written
    for character, names in ENTITIES.items():
        plain = F.regexp_replace(plain, f"(?i)&(?:{names});", character)
    return F.when(written.contains("&"), plain).otherwise(written)


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(url, target): the canonical link and the refresh redirect that a page's markup declares, if any.

    Relative targets start from the page's address, or from its ``base`` tag.
    """
    source = F.col(f"`{html}`")
    tags = F.concat(F.regexp_extract_all(source, F.lit(r"(?i)<link\s[^>]*rel\s*=\s*[\"']?canonical[^>]*>"), F.lit(0)),
                    F.regexp_extract_all(source, F.lit(r"(?i)<meta\s[^>]*http-equiv\s*=\s*[\"']?refresh[^>]*>"), F.lit(0)))
    target = lambda tag: F.regexp_extract(tag, r"(?i)(?:\shref\s*=\s*[\"']?|;\s*url\s*=\s*[\"']?)([^\"'\s>]+)", 1)
    base = F.regexp_extract(source, r"(?i)<base\s(?:[^>]*\s)?href\s*=\s*[\"']?([^\"'\s>]+)", 1)
    # decoded inside the list, so that each address is decoded once and not wherever it is used
    found = F.transform(tags, lambda tag: F.struct(plain_address(target(tag)).alias("target"), plain_address(base).alias("base")))
    return (pages.select(F.col(f"`{url}`").alias("url"), F.explode(found).alias("link")).where("url is not null")
            .select("url", "link.*").where("target <> ''")
            .withColumn("base", F.when(F.col("base") != "", resolve(F.col("url"), F.col("base"))))
            .select("url", resolve(F.coalesce("base", "url"), F.col("target")).alias("target")).where("target is not null"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], redirects: DataFrame | None = None, url: str = "url",
               html: str = "html", key: str = "page_id") -> DataFrame:
    """(key, host, path, rule, verdict) for every page.

    A page with a rule of its own gets that rule's verdict.  Any other page is
    allowed if an alias is allowed by a rule, blocked if an alias is blocked, and
    allowed if neither is the case.  ``redirects(url, target)`` adds links from a
    crawl's log to those that pages declare.
    """
    links = declared_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target").where("url is not null and target is not null"))
    links = cut_lineage(links.distinct())
    edges = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(edges)

    judged = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url")).select(
        "key", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn(
        "own", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("node", address(F.col("url")))
    # the ends of links count as well, whether or not they were crawled
    ends = links.select(F.explode(F.array("url", "target")).alias("url"))
    rated = judged.select("node", "own.verdict").union(
        ends.select(address(F.col("url")), matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"]))
    group = F.coalesce("component", "node")
    decided = (rated.where("verdict is not null").distinct().join(groups, "node", "left").groupBy(group.alias("group"))
               .agg(F.min("verdict").alias("alias_verdict")))  # "allow" comes before "block"
    return (judged.join(groups, "node", "left").withColumn("group", group).join(decided, "group", "left")
            .select(F.col("key").alias(key), "host", "path", "own.rule",
                    F.coalesce("own.verdict", "alias_verdict", F.lit("allow")).alias("verdict")))
