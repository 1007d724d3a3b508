"""URL allow and block rules that reach the aliases of a page.

A rule speaks about a host and a path prefix.  Where no rule fits, a page shares
the fate of the addresses it redirects to, names as canonical, or is another
spelling of.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.llm.components import connected_components
from effectlab.llm.storage import materialize

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host, its subdomains and a path prefix, written ``host/path``."""

    verdict: str
    target: str

    @property
    def host(self) -> str:
        return self.target.partition("/")[0]

    @property
    def path(self) -> str:
        return self.target[len(self.host):]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits, or null."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(len(r.target)).alias("length"), F.lit(r.target).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits))


def plain_spelling(url: Column) -> Column:
    """One spelling for addresses that sites serve alike.

    Without scheme, ``www.`` or ``m.``, fragment, tracking parameters, a trailing slash and ``.html``.  A ``://``
    further on is escaped, so that no spelling reads as an address itself.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/|/index\.html?|\.html?)$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(?:utm_\w+|ref|fbclid|gclid)(?:=|$)"))
    spelling = F.concat(host, path, F.lit("?"), F.array_join(F.array_sort(kept), "&"))
    return F.replace(spelling, F.lit("://"), F.lit(":%2F%2F"))


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    last = F.element_at(steps, -1)
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done)
                         .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.array_append(done, step)))
    return F.concat(F.lit("/"), F.array_join(walked, "/"), F.when(last.isin(".", "..") & (F.size(walked) > 0), "/").otherwise(""))


def link_target(link: Column, page: Column) -> Column:
    """The address that a link on a page leads to: links may leave out the scheme, the host or the start of the path."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(page), r"(?s)^(.*/)", 1)
    full = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link))
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.startswith("?"), F.concat(site, path_of(page), link))
            .when(link.startswith("#"), F.concat(F.regexp_extract(page, r"(?s)^([^#]*)", 1), link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))
    parts = [F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)$", i) for i in (1, 2, 3)]
    return F.when(path_of(full).rlike(r"/\.\.?(?:/|$)"), F.concat(parts[0], _without_dots(parts[1]), parts[2])).otherwise(full)


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links from every page's address to those it redirects to or calls canonical, and from all of them to their plain spellings."""
    own = pages.where(host_of(F.col(url)) != "")
    declared = own.select(F.col(url).alias("a"), F.explode(F.array(
        F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))).alias("_to"))
    declared = declared.where(F.col("_to") != "").withColumn("_to", link_target(F.col("_to"), F.col("a")))
    declared = declared.where(host_of(F.col("_to")) != "")
    addresses = own.select(F.col(url).alias("a")).union(declared.select("_to"))
    return declared.union(addresses.select("a", plain_spelling(F.col("a")))).toDF("a", "b").distinct()


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page; such columns of the input are replaced.

    The longest fitting rule decides.  Without one, the rules of the page's
    aliases do: any allow among them wins, then any block, else ``default``.  An
    address that is null or has no ``://`` has no aliases.
    """
    judged = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = judged.withColumn("_hit", longest_rule(rules, F.col("host"), F.col("path")))
    groups = materialize(connected_components(alias_links(pages, url, html), "a", "b"), "aliases")
    ruled = groups.withColumn("_hit", longest_rule(rules, host_of(F.col("node")), path_of(F.col("node"))))
    spread = ruled.groupBy("component").agg(F.min("_hit.verdict").alias("_shared"))
    shared = groups.join(spread.where("_shared is not null"), "component").select(F.col("node").alias("_node"), "_shared")
    return (judged.join(shared, judged[url] == shared["_node"], "left")
            .withColumn("rule", F.col("_hit.rule"))
            .withColumn("verdict", F.coalesce("_hit.verdict", "_shared", F.lit(default)))
            .drop("_hit", "_node", "_shared"))
