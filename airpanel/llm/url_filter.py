"""Allow and block rules for urls, carried over redirects and canonical links to their aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.llm.components import connected_components

Rule = tuple[str, str, str]  # verdict (allow or block), host, path prefix
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1]), len(r[2]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def alias_verdicts(links: DataFrame, rules: list[Rule], source: str = "source", target: str = "target") -> DataFrame:
    """``url`` and ``inherited`` verdict of every url whose aliases have one by rule.

    Urls that redirects or canonical links connect are aliases. One allow rule among them outweighs
    any number of block rules.
    """
    aliases = connected_components(links, source, target)
    ruled = aliases.withColumn("own", matching_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"])
    verdicts = ruled.groupBy("component").agg(F.min("own").alias("inherited")).where("inherited is not null")
    return aliases.join(verdicts, "component").select(F.col("node").alias("url"), "inherited")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule],
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page: by its own longest rule, else by its aliases, else allow.

    ``links`` has the columns ``source`` and ``target``: urls joined by a redirect or canonical
    link. Returns ``id_col``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and
    ``decided_by`` (rule, alias or default), one row per page. A null url or one without ``://`` has
    an empty host and path, fits no rule and is allowed. Repeated rows are each judged; links with
    a null end are ignored; empty tables are fine; other columns are ignored.
    """
    inherited = alias_verdicts(links, rules)
    own = pages.select(F.col(id_col), F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"),
                       url_path(F.col(url_col)).alias("path"))
    own = own.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return own.join(inherited, "url", "left").select(
        id_col, "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"),
        F.when(F.col("own").isNotNull(), "rule").when(F.col("inherited").isNotNull(), "alias").otherwise("default").alias("decided_by"))
