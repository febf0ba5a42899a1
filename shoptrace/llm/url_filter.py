"""URL filtering with an index of pattern rules.

A rule is a regular expression over ``host + path`` with an action and a weight.
Running every rule on every url costs rules x urls, so each rule is filed under
the rarest of its literal tokens (runs of letters and digits that any matching url
must hold), with rarity counted over the urls at hand. A url fetches the rules
filed under its own tokens and only those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported; ``tokens`` are literals every match contains as whole
    tokens; among matching rules the one with the greatest ``weight`` decides."""

    name: str
    action: str
    regex: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(host: str, path: str, action: str) -> UrlRule:
    """Fits ``host`` and its subdomains where the url's path starts with ``path``.
    Site rules outweigh word rules; among them the longest wins."""
    inner = path.split("/")[1:-1]  # the last part may go on in the url
    tokens = tuple(t for t in re.split(TOKEN, host.lower()) + re.split(TOKEN, "/".join(inner)) if t)
    return UrlRule(host + path, action, rf"(?s)^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tokens,
                   1000 + len(host + path))


def word_rule(words: str, action: str = "block") -> UrlRule:
    """Fits urls that hold the words, joined by any single separator, anywhere."""
    parts = tuple(words.lower().split())
    body = "[^a-z0-9]".join(map(re.escape, parts))
    return UrlRule("", action, rf"(?is)(?:^|[^a-z0-9]){body}(?:[^a-z0-9]|$)", parts, len(words))


SITE_RULES = (
    site_rule("org", "/", "allow"),
    site_rule("example.org", "/es/", "block"),
    site_rule("example.org", "/en/1", "block"),
    site_rule("com", "/fr/", "allow"),
    site_rule("com", "/de/", "block"),
)
# Words of advertising, gambling and adult sites.
WORD_RULES = tuple(word_rule(w) for w in (
    "casino", "poker", "betting", "jackpot", "cheap pills", "viagra", "cialis", "pharmacy online", "porn", "xxx",
    "escort", "adult", "free money", "payday loan", "warez", "crack", "keygen", "torrent", "replica watches",
    "ads", "adserver", "doubleclick", "popunder", "clickbait"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a url without ``://``."""
    u = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(u, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(u, parts, 2)


def _tokens(address: Column) -> Column:
    # only A-Z matter here: tokens are ASCII
    return F.array_distinct(F.array_remove(F.split(F.lower(address), TOKEN), ""))


def index_rules(addresses: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """One row per rule, filed under the literal token that fewest addresses hold.

    ``addresses`` has a column ``token``. A rule without a literal token cannot be
    filed and raises ValueError."""
    bare = [r.regex for r in rules if not r.tokens]
    if bare:
        raise ValueError(f"rules without a literal token: {bare}")
    spark = addresses.sparkSession
    table = spark.createDataFrame(
        [(i, r.name, r.action, r.regex, r.weight, list(dict.fromkeys(r.tokens))) for i, r in enumerate(rules)],
        "rule_no int, rule string, action string, regex string, weight int, tokens array<string>")
    literals = table.select("rule_no", F.explode("tokens").alias("token"))
    seen = addresses.join(F.broadcast(literals.select("token").distinct()), "token", "left_semi").groupBy(
        "token").agg(F.count(F.lit(1)).alias("n"))
    rarest = literals.join(seen, "token", "left").groupBy("rule_no").agg(
        F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    return table.drop("tokens").join(rarest, "rule_no")


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES + WORD_RULES, url: str = "url",
                default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to every row.

    ``rule`` is the deciding site rule's text, null when a word rule or the default
    decided. Equal urls are judged once. Null urls and urls without ``://`` have empty
    host and path and get the default. Repeated rows stay; columns named host, path,
    rule or verdict are replaced.
    """
    host, path = split_url(F.col(url))
    rest = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    if not rules:
        return rest.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    address = F.concat("host", "path")
    tokens = rest.select("host", "path").distinct().select(
        "host", "path", address.alias("address"), F.explode(_tokens(address)).alias("token"))
    index = index_rules(tokens, rules)
    # a rule list is written by people; the index has one row per rule
    best = tokens.join(F.broadcast(index), "token").where(F.expr("address rlike regex")).groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "action"), F.struct("weight", "rule_no")).alias("hit"))
    return rest.join(best, ["host", "path"], "left").withColumns({
        "rule": F.when(F.col("hit.rule") != "", F.col("hit.rule")),
        "verdict": F.coalesce("hit.action", F.lit(default))}).drop("hit")


def judged_pages(spark, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
