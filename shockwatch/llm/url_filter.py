"""Allow and block lists for URLs.

A URL is expanded into all pairs of a host suffix and a path prefix that are no
longer than those of any rule.  Rules and expressions meet in an equi-join on a short prefix of their hash; the full
digest then confirms the match, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockwatch.llm.common import ascii_lower
from shockwatch.operators.joins import join_groups

HASH_DIGITS = 8
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _slashes(path: Column) -> Column:
    return F.size(F.split(path, "/")) - 1


def _host_suffixes(host: Column, most: int) -> Column:
    """The last label of ``host``, the last two and so on, up to ``most`` labels."""
    return F.transform(F.sequence(F.lit(1), F.least(_labels(host), F.lit(most))),
                       lambda n: F.call_function("substring_index", host, F.lit("."), -n))


def _folders(path: Column, most: int) -> Column:
    """The empty path and every prefix of ``path`` that ends in one of its first ``most`` slashes."""
    parts = F.split(path, "/", most + 1)
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): ``page_id, host, path, rule, verdict``.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits
    its host and all subdomains when the URL's path starts with the rule's
    path.  The longest rule wins (host and path together); of equally long
    ones that with the longer host, then a block.  A URL that no rule fits is
    allowed and has a null ``rule``.  A null URL or one without ``://`` has an
    empty host and path.  Rules with a null part are ignored.  Repeated rows
    each get their verdict; other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    listed = rules.dropna(subset=["host", "path", "verdict"]).select(
        ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"))
    # A rule's path may end inside a name; it is found by its folder and then compared whole.
    listed = listed.withColumn("digest", _digest(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0))) \
        .withColumn("short", F.left("digest", F.lit(HASH_DIGITS)))

    # Longer expressions would match no rule.
    labels, slashes = listed.agg(F.max(_labels(F.col("rule_host"))), F.max(_slashes(F.col("rule_path")))).first()

    sites = urls.select("host", "path").distinct()
    expressions = (
        sites.withColumn("suffix", F.explode(_host_suffixes(F.col("host"), labels or 1)))
        .withColumn("folder", F.explode(_folders(F.col("path"), slashes or 0)))
        .select("host", "path", _digest(F.col("suffix"), F.col("folder")).alias("full"))
        .withColumn("short", F.left("full", F.lit(HASH_DIGITS)))
    )
    hits = expressions.join(listed, "short").where(
        (F.col("full") == F.col("digest")) & F.startswith("path", "rule_path"))
    best = hits.groupBy("host", "path").agg(F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
    return join_groups(urls, best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
