"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the beginning of a path; it fits that host and all its subdomains. A URL
is expanded into every host suffix combined with every path prefix that could be a rule. These
expressions meet the rules in an equi-join on a short hash, so no URL is compared with each
rule; the full digest then confirms a match, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A–Z lower-cased) and path of a URL column; both empty without a ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def digest(host: Column, path: Column) -> Column:
    # A host has no slash and a path starts with one, so the two can't be confused.
    return F.sha2(F.concat(host, path), 256)


def short_hash(full: Column) -> Column:
    """First 8 of the digest's 64 hexadecimal digits."""
    return F.substring(full, 1, 8)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row's ``url``; adds host, path, rule and verdict.

    ``rules`` has host, path and verdict ('allow' or 'block'). The longest fitting rule wins, of
    equally long ones the longer host, then 'block'. Without a fitting rule (or with a NULL URL)
    rule is NULL and the verdict ``default``. Repeated rows stay; existing columns of the four
    names are replaced.
    """
    host, path = host_and_path("url")
    judged = pages.withColumn("host", host).withColumn("path", path).drop("rule", "verdict")
    known = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                         F.col("verdict")).distinct()
    known = known.withColumn("full", digest(F.col("rule_host"), F.col("rule_path")))
    # Only prefixes as long as some rule's path can match: a list no longer than the longest path.
    lengths = sorted(r[0] for r in known.select(F.length("rule_path")).distinct().collect())

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_distinct(F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n)))
    expressions = (judged.where("host <> ''").select("host", "path", F.explode(suffixes).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
                   .withColumn("own", digest(F.col("suffix"), F.col("prefix"))))
    matches = expressions.join(known, short_hash(F.col("own")) == short_hash(F.col("full"))).where("own = full")
    strength = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"),
                        (F.col("verdict") == "block"))
    best = (matches.groupBy("host", "path").agg(F.max_by(F.struct(
        F.concat("rule_host", "rule_path").alias("rule"), "verdict"), strength).alias("__best"))
        # A second key makes Spark deal out the decisions anew, and then it can split a hot URL.
        .select(F.col("host").alias("__host"), F.col("path").alias("__path"),
                F.xxhash64("host", "path").alias("__key"), "__best"))
    return (judged.join(best, (F.xxhash64("host", "path") == F.col("__key")) & (F.col("host") == F.col("__host"))
                        & (F.col("path") == F.col("__path")), "left")
            .select(*judged.columns, F.col("__best.rule").alias("rule"),
                    F.coalesce("__best.verdict", F.lit(default)).alias("verdict")))
