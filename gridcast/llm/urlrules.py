"""URL filtering by host and path rules, matched through hashed expressions.

Each URL is expanded into (host suffix, path prefix) expressions. Their short hash
prefixes meet the rules in an equi-join, full digests confirm the match, and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), *LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def expression_digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\x00"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", prefix: int = 8) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages`` (page_id, url).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's. The rule with the most
    characters wins; among equals the longer host, then ``block``. URLs that no rule fits,
    null ones included, get ``default`` and a null rule. Repeated rows stay repeated.
    ``prefix`` is the number of hex digits on which the join meets.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    keyed = rules.where(F.length("host") > 0).select(
        F.translate("host", *LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    keyed = keyed.withColumn("rule_digest", expression_digest(F.col("rule_host"), F.col("rule_path")))
    # Path lengths that rules have: at most as many as a URL is long.
    lengths = keyed.agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (
        pages.where(F.length("host") > 0)
        .select("host", "path")
        .distinct()
        .join(F.broadcast(lengths))
        .select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
        .select("host", "path", "suffix", F.explode("starts").alias("start"))
        .withColumn("digest", expression_digest(F.col("suffix"), F.col("start")))
    )
    met = expressions.withColumn("short", F.substring("digest", 1, prefix)).join(
        keyed.withColumn("short", F.substring("rule_digest", 1, prefix)), "short"
    )
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", F.when(F.col("rule_path") == "", "/").otherwise(F.col("rule_path"))).alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    best = met.where(F.col("digest") == F.col("rule_digest")).groupBy("host", "path").agg(F.max(rank).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
