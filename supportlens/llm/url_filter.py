"""Allow and block rules for URLs, matched by host suffix and path prefix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.words import LOWER, UPPER

#: (verdict, host, path): the host and its subdomains, paths that start with the path.
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Verdict on URLs that no rule fits.
NO_RULE = "allow"

#: Columns that a judged table gains.
ADDED = ("host", "path", "rule", "verdict")

#: Hexadecimal digits of the digest on which expressions and rules are joined.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """Rules as a table (action, rule_host, rule_path)."""
    return spark.createDataFrame(list(rules), "action string, rule_host string, rule_path string")


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", no_rule: str = NO_RULE) -> DataFrame:
    """``urls`` with the columns host, path, rule and verdict, which replace any of these names.

    Each distinct URL is expanded into its host suffixes joined with the prefixes of
    its path that have the length of some rule's path. Expressions meet rules in an
    equi-join on a short digest prefix; then the whole digests must agree. The longest
    rule wins, of equally long ones that with the longer host, then a block. Without a
    fitting rule the verdict is ``no_rule``. A null URL, or one without ``://``, has an
    empty host and path and fits no rule.
    """
    host, path = F.col("_host"), F.col("_path")
    text = F.concat("rule_host", "rule_path")
    table = rules.select(
        F.sha2(text, 256).alias("rule_digest"),
        text.alias("rule"),
        F.struct(
            F.char_length(text).alias("length"),
            F.char_length("rule_host").alias("host_length"),
            (F.col("action") == "block").alias("blocks"),
            text.alias("rule"),
            F.col("action").alias("action"),
        ).alias("rank"),
        F.char_length("rule_host").alias("rule_host_length"),
    ).withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # The distinct lengths of rule paths: no more of them than characters in the longest path.
    lengths = sorted(n for (n,) in rules.select(F.char_length("rule_path")).distinct().collect() if n is not None)
    prefixes = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.char_length(path))

    parsed = urls.select(F.col(url_col).alias("_url")).distinct().where(F.col("_url").contains("://"))
    parsed = parsed.select("_url", url_host(F.col("_url")).alias("_host"), url_path(F.col("_url")).alias("_path"))
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    expanded = (
        parsed.select("_url", "_path", F.explode(suffixes).alias("_suffix"))
        .select("_url", "_suffix", "_path", F.explode(prefixes).alias("_n"))
        .select(
            "_url",
            F.char_length("_suffix").alias("_suffix_length"),
            F.sha2(F.concat("_suffix", F.substring(path, F.lit(1), F.col("_n"))), 256).alias("_digest"),
        )
        .withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))
    )
    fits = expanded.join(table, expanded["_prefix"] == table["rule_prefix"]).where(
        (F.col("_digest") == F.col("rule_digest")) & (F.col("_suffix_length") == F.col("rule_host_length"))
    )
    best = fits.groupBy("_url").agg(F.max("rank").alias("_rank"))
    return urls.join(best, urls[url_col] == best["_url"], "left").select(
        *[urls[c] for c in urls.columns if c not in ADDED],
        url_host(urls[url_col]).alias("host"),
        url_path(urls[url_col]).alias("path"),
        F.col("_rank.rule").alias("rule"),
        F.coalesce(F.col("_rank.action"), F.lit(no_rule)).alias("verdict"),
    )
