"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and the start of a path.  Each URL is expanded into the
expressions "last k labels of the host + first d directories of the path";
these meet the rules in an equi-join on a short prefix of their SHA-256, as a
published hash list would allow.  The full digest and the rest of the rule's
path then confirm a match, and the longest rule decides.

The expansion only makes the label and directory counts that some rule can
have, so it is bounded by the rules and not by the URL.  A URL that is null or
has no ``://`` has an empty host and path and fits no rule.  Repeated rows are
judged alike and all kept; columns besides the id and the URL are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.session import table_path

#: Rules of the crawl: verdict, host, start of the path.
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: Hex digits of the hash that the equi-join uses.
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _HOST_PATH, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_PATH, 2), F.lit(""))


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.translate(text, mark, ""))


def _directories(path: Column, depth: Column) -> Column:
    """``path`` up to and with its ``depth``-th slash; empty for depth 0."""
    return F.when(depth == 0, F.lit("")).otherwise(
        F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/"))
    )


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules as (verdict, rule_host, rule_path, labels, depth, digest, prefix)."""
    table = spark.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")
    depth = _count(F.col("rule_path"), "/")
    digest = F.sha2(F.concat("rule_host", _directories(F.col("rule_path"), depth)), 256)
    return table.select(
        "*",
        (_count(F.col("rule_host"), ".") + 1).alias("labels"),
        depth.alias("depth"),
        digest.alias("digest"),
        F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"),
    )


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per input row: the id, host, path, rule (null if none fits) and verdict.

    ``rules`` comes from :func:`rule_table`.  Of the rules that fit, the one
    with the longest host and path together wins; then the longer host, then
    "block" before "allow".
    """
    bounds = rules.agg(F.max("labels"), F.max("depth")).first()
    most_labels, most_depth = bounds[0] or 0, bounds[1] or 0
    parts = urls.select(
        F.col(id_col), F.col(url_col).alias("url"),
        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
    )
    labels = F.sequence(F.lit(1), F.least(F.lit(max(most_labels, 1)), _count(F.col("host"), ".") + 1))
    depths = F.sequence(F.lit(0), F.least(F.lit(most_depth), _count(F.col("path"), "/")))
    suffixes = F.transform(labels, lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    folders = F.transform(depths, lambda d: _directories(F.col("path"), d))
    pairs = F.flatten(F.transform(suffixes, lambda h: F.transform(folders, lambda p: F.concat(h, p))))
    expressions = (
        parts.filter(F.col("host") != "")
        .select("url", "path", F.explode(pairs).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    found = expressions.alias("e").join(
        rules.alias("r"),
        (F.col("e.prefix") == F.col("r.prefix"))
        & (F.col("e.digest") == F.col("r.digest"))
        & F.col("e.path").startswith(F.col("r.rule_path")),
    )
    name = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(name), F.length("rule_host"), F.col("r.verdict"))
    best = found.groupBy(F.col("e.url").alias("matched_url")).agg(
        F.max_by(F.struct(name.alias("rule"), F.col("r.verdict").alias("verdict")), rank).alias("best")
    )
    return parts.join(best, F.col("url") == F.col("matched_url"), "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page by the crawl's rules."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return judge_urls(pages, rule_table(spark, CRAWL_RULES), id_col="page_id")


#: The same verdicts by comparing every URL with every rule.
PAGE_URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
)
SELECT page_id, host, path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(arg_max(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""
