"""Allow and block rules for urls.

A rule names a host and a path.  It fits a url if the host is the rule's or a subdomain of
it, and the path starts with the rule's.  The longest fitting rule decides.

Each distinct url is expanded into the suffixes of its host, each with the directories
its path lies in, no deeper than the rules go.  Urls and rules meet on the first 32 bits of a
SHA-256 digest, which keeps the join key short; the whole digest and the rest of the
rule's path are confirmed afterwards.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DEFAULT = "allow"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case (ASCII letters only) and path; both empty for NULL or without ``://``."""
    rest = F.when(F.contains(F.col(url), F.lit("://")),
                  F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _directories(path: str, depth: int) -> Column:
    """The empty path and the first ``depth`` prefixes of ``path`` that end in a slash."""
    slashes = F.length(path) - F.length(F.translate(path, "/", ""))
    ends = F.filter(F.sequence(F.lit(0), F.least(slashes, F.lit(depth))), lambda i: i > 0)
    return F.concat(F.array(F.lit("")), F.transform(
        ends, lambda i: F.concat(F.call_function("substring_index", F.col(path), F.lit("/"), i), F.lit("/"))))


def _suffixes(host: str, labels: int) -> Column:
    """The last one to ``labels`` labels of ``host``."""
    count = F.size(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.least(count, F.lit(labels))),
                       lambda i: F.call_function("substring_index", F.col(host), F.lit("."), -i))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Between fitting rules of the same length
    the longer host decides, then ``block``.  Columns of these names in ``pages`` are replaced.
    """
    key = F.regexp_extract("path", r"^(.*/)?", 1)
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                         F.col("path").alias("rule_path"), "verdict",
                         F.sha2(F.concat("host", key), 256).alias("rule_digest"),
                         F.size(F.split("host", r"\.")).alias("labels"),
                         (F.length(key) - F.length(F.translate(key, "/", ""))).alias("depth"))
    labels, depth = rules.agg(F.max("labels"), F.max("depth")).first()
    host, path = host_and_path("url")
    urls = pages.select(F.col(url_col).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    digests = F.transform(F.flatten(F.transform(
        _suffixes("host", labels or 1), lambda h: F.transform(
            _directories("path", depth or 0), lambda p: F.concat(h, p)))), lambda x: F.sha2(x, 256))
    short = F.substring("rule_digest", 1, 8)
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith(F.col("path"), F.col("rule_path"))
    best = (urls.select("url", "path", F.explode(digests).alias("digest"))
            .withColumn("short", F.substring("digest", 1, 8))
            .join(rules.withColumn("short", short), "short").where(fits)
            .groupBy(F.col("url").alias("_url"))
            .agg(F.max(F.struct(F.length("rule").alias("n"), "host_length", (F.col("verdict") == "block").alias("b"),
                                "rule", "verdict")).alias("_best")))
    host, path = host_and_path("_page_url")
    return (pages.drop("host", "path", "rule", "verdict").withColumn("_page_url", F.col(url_col))
            .join(best, F.col("_page_url") == F.col("_url"), "left")
            .withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit("")),
                          "rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_page_url", "_url", "_best"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule that decides on its url, and the verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
