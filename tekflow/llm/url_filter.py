"""URL filter by hashed host-suffix and path-prefix expressions.

Each URL is expanded into every suffix of its host joined to every prefix of its
path that has the length of some rule's path.  The expressions meet the rules on
the first four bytes of their SHA-256, and the whole digest confirms the match.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://``, ASCII letters lowered, and path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that decides and its ``verdict`` to each row with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  The longest rule wins, then the
    one with the longer host, then the lower verdict in alphabetical order.  Where none fits, the rule is null and the
    verdict ``allow``.  A null URL has an empty host and path.  Every row comes back.
    """
    host, path = host_and_path(F.col("url"))
    named = rules.select((F.col("host").alias("rule_host")), F.concat("host", "path").alias("rule"), F.col("verdict").alias("found"))
    named = named.where("rule IS NOT NULL").withColumn("digest", F.sha2("rule", 256))
    named = named.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    # The distinct lengths of rule paths, at most the length of the longest.
    lengths = [r[0] for r in rules.select(F.length("path")).where("path IS NOT NULL").distinct().collect()]
    urls = pages.select("url").where("url IS NOT NULL").distinct().withColumn("host", host).withColumn("path", path)
    parts = F.split("host", r"\.")
    suffixes = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))
    prefixes = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)]))
    each = urls.select("url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    each = each.select("url", "suffix", F.explode("prefixes").alias("prefix"))
    each = each.withColumn("full", F.sha2(F.concat("suffix", "prefix"), 256)).select(
        "url", "suffix", "full", F.substring("full", 1, PREFIX_DIGITS).alias("short"))
    fits = each.join(named, "short").where((F.col("full") == F.col("digest")) & (F.col("suffix") == F.col("rule_host")))
    order = F.struct(-F.length("rule"), -F.length("rule_host"), "found")
    best = fits.groupBy("url").agg(F.min_by(F.struct("rule", "found"), order).alias("best"))
    judged = pages.join(best, "url", "left").withColumn("host", host).withColumn("path", path)
    return judged.select(*pages.columns, "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.found", F.lit(DEFAULT_VERDICT)).alias("verdict"))
