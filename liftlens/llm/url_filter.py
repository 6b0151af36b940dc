"""URL rules found through an index on their rarest literal word.

A rule is a host with a path prefix (``org/``, ``example.org/es/``) or a pattern in which
``*`` stands for any text and ``^`` for the edge of a word (``*casino*`` has no whole word;
``*^casino^*`` has one). Patterns ignore case. The whole words of a rule that every matching URL must hold are its literals. Each rule is filed
under the literal that the fewest URLs contain; the words of a URL fetch their rules, and
only those rules run their regular expression on it. Rules without a literal are filed under
the empty word, which every URL has.

A host rule fits its host and all subdomains if the URL's path starts with the rule's path;
the longest wins. Where none fits, a matching pattern decides, and else ``default``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.operators.joins import broadcast_if_small

WORD = r"[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is ``host/path prefix``, or with ``glob`` a pattern over host and path."""

    pattern: str
    verdict: str
    glob: bool = False

    def regex(self) -> str:
        if self.glob:
            special = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
            return "(?is)^" + "".join(special.get(c) or re.escape(c) for c in self.pattern) + r"\z"
        return r"^([^/]*\.)?" + re.escape(self.pattern)

    def literals(self) -> list[str]:
        """Words that stand whole in every match: bounded on both sides within the rule."""
        text = self.pattern.lower() if self.glob else f"{self.pattern.lower()}*"
        padded = text if self.glob else f".{text}"
        found = re.finditer(WORD, padded)
        return sorted({m[0] for m in found if "*" not in (padded[m.start() - 1:m.start()], padded[m.end():m.end() + 1])})


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _words(host: Column, path: Column) -> Column:
    words = F.split(F.lower(F.concat(host, path)), "[^a-z0-9]+")
    return F.array_union(words, F.array(F.lit("")))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the host rule that fits, else null),
    ``pattern`` (the pattern that decided, else null) and ``verdict``.

    A null URL, or one without ``://``, has an empty host and path and gets ``default``
    unless a pattern matches the empty text. Columns of ``pages`` with one of the new names
    are replaced.
    """
    spark = pages.sparkSession
    new = ["host", "path", "rule", "pattern", "verdict"]
    url = F.col(url_column)
    rows = pages.select(F.struct(*[c for c in pages.columns if c not in new or c == url_column]).alias("row"), url_host(url).alias("host"), url_path(url).alias("path"))
    urls = rows.select("host", "path").distinct()
    words = urls.select("host", "path", F.explode(_words(F.col("host"), F.col("path"))).alias("word"))
    table = spark.createDataFrame(
        [(r.pattern, r.verdict, r.glob, r.regex(), r.literals() or [""]) for r in rules],
        "name string, verdict string, glob boolean, regex string, literals array<string>")
    literal = table.select("name", F.explode("literals").alias("word"))
    used = words.join(broadcast_if_small(literal.select("word").distinct()), "word", "left_semi").groupBy("word").count()
    rarest = literal.join(used, "word", "left").groupBy("name").agg(
        F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    index = table.drop("literals").join(rarest, "name")
    target = F.concat("host", "path")
    hits = words.join(broadcast_if_small(index), "word").filter(F.rlike(target, F.col("regex")))
    found = hits.groupBy("host", "path").agg(
        F.max(F.when(~F.col("glob"), F.struct(F.length("name").alias("n"), "name", "verdict"))).alias("by_host"),
        F.max(F.when(F.col("glob"), F.struct(F.length("name").alias("n"), "name", "verdict"))).alias("by_pattern"))
    found = found.select(F.concat("host", F.lit("\n"), "path").alias("_key"), "by_host", "by_pattern")
    joined = rows.join(found, F.concat("host", F.lit("\n"), "path") == F.col("_key"), "left")
    return joined.select(
        "row.*", *[c for c in ("host", "path") if c != url_column], F.col("by_host.name").alias("rule"),
        F.when(F.col("by_host").isNull(), F.col("by_pattern.name")).alias("pattern"),
        F.coalesce("by_host.verdict", "by_pattern.verdict", F.lit(default)).alias("verdict"))
