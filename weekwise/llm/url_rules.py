"""Allow and block rules for URLs, matched by expanding each address.

A rule names a host and a path prefix (``example.com/en/``). It fits its host and
all subdomains if the address's path starts with the rule's. Each distinct
address is expanded into every host suffix with every path prefix of a length
that some rule has. Expansions meet the rules on the first 32 bits of their SHA-256
digest, so the join key stays small for long rule lists; the full digest then
confirms the match, and the longest rule decides.

Addresses are reduced to distinct ones before they are expanded, so a page or a host that
holds much of the table costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DIGEST_PREFIX = 8  # hexadecimal digits of the digest that the join compares


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and each of its parent domains: a.b.c, b.c, c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``; of rules that name the same
    address, "block" wins. Rows whose address no rule fits get the verdict ``default`` and a
    null rule, null and malformed URLs among them. Rows and columns of ``pages`` are kept, repeated
    rows too; columns that already have one of the four new names are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    given = pages.select(
        *[c for c in pages.columns if c not in new], url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    named = rules.where("host is not null and path is not null").select(
        F.sha2(F.concat("host", "path"), 256).alias("digest"),
        F.concat("host", "path").alias("rule"),
        F.char_length("path").alias("path_length"),
        "verdict",
    )
    named = named.groupBy("digest", "rule", "path_length").agg(F.max("verdict").alias("rule_verdict"))
    lengths = F.broadcast(named.agg(F.sort_array(F.collect_set("path_length")).alias("lengths")))  # one row
    addresses = given.select("host", "path").distinct().crossJoin(lengths)
    expanded = addresses.select(
        "host",
        "path",
        F.explode(host_suffixes(F.col("host"))).alias("suffix"),
        F.filter("lengths", lambda n: n <= F.char_length("path")).alias("lengths"),
    ).select("host", "path", F.explode(F.transform("lengths", lambda n: F.concat("suffix", F.substr("path", F.lit(1), n)))).alias("expression"))
    asked = expanded.select("host", "path", F.sha2("expression", 256).alias("full_digest"))
    short = F.substring("full_digest", 1, DIGEST_PREFIX) == F.substring("digest", 1, DIGEST_PREFIX)
    best = (
        asked.join(named, short)
        .where("full_digest = digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.char_length("rule").alias("length"), "rule", "rule_verdict")).alias("best"))
    )
    return given.join(best, ["host", "path"], "left").select(
        *[c for c in given.columns if c not in ("host", "path")],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
