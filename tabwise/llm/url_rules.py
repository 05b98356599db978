"""Judge page addresses by host and path rules.

A host is keyed by its labels in reverse, each closed by a dot (``www.a.org`` is
``org.a.www.``), so a rule for a host and its subdomains covers one interval of
sorted keys, and intervals either nest or stay apart. Addresses and interval
borders are sorted together and swept once: each border carries the stack of
rules that are active from there on, and an address takes the longest rule of
the latest stack whose path begins its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.session import read_table

#: Host, path and verdict of the rules that the crawl filter applies.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(rules: DataFrame) -> DataFrame:
    """Where the set of active rules changes: ``key`` and the ``active`` rules from it on."""
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("size"),
        F.length("host").alias("host_size"),
        F.col("verdict"),
        F.col("host"),
        F.col("path"),
    )
    named = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).where("host <> '' AND verdict IS NOT NULL")
    by_host = named.groupBy("host").agg(F.collect_set(rule).alias("own"))
    labels = F.split("host", r"\.")
    above = by_host.select(
        F.col("host").alias("inner_host"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
        ).alias("host"),
    )
    stacks = above.join(by_host, "host").groupBy("inner_host").agg(F.flatten(F.collect_list("own")).alias("active"))
    opens = _host_key(F.col("inner_host"))
    return stacks.select(
        F.explode(
            F.array(
                F.struct(opens.alias("key"), F.col("active")),
                # "/" follows "." in sort order, so this is the first key beyond the host's own
                F.struct(
                    F.regexp_replace(opens, r"\.$", "/").alias("key"),
                    F.filter("active", lambda r: r["host"] != F.col("inner_host")).alias("active"),
                ),
            )
        ).alias("border")
    ).select("border.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``host``, ``path``
    and ``verdict``. A rule fits its host and all subdomains where the path
    begins with the rule's; the longest (host and path together) wins, then the
    longer host, then the later verdict in sort order. Null addresses, and those
    without ``://``, have an empty host and path. Where no rule fits, ``rule``
    is null and ``verdict`` is ``default``. Rules without a host are ignored.

    Rows are dealt evenly by a hash of the whole row, so a host with a third of
    all pages is no bottleneck; each slice gets its own copy of the borders.
    """
    slices = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    asked = pages.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(slices)).cast("int").alias("slice"), "page_id", host.alias("host"), path.alias("path")
    ).select("*", _host_key(F.col("host")).alias("key"), F.lit(1).alias("is_page"))
    borders = _borders(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "key", F.lit(0).alias("is_page"), "active"
    )
    sweep = Window.partitionBy("slice").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        asked.unionByName(borders, allowMissingColumns=True)
        .withColumn("active", F.last("active", ignorenulls=True).over(sweep))
        .where("is_page = 1")
    )
    best = F.array_max(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])))
    return swept.withColumn("best", best).select(
        "page_id",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl filter's rules on the address of every page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
