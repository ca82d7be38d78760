"""Judge urls by the longest rule on their host and path."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.store import stored

URLS_PER_GROUP = 256
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host and port in lower case; empty for a null url or one without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table, from (host, path, verdict)."""
    rows = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """For each rule's key, the rules that are active once a sweep has reached it.

    Those are the rule itself and all whose key begins its own. They are found by an
    equi-join of each key's beginnings with the keys.
    """
    keyed = (
        rules.where("host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.min("verdict").alias("verdict"))
        .select(
            F.concat(_reversed(F.split("host", r"\.")), F.lit(" "), "path").alias("key"),
            F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"), "verdict").alias("found"),
        )
    )
    beginnings = keyed.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("outer"))
    outer = keyed.select(F.col("key").alias("outer"), "found")
    return beginnings.join(outer, "outer").groupBy("key").agg(F.collect_list(F.struct(F.col("outer").alias("key"), "found")).alias("active"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    A rule fits its host and all subdomains if the url's path starts with the rule's. The
    longest host and path together win, then the longer host. ``rule`` is null and the
    verdict ``default`` where none fits. Rules without host or path are ignored, and of
    repeated ones the smallest verdict counts. Repeated pages are judged one by one.
    Input columns named like the added ones are replaced. All other columns travel
    through one shuffle, so select only those you need.

    A key is a host with its labels reversed, a space and a path. Rules then are prefixes,
    which are intervals of the sorted keys. Each url has one key for every parent domain.
    Sorted together, a url's key comes after all rules that begin it, and those are among
    the rules active at the last rule before it. Urls are dealt evenly into groups that
    each get all rules, so a busy host never meets in one task. Groups grow with the number
    of rules, and copies of rules are at most a quarter of the urls plus one group.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    stacks = stored(_rule_stacks(rules), "url-rules")
    group_size = max(URLS_PER_GROUP, 4 * stacks.count())
    groups = pages.count() // group_size + 1

    row = F.monotonically_increasing_id()
    parsed = pages.select(F.struct(*pages.columns).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), row.alias("row"))
    labels = F.reverse(F.split("host", r"\."))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.struct(F.array_join(F.slice(labels, 1, n), ".").alias("domain"), (n == 1).alias("own")))
    nothing = F.lit(None)
    urls = parsed.withColumn("parent", F.explode(parents)).select(
        F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"),
        F.concat("parent.domain", F.lit(" "), "path").alias("key"),
        "row",
        F.when(F.col("parent.own"), F.struct("page", "host", "path")).alias("of"),
        nothing.cast(stacks.schema["active"].dataType).alias("active"),
    )
    starts = stacks.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
        "key",
        nothing.cast("long").alias("row"),
        nothing.cast(urls.schema["of"].dataType).alias("of"),
        "active",
    )
    sweep = Window.partitionBy("group").orderBy("key", F.col("row").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    fits = F.filter(F.last("active", ignorenulls=True).over(sweep), lambda a: F.startswith(F.col("key"), a["key"]))
    best = F.array_max(F.transform(fits, lambda a: a["found"]))
    return (
        urls.unionByName(starts)
        .withColumn("best", best)
        .where("row is not null")
        .groupBy("group", "row")
        .agg(F.first("of", ignorenulls=True).alias("of"), F.max("best").alias("best"))
        .select("of.page.*", "of.host", "of.path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
