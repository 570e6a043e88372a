"""URL allow and block rules, matched by a sort-merge range join.

A host is keyed by its labels in reverse, so a rule's host and all its subdomains form one interval
of keys. Rule intervals nest or are apart. At each end of an interval the rules that hold from
there on, the stack, are known from the rules alone. A sweep over sorted hosts and interval ends
then gives each host the stack of the last end before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.workspace import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null URL or one without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _interval_ends(rules: DataFrame) -> DataFrame:
    """The key and the stack of rules from there on, for both ends of each rule host's interval."""
    known = rules.select(
        _key(F.translate("host", UPPER, LOWER)).alias("key"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict"
        ).alias("rule"),
    ).distinct()
    labels = F.split(F.expr("substring(inner, 1, length(inner) - 1)"), r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    chains = known.select(F.col("key").alias("inner")).distinct().withColumn("key", F.explode(outer))
    stacks = chains.join(known, "key").groupBy("inner").agg(
        F.collect_list("rule").alias("within"),
        F.collect_list(F.when(F.col("key") != F.col("inner"), F.col("rule"))).alias("after"),
    )
    # "/" sorts right after ".", so the second key follows every key in the interval.
    closing = F.expr("concat(substring(inner, 1, length(inner) - 1), '/')")
    return stacks.select(F.col("inner").alias("key"), F.col("within").alias("stack")).union(
        stacks.select(closing, F.col("after"))
    )


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For distinct `host`s: the rules whose host is the same or a parent domain, as an array `stack`."""
    checkpoint_root(hosts.sparkSession)
    ends = _interval_ends(rules)
    empty = F.lit(None).cast(ends.schema["stack"].dataType)
    rows = ends.select("key", "stack", F.lit(None).cast("string").alias("host")).union(
        hosts.select(_key(F.col("host")), empty, "host")
    )
    # The checkpoint fixes which range each row lies in.
    swept = rows.repartitionByRange("key").withColumn("range", F.spark_partition_id()).checkpoint()
    carried = swept.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("range").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = swept.withColumn("open", F.last("stack", ignorenulls=True).over(so_far)).where("host is not null")
    return found.join(carried, "range").select("host", F.coalesce("open", "carried").alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each page's `url` by the longest rule that fits it.

    `rules` has host, path and verdict. A rule fits its host and all subdomains, if the URL's path starts
    with the rule's path; rules with a null in any column, or an empty host, fit nothing. The longest rule
    is the one with the most characters in host and path, then the greater in text order. Returns one
    row per row of `pages`: page_id, host, path, rule (null if none fits) and verdict (`default`
    then). A null URL has an empty host and path. Other columns are ignored. The rules of one
    host and its parents travel together in one value, so they must fit into memory.
    """
    host, path = url_host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.dropna(subset=["host", "path", "verdict"]).where("host != ''")
    stacks = active_rules(rows.select("host").distinct(), rules)
    fits = F.filter("stack", lambda rule: F.startswith(F.col("path"), rule["path"]))
    judged = rows.join(stacks, "host", "left").withColumn("best", F.array_max(fits))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
