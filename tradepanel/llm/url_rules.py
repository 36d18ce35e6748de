"""Allow and block rules for URLs, matched by one sorted sweep.

With its labels reversed, a host begins with the reversed host of every rule that
covers it. So a rule is an interval of keys, intervals nest like the domains, and
between two neighbouring ends the set of active rules, the stack, is constant. The
sweep sorts URLs and interval ends together and carries the last stack forward.
URLs are dealt over slices at random and each slice gets all ends, so a popular host
is never one task's work. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.session import shuffle_partitions

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Between the first :// and the next / ? or #, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), CAPITALS, CAPITALS.lower())


def url_path(url: Column) -> Column:
    """After the host up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def stacks(rules: DataFrame) -> DataFrame:
    """The ends of the rules' intervals, each with the rules that are active from there on.

    A host's interval runs from its reversed form and "." up to, not including, the
    same with "/", the character after ".".
    """
    rules = rules.select("host", "path", "verdict").na.drop().distinct()
    hosts = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."))).alias("covering"))
    active = above.join(rules.withColumnRenamed("host", "covering"), "covering")
    rule = F.struct((F.length("covering") + F.length("path")).alias("size"), F.length("covering").alias("host_size"), F.col("covering").alias("host"), "path", "verdict")
    ends = active.groupBy("host").agg(F.collect_list(rule).alias("inside"), F.collect_list(F.when(F.col("covering") != F.col("host"), rule)).alias("after"))
    key = reversed_host(F.col("host"))
    return ends.select(F.explode(F.array(F.struct(F.concat(key, F.lit(".")).alias("key"), F.col("inside").alias("stack")), F.struct(F.concat(key, F.lit("/")).alias("key"), F.col("after").alias("stack")))).alias("end")).select("end.*")


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of each URL.

    rules: host, path and verdict. A rule covers its host and all subdomains where
    the path begins with the rule's; the longest (host and path together, then host)
    decides, of equals the last in order. Without one the rule is null and the
    verdict is otherwise. Rules with a null are left out. The rules are copied to
    every slice, so they should be few beside the pages.
    """
    slices = shuffle_partitions(pages.sparkSession)
    url = F.col(f"`{url_column}`")
    keyed = pages.select(F.col(f"`{id_column}`").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    urls = keyed.select("*", F.pmod(F.xxhash64("id", "host", "path"), F.lit(slices)).alias("slice"), F.concat(reversed_host(F.col("host")), F.lit(".")).alias("key"), F.lit(True).alias("is_url"))
    ends = stacks(rules).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), F.lit(False).alias("is_url"))
    sweep = Window.partitionBy("slice").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = urls.unionByName(ends, allowMissingColumns=True).withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("is_url")
    best = F.array_max(F.filter("active", lambda rule: F.startswith(F.col("path"), rule["path"])))
    judged = swept.select("id", "host", "path", best.alias("best"))
    return judged.select(F.col("id").alias(id_column), "host", "path", F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
