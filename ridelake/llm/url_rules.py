"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule has a host and a path prefix; it holds for the host and all its subdomains. Written with its labels in
reverse order and followed by the path, a URL's key starts with the key of every rule that fits it, so a rule is an
interval of keys. Pages and the ends of all intervals are sorted together, and one sweep over the sorted keys gives
each page the stack of nested rules that are open there.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ?, # or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end; empty without a ://."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _reversed_host(host: Column, labels: Column | None = None) -> Column:
    """com.example.www for www.example.com; with `labels`, only so many from the right."""
    parts = F.reverse(F.split(host, r"\."))
    return F.array_join(parts if labels is None else F.slice(parts, F.lit(1), labels), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rows of pages (page_id, url) with host, path, the rule that decides and its verdict.

    rules: action (allow or block), host, path. A rule fits a URL when the URL's host is the rule's or a subdomain
    of it and the URL's path starts with the rule's path, by case. Of the rules that fit, the one with the longest
    host and path together wins, then the longer host; of two equal rules, block. `rule` is its host and path as
    one text; it is null where no rule fits, and the verdict is then `otherwise`.

    A null URL, or one without ://, has an empty host and path and no rule fits it. Rules without a host are left
    out; a null path counts as empty. Repeated pages are kept, other columns are ignored, and empty tables are fine.
    The sweep runs over distinct URLs, spread over as many groups as there are shuffle partitions; each group gets
    all rules of its hosts.
    """
    spread = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rules = (
        rules.where("host <> ''")
        .select(_reversed_host(F.lower("host")).alias("level"), F.coalesce("path", F.lit("")).alias("prefix"), F.lower("host").alias("host"), "action")
        .groupBy("level", "prefix", "host")
        .agg(F.max("action").alias("action"))
    )

    # The rules that are open from a rule's first key on: itself and those whose path is the start of its own.
    outer = rules.select("level", F.col("prefix").alias("start"), F.struct(F.length("prefix").alias("depth"), F.concat("host", "prefix").alias("rule"), "action").alias("open"))
    starts = rules.select("level", "prefix", F.explode(F.sequence(F.lit(0), F.length("prefix"))).alias("n"))
    starts = starts.select("level", "prefix", F.expr("left(prefix, n)").alias("start"))
    nested = starts.join(outer, ["level", "start"]).groupBy("level", "prefix").agg(F.sort_array(F.collect_list("open")).alias("stack"))
    key = F.encode("prefix", "utf-8")
    events = nested.select(
        "level",
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"),
        F.explode(
            F.array(
                F.struct(key.alias("key"), F.col("stack").alias("stack")),
                # No UTF-8 text has the byte FF, so this key comes after all that start with the prefix.
                F.struct(F.concat(key, F.lit(b"\xff")).alias("key"), F.expr("slice(stack, 1, size(stack) - 1)").alias("stack")),
            )
        ).alias("event"),
    ).select("level", "part", "event.key", "event.stack", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))

    deepest = rules.agg(F.max(F.size(F.split("level", r"\.")))).first()[0] or 0
    labels = F.least(F.size(F.split("host", r"\.")), F.lit(deepest))
    urls = (
        pages.select("host", "path").distinct().where(F.lit(deepest > 0) & (F.col("host") != ""))
        .withColumn("n", F.explode(F.sequence(F.lit(1), labels)))
        .select(_reversed_host(F.col("host"), F.col("n")).alias("level"), F.pmod(F.xxhash64("host", "path"), F.lit(spread)).cast("int").alias("part"), F.encode("path", "utf-8").alias("key"), F.lit(None).cast(nested.schema["stack"].dataType).alias("stack"), "host", "path")
        .join(rules.select("level").distinct(), "level", "left_semi")
    )
    sweep = Window.partitionBy("level", "part").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        events.unionByName(urls)
        .withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
        .where(F.col("host").isNotNull() & (F.size("open") > 0))
        .withColumn("top", F.element_at("open", -1))
        .groupBy("host", "path")
        .agg(F.max_by("top", F.struct(F.length("top.rule"), -F.col("top.depth"))).alias("top"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.action", F.lit(otherwise)).alias("verdict")
    )
