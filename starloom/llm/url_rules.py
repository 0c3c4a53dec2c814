"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and a path prefix. It fits the host, all its subdomains,
and every path that starts with its path; of the fitting rules the longest
wins. With the labels of a host written in reverse (``com.example.www.``), a
rule's host and its subdomains are one interval of sorted keys, and intervals
are either nested or apart. Sorting the URLs together with the interval borders
therefore lets one pass carry the stack of active rules from border to border.

The URLs are range-partitioned, so the sweep runs in many tasks; the stack that
is active at the start of a task is the last one of the tasks before it. Equal
keys are spread by the page id, so a host with most of the pages is split too.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import materialise

# Sorts after every key that has a given prefix.
_LAST = "\U0010ffff"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``; A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _borders(rules: DataFrame) -> DataFrame:
    """The interval borders of the rules' hosts, each with the stack after it."""
    per_host = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
        .groupBy("host").agg(F.collect_list(F.struct("path", "verdict")).alias("own"))
    )
    labels = F.split("host", r"\.")
    ancestors = per_host.select(
        F.col("host").alias("inner"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)),
                              lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("host"),
    )
    nested = ancestors.join(per_host, "host").select("inner", "host", F.explode("own").alias("r")).select(
        "inner", F.struct(
            F.length(F.concat("host", "r.path")).alias("length"), F.col("host"), F.col("r.path").alias("path"),
            F.col("r.verdict").alias("verdict"),
        ).alias("rule"),
    )
    stack = nested.groupBy("inner").agg(
        F.collect_list("rule").alias("inside"),
        F.collect_list(F.when(F.col("rule.host") != F.col("inner"), F.col("rule"))).alias("outside"),
    )
    key = _host_key(F.col("inner"))
    return stack.select(F.inline(F.array(
        F.struct(key.alias("key"), F.col("inside").alias("stack")),
        F.struct(F.concat(key, F.lit(_LAST)).alias("key"), F.col("outside").alias("stack")),
    )))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``. A page that no rule fits gets a NULL rule and ``default``. A
    NULL url, or one without ``://``, has an empty host and path. Rules with a
    NULL field are ignored; of two verdicts for one rule the smaller counts.
    Repeated pages give a row each, and other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    borders = _borders(rules)
    no_page = F.lit(None).cast(urls.schema["page_id"].dataType)
    no_text = F.lit(None).cast("string")
    no_stack = F.lit(None).cast(borders.schema["stack"].dataType)
    events = urls.select("page_id", "host", "path", _host_key(F.col("host")).alias("key"), no_stack.alias("stack")).unionByName(
        borders.select(no_page.alias("page_id"), no_text.alias("host"), no_text.alias("path"), "key", "stack")
    )
    # Written once: both the sweep and the stacks at its starts need the same partitions.
    spread = F.xxhash64("page_id", "path")
    swept = materialise(
        events.withColumn("is_page", F.col("stack").isNull())
        .repartitionByRange("key", "is_page", spread)
        .withColumn("part", F.spark_partition_id())
    )
    last_border = F.max(F.when(~F.col("is_page"), F.struct("key", "stack")))
    ends = swept.where(~F.col("is_page")).groupBy("part").agg(last_border["key"].alias("from_key"), last_border["stack"].alias("carried"))
    parts = swept.groupBy("part").agg(F.count("*").alias("rows")).join(ends, "part", "left")
    # One row per task of the sweep, so this window is small at any scale.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("carried", ignorenulls=True).over(earlier).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = (
        swept.withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
        .where("is_page").join(F.broadcast(carried), "part")
        .withColumn("active", F.coalesce("active", "carried"))
    )
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    winner = F.array_max(fitting)
    return active.select("page_id", "host", "path", winner.alias("winner")).select(
        "page_id", "host", "path", F.concat("winner.host", "winner.path").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
