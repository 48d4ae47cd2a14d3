"""Block lists applied as they stood when a page was fetched.

List entries come with the day they were added or removed. Each becomes an interval of
validity, and every capture is held against the entries that were active at its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and closing dot; null if there is none."""
    authority = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(authority, r"\.$", ""), F.lit(""))


def suffixes(name: Column) -> Column:
    """A host and all domains above it: ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(changes: DataFrame) -> DataFrame:
    """Turns ``changes(list, domain, action, changed_at)`` into intervals: an entry is
    active from an ``add`` until the next change of the same entry. At one instant a
    ``remove`` wins. Changes with a null or another action are passed over."""
    clean = (changes.where("action in ('add', 'remove') and changed_at is not null and domain is not null")
             .groupBy("list", F.lower("domain").alias("domain"), "changed_at").agg(F.max("action").alias("action")))
    order = Window.partitionBy("list", "domain").orderBy("changed_at")
    return (clean.withColumn("until", F.lead("changed_at").over(order)).where("action = 'add'")
            .select("list", "domain", F.col("changed_at").alias("since"), "until"))


def judge(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Holds ``captures(page_id, url, fetched_at)`` against the lists of their time.

    Returns one row per capture: ``page_id``, ``blocked``, ``list`` and ``domain`` of the
    entry that decides (the longest domain, then the first list by name) and
    ``n_entries``, how many entries were active for it. An entry covers its domain and all
    hosts below. Captures without a host or a time match nothing and are not blocked;
    equal rows are judged once.
    """
    seen = captures.select("page_id", "url", "fetched_at").distinct()
    names = F.coalesce(suffixes(host(F.col("url"))), F.array().cast("array<string>"))
    asked = seen.select("page_id", "url", "fetched_at", F.explode_outer(names).alias("domain"))
    rules = validity(changes)
    active = ((asked.domain == rules.domain) & (asked.fetched_at >= rules.since)
              & (rules.until.isNull() | (asked.fetched_at < rules.until)))
    best = F.min(F.when(rules.domain.isNotNull(), F.struct(
        (-F.length(rules.domain)).alias("length"), rules["list"].alias("list"), rules.domain.alias("domain"))))
    return (asked.join(rules, active, "left").groupBy("page_id", "url", "fetched_at")
            .agg(best.alias("best"), F.count(rules.domain).alias("n_entries"))
            .select("page_id", F.col("best").isNotNull().alias("blocked"), F.col("best.list").alias("list"),
                    F.col("best.domain").alias("domain"), "n_entries"))
