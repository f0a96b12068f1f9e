"""URL block lists as they stood when a page was fetched.

Dated additions and removals become intervals in which an entry holds.  Every
capture is then compared with the entries of its time: an entry names a host,
which covers its subdomains, or a host and the first parts of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(changes: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``since`` and ``until`` (exclusive; null: to this
    day) from dated ``changes``: columns list, entry, action (add, remove), at.

    Of an addition and a removal at the same time the removal counts last.
    Changes that repeat are harmless; those without entry or time are ignored."""
    order = Window.partitionBy("list", "entry").orderBy("at", "action")
    return (changes.where("entry is not null and at is not null and action in ('add', 'remove')")
            .select("list", F.lower("entry").alias("entry"), "action", "at").distinct()
            .withColumn("until", F.lead("at").over(order)).where("action = 'add' and (until is null or until > at)")
            .select("list", "entry", F.col("at").alias("since"), "until"))


def entries_for(url: Column) -> Column:
    """Every entry that would cover ``url``: its host, the domains above it, and the host with each
    leading part of the path.  None for null and for what has no host."""
    place = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:]+://[^/?#]*([^?#]*)", 1)
    names = F.split(place, r"\.")
    steps = F.filter(F.split(F.lower(path), "/"), lambda s: s != "")
    domains = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    pages = F.transform(steps, lambda _, i: F.concat(place, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(place == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, pages)))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """One row per id of ``captures`` and time: id, time, ``blocked``, and the
    ``lists`` and ``entries`` that covered the URL at the time.

    Captures without a URL or time are never blocked.  A list without changes
    blocks nothing."""
    each = captures.select(F.col(id_col).alias("id"), F.col(time_col).alias("time"), F.explode_outer(entries_for(F.col(url_col))).alias("entry"))
    held = validity(changes).withColumnRenamed("entry", "listed")
    active = each.join(held, (F.col("entry") == F.col("listed")) & (F.col("time") >= F.col("since"))
                       & (F.col("until").isNull() | (F.col("time") < F.col("until"))), "left")
    return (active.groupBy("id", "time")
            .agg(F.sort_array(F.collect_set("list")).alias("lists"), F.sort_array(F.collect_set("listed")).alias("entries"))
            .select(F.col("id").alias(id_col), F.col("time").alias(time_col), (F.size("entries") > 0).alias("blocked"), "lists", "entries"))
