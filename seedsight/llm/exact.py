"""Exact duplicates by sorting texts.

Spark samples splitters and range-partitions the normalised texts by their
first characters and then a hash, so that splitters stay short; each partition
sorts its share (spilling to disk where needed), and equal texts, now
neighbours, are compared in full.  A text with more copies than a
partition should hold is dealt out in slices; the slices' heads, a few rows,
are compared in full once more to join them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedsight.llm.tables import partitions, read, saved

SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their normalised forms are.  The smallest id of a
    group stays.  Null texts count as empty.  Rows without an id stay only if
    no equal text has an id, and of rows that repeat both id and text one
    stays.  An empty table gives an empty result; other columns are ignored.
    """
    share = max(1, math.ceil(docs.count() / partitions(docs.sparkSession)))
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    texts = texts.withColumn("body_hash", F.xxhash64("body"))
    # texts with more copies than a partition's share: at most one per partition
    frequent = (texts.groupBy("body_hash").count().where(F.col("count") > share)
                .select("body_hash", F.ceil(F.col("count") / share).alias("slices")))
    dealt = (texts.join(F.broadcast(frequent), "body_hash", "left")
             .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("id"), F.col("slices")), F.lit(0)))
             .select("id", "body", F.left("body", F.lit(32)).alias("start"), "body_hash", "slice",
                     F.col("slices").isNotNull().alias("sliced"))
             .repartitionByRange("start", "body_hash", "slice"))
    order = Window.partitionBy("start", "body_hash", "slice", "body").orderBy(F.col("id").asc_nulls_last())
    run = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = saved(dealt.select(
        "id", "sliced", F.sha2("body", 256).alias("text_sha256"),
        F.row_number().over(order).alias("place"), F.first("id").over(run).alias("head"),
        F.count(F.lit(1)).over(run).alias("size"),
        F.when(F.col("sliced") & (F.row_number().over(order) == 1), F.col("body")).alias("head_body"),
    ), "sorted-texts")
    joined = (runs.where("head_body is not null").groupBy("head_body", "text_sha256")
              .agg(F.min("head").alias("first_id"), F.sum("size").alias("total"))
              .select("text_sha256", "first_id", "total", F.lit(True).alias("sliced")))
    keep = F.when(F.col("sliced"), F.col("first_id")).otherwise(F.col("head"))
    return (runs.join(F.broadcast(joined), ["text_sha256", "sliced"], "left")
            .select(F.col("id").alias(id_col), keep.alias("keep_id"),
                    F.coalesce("total", "size").alias("group_size"),
                    ((F.col("place") == 1) & F.col("head").eqNullSafe(keep)).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for their text.

    Of rows that repeat an id and its text one stays.  Rows without an id all
    stay, since nothing tells which of them to keep."""
    marked = mark_copies(docs, id_col, text_col).where(f"not kept and `{id_col}` is not null")
    same = F.col(id_col) == F.col("keep_id")
    rest = docs.join(marked.where(~same).select(id_col).distinct(), id_col, "left_anti")
    repeated = marked.where(same).select(id_col).distinct()
    once = (rest.join(repeated, id_col, "left_semi").withColumn("normalised text", normalised(F.col(text_col)))
            .dropDuplicates([id_col, "normalised text"]).drop("normalised text"))
    return rest.join(repeated, id_col, "left_anti").unionByName(once).select(docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stands for its text."""
    return mark_copies(read(spark, folder, "documents"))
