"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left, as a table, and
returns those that it keeps; the last returns token pieces and their places
in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.llm import exact, ngram_join, packing, secrets, toxicity
from seedsight.llm.tables import read, saved

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below TOXIC, by a model of the ``labels`` table."""
    model = toxicity.learn(docs, read(spark, folder, "labels"))
    return toxicity.keep_below(docs, model, TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.one_of_each_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    masked = secrets.redacted(F.coalesce("text", F.lit("")), F.col("secret_spans"))
    changed = F.size("secret_spans") > 0
    found = secrets.find_secrets(docs)
    return found.select(*(F.when(changed, masked).otherwise(F.col("text")).alias("text") if c == "text"
                          else F.when(changed, F.length(masked).cast("long")).otherwise(F.col(c)).alias(c) if c == "n_chars"
                          else F.col(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("secrets", remove_secrets), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result stored for the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
